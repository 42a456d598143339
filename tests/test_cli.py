"""End-to-end CLI tests, from arguments to exit code. Users, questions and chat turns are synthetic."""

import pytest

from pitlake import cli
from pitlake.plans.knowledge.inputs import CHAT_SCHEMA, QUESTION_SCHEMA
from pitlake.plans.racing.schemas import PUSHED_SCHEMA
from tests.deliveries import land_article, land_season
from tests.support import assert_rows, data_dir, land_parquet, rows_of


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda command, *args: cli.main(
        [command, "--lake", lake.root, "--now", "2026-01-01", *map(str, args)]
    )


def test_list_prints_query_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "drivers ranked by points" in capsys.readouterr().out


def test_run_writes_table_and_saves_result(spark, lake, run, tmp_path):
    assert (
        run(
            "run",
            "silver_circuits",
            "--data",
            data_dir(),
            "--save",
            tmp_path / "result",
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        rows_of(lake.read("silver.circuits")),
    )


def test_lakehouse_commands_end_to_end(landing, run, tmp_path, capsys, caplog):
    land_season(landing)
    assert (
        run(
            "refresh",
            "--landing",
            landing,
            "--messages",
            landing / "messages",
            "--enforce",
        )
        == 0
    )
    assert run("report", "race_results") == 0
    assert "Ann Ash" in capsys.readouterr().out

    roles = [("viewer", "constructor_viewer", 10)]
    land_parquet(
        tmp_path / "roles",
        roles,
        "user_email string, user_role string, constructor_id bigint",
    )
    count_sql = "SELECT (SELECT count(*) FROM secured_fact_results) || ' of ' || count(*) FROM gold_fact_results"
    for user, expected in {"viewer": "2 of 2", "stranger": "0 of 2"}.items():
        assert run("sql", count_sql, "--roles", tmp_path / "roles", "--user", user) == 0
        assert expected in capsys.readouterr().out

    assert [
        run("profile", layer) for layer in ("bronze", "gold", "quarantine", "absent")
    ] == [0, 0, 0, 1]
    assert (
        run("volumes")
        == run("cluster", "gold.fact_results", "race_id")
        == run("compact", "gold.fact_results")
        == 0
    )
    capsys.readouterr()
    assert run("unused", "bronze", "gold") == 0
    [pre_clustering_path] = capsys.readouterr().out.split()
    assert "/gold/fact_results/rows-" in pre_clustering_path
    assert run("gate", "--now", "2026-02-01") == 1
    assert "The quality gate failed: consistency.bronze_freshness\n" in caplog.text


def test_loads_change_feed_and_merges_pushed_results(spark, lake, landing, run):
    assert run("load-changes", "--feed", f"{data_dir()}/customer_feed.parquet") == 0
    assert_rows(lake.read("control.bookmarks"), [("customers", 300)])
    [result, *_] = rows_of(spark.read.parquet(f"{data_dir()}/pushed_results.parquet"))
    land_parquet(landing, [result, result], PUSHED_SCHEMA)
    assert run("merge-pushed", "--pushed", landing) == 0
    assert [
        lake.read(name).count()
        for name in ("silver.pushed_results", "gold.team_totals")
    ] == [1, 1]


def test_knowledge_base_commands_end_to_end(spark, lake, landing, run, tmp_path):
    land_article(
        landing, 1, 42, 1, "Lead.\n== Wins ==\nA long wait. Ann won the opener."
    )
    assert run("refresh-knowledge", "--landing", landing) == 0

    land_parquet(
        tmp_path / "turns",
        [(1, 7, "user", "Who won the opener?", None, None, 200, 1)],
        CHAT_SCHEMA,
    )
    assert (
        run(
            "ask", "--conversations", tmp_path / "turns", "--save", tmp_path / "answers"
        )
        == 0
    )
    [answer] = spark.read.parquet(str(tmp_path / "answers")).collect()
    assert answer.reply.startswith(
        "Ann won the opener. [1]\n\nSources:\n- Page 42 § Wins (https://"
    )

    land_parquet(
        tmp_path / "asked",
        [(1, "Who won the opener?", "Ann", "Page 42", None, True)],
        QUESTION_SCHEMA,
    )
    assert (
        run("search", "--questions", tmp_path / "asked", "--save", tmp_path / "hits")
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "hits"))
        .where("place = 1")
        .select("chunk_id"),
        [("42_400_0001",)],
    )
    assert run("ask", "--questions", tmp_path / "asked") == 0
    assert run("evaluate", "--questions", tmp_path / "asked") == 0
    verdicts_df = lake.read("gold.verdicts").select("eval_config", "correct")
    assert_rows(verdicts_df, [("no_rag", False), ("rag_200", True), ("rag_400", True)])
