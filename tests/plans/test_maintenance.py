from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitlake.operators.edits import Delete, Insert, Update
from pitlake.operators.rules import QualityError, constraints
from pitlake.operators.schema import SchemaMismatchError
from pitlake.plans.maintenance import queries
from pitlake.plans.maintenance.editing import migrate_table, run_statements
from pitlake.plans.maintenance.layout import cluster, compact, compact_tables
from pitlake.plans.maintenance.profiling import validate_table_health
from pitlake.plans.maintenance.publishing import load_csv_folders, validate_and_publish
from pitlake.plans.maintenance.volumes import log_volume, validate_volume_change
from pitlake.sources.layouts import id_range_layout
from tests.support import (
    NOW,
    assert_matches_sql,
    assert_rows,
    at,
    create_df,
    rows_of,
    stopping_at,
)

SCHEMA = "id int, name string"


@pytest.fixture
def table(spark, lake):
    return lake.table("silver.rows").replace(
        create_df(spark, [(1, "a"), (2, None)], SCHEMA)
    )


def keys_per_file(table, columns):
    files = Path(table.folders()[0]).rglob("*.parquet")
    return sorted(
        [
            tuple(row.values())
            for row in pq.read_table(file, columns=columns).to_pylist()
        ]
        for file in files
    )


def assert_clustered(file_keys):
    assert len(file_keys) >= 8
    assert all(keys == sorted(keys) for keys in file_keys)
    assert all(
        prev_keys[-1] < next_keys[0] for prev_keys, next_keys in pairwise(file_keys)
    )


def test_compaction_preserves_rows_when_interrupted(spark, lake):
    table = lake.table("bronze.rows").replace(spark.range(0, 90, numPartitions=9))
    with stopping_at("bronze.rows"):
        compact(table)
    assert table.read().count() == 90
    result = compact_tables(lake, ["bronze.rows"])["bronze.rows"]
    assert (result.before.files, result.after.files) == (9, 1)
    assert result.after.bytes < result.before.bytes
    folders = table.folders()
    compact(table)
    assert table.folders() == folders
    assert_rows(table.read(), [(n,) for n in range(90)])


def test_compaction_respects_target_file_size(spark, lake):
    table = lake.table("bronze.rows").replace(spark.range(0, 4_000, numPartitions=40))
    assert 1 < compact(table, table.footprint().bytes // 4 + 1).after.files <= 4
    assert table.read().count() == 4_000


def test_compaction_preserves_layout_and_skips_compacted_partitions(spark, lake):
    table = lake.table("silver.rows").replace(
        spark.range(20), layout=id_range_layout("id", width=10)
    )
    table.append(spark.range(3))
    before = table.partition_folders()
    assert compact(table).after.files == 2
    assert (table.partition_folders()["1"], table.read(["0"]).count()) == (
        before["1"],
        13,
    )


def test_compacting_unknown_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        compact_tables(lake, ["bronze.misspelled"])


def test_clustered_results(spark, lake, awkward_dir):
    clustered_df = queries.cluster_results(spark, awkward_dir, lake.root).drop(
        "file_name"
    )
    assert_matches_sql(
        clustered_df,
        awkward_dir,
        f"SELECT {', '.join(clustered_df.columns)} FROM pushed_results",
    )
    assert_clustered(
        keys_per_file(lake.table("silver.clustered_results"), ["race_id", "driver_id"])
    )


def test_clustering_isolates_hot_key_in_separate_file(spark, lake):
    table = lake.table("silver.rows").replace(
        spark.range(9_000).selectExpr("IF(id % 3 = 0, 4000, id) AS key")
    )
    cluster(table, table, ["key"])
    file_keys = keys_per_file(table, ["key"])
    assert_clustered(file_keys)
    assert all(
        len(set(keys)) == 1 or len(keys) <= 3 * 9_000 / len(file_keys)
        for keys in file_keys
    )


def test_sharded_results(spark, awkward_dir):
    shards = queries.shard_results_to_json(spark, awkward_dir, files=12)
    df = shards.drop("file_name")
    assert_matches_sql(
        df, awkward_dir, f"SELECT {', '.join(df.columns)} FROM pushed_results"
    )
    assert shards.select("file_name").distinct().count() == 12


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_raw_layer_profile(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet") for name in queries.RAW_LAYER
    }
    expected = [
        (
            name,
            column,
            len(raw_table),
            raw_table.num_columns,
            raw_table[column].null_count,
            not len(raw_table),
        )
        for name, raw_table in tables.items()
        for column in raw_table.column_names
    ]
    profile = queries.profile_tables(spark, folder).where(
        "size_mb >= 0 AND last_modified IS NOT NULL"
    )
    assert_rows(profile.drop("size_mb", "last_modified"), expected)


def test_only_quarantine_tables_may_be_empty(lake, table):
    lake.table("silver.quarantine_rows").create(table.schema)
    assert validate_table_health(lake.layer("silver")).count() == 4
    lake.table("silver.forgotten").create(table.schema)
    with pytest.raises(QualityError, match="Empty tables: forgotten$"):
        validate_table_health(lake.layer("silver"))
    with pytest.raises(QualityError, match="no tables"):
        validate_table_health(lake.layer("gold"))


def test_migration_is_atomic_and_idempotent(table):
    with stopping_at("silver.rows"):
        migrate_table(table, {"id": "key"}, ["name"])
    assert_rows(table.read(), [(1, "a"), (2, None)])
    for _ in range(2):
        migrate_table(table, {"id": "key"}, ["name"])
    assert (table.read().columns, table.pointer.number) == (["key"], 2)
    with pytest.raises(SchemaMismatchError, match="cannot rename"):
        migrate_table(table, {"absent": "other"}, [])


@pytest.mark.parametrize("stop", ["silver.rows", "silver.changes"])
def test_resumed_run_applies_each_statement_exactly_once(spark, lake, table, stop):
    change_feed = lake.table("silver.changes")
    statements = [
        Update("name = 'a'", {"id": "id + 100"}),
        Insert(create_df(spark, [(7,)], "id int")),
        Delete("id = 2"),
    ]
    run_statements(table, change_feed, statements[:1], NOW, "first")
    folders = table.folders()
    with stopping_at(stop):
        run_statements(table, change_feed, statements, NOW, "first")
    run_statements(table, change_feed, statements[:2], NOW, "first")
    assert table.folders() == folders
    run_statements(table, change_feed, statements, NOW, "first")
    run_statements(table, change_feed, [Delete("id = 7")], NOW, "second")
    assert_rows(table.read(), [(101, "a")])
    changes = [
        (1, "a", "update_preimage", 1),
        (101, "a", "update_postimage", 1),
        (7, None, "insert", 2),
    ]
    assert_rows(
        change_feed.read().drop("committed_at"),
        [*changes, (2, None, "delete", 3), (7, None, "delete", 4)],
    )


def test_statements_rewrite_only_affected_partitions(spark, lake):
    table = lake.table("silver.rows").replace(
        spark.range(30), layout=id_range_layout("id", width=10)
    )
    before = table.partition_folders()
    run_statements(
        table,
        lake.table("silver.changes"),
        [Update("id = 3", {"id": "13"}), Delete("false")],
        NOW,
        "move",
    )
    assert before.items() & table.partition_folders().items() == {("2", before["2"])}
    assert [table.read([partition]).count() for partition in "012"] == [9, 11, 10]


def test_new_run_is_rejected_while_change_feed_is_ahead_of_table(lake, table):
    change_feed = lake.table("silver.changes")
    with stopping_at("silver.rows"):
        run_statements(table, change_feed, [Delete("true")], NOW, "first")
    with pytest.raises(RuntimeError, match="of first stopped halfway"):
        run_statements(table, change_feed, [Delete("id = 2")], NOW, "second")


def test_failed_validation_keeps_existing_rows_and_publishes_other_tables(
    spark, lake, table
):
    new_df = create_df(spark, [(-1, None), (5, "e")], SCHEMA)
    rules = {
        "rows": constraints(["name"], positive="id > 0"),
        "absent": constraints(["id"]),
    }
    result = validate_and_publish(
        {"rows": new_df, "free": new_df}, rules, lake, "silver"
    )
    assert_rows(
        result,
        [
            ("rows", 2, 1, False, ["name_not_null", "positive"]),
            ("free", 2, 0, True, []),
        ],
    )
    assert_rows(lake.read("silver.rows"), [(1, "a"), (2, None)])
    assert_rows(lake.read("silver.free"), rows_of(new_df))


def test_csv_load_overwrites_rows_and_schema(landing, lake, table):
    (landing / "rows").mkdir()
    (landing / "rows" / "a.csv").write_text("speed\n201.5\n")
    load_csv_folders(str(landing), ["rows"], lake, "silver")
    assert_rows(table.read(), [(201.5,)])
    assert_rows(lake.spark.newSession().table("silver.rows"), [(201.5,)])


def test_volume_drop_raises_with_identical_timestamps(spark, lake):
    log = lake.table("monitoring.volume_log")
    log_volume(log, "fact", spark.range(10), at(0))
    assert_rows(validate_volume_change(log), [("fact", 10, None, 0.0, False)])
    log_volume(log, "fact", spark.range(7), at(0))
    with pytest.raises(QualityError, match="fact fell by more than 20%"):
        validate_volume_change(log)
