import random

import pytest

from pitlake.operators.merge import AmbiguousMergeError
from pitlake.operators.schema import SchemaMismatchError
from pitlake.sources.layouts import key_layout, id_range_layout
from pitlake.sources.tables import CommitMarker
from tests.support import assert_rows, create_df, physical_plan, stopping_at

SCHEMA = "id int, value string"


@pytest.fixture
def table(spark, lake):
    return lake.table("silver.rows").replace(
        create_df(spark, [(1, "a"), (2, "b")], SCHEMA)
    )


def test_table_can_be_overwritten_from_its_own_snapshot(lake, table):
    snapshot = table.read()
    table.replace(snapshot.selectExpr("id * 10 AS tens"))
    assert_rows(lake.read("silver.rows"), [(10,), (20,)])
    assert_rows(snapshot, [(1, "a"), (2, "b")])


def test_interrupted_write_leaves_table_unchanged(spark, lake, table):
    with stopping_at("silver.rows"):
        table.replace(create_df(spark, [(3, "c")], SCHEMA))
    assert_rows(lake.read("silver.rows"), [(1, "a"), (2, "b")])
    assert len(table.unused_folders()) == 1


def test_append_skips_already_committed_markers(spark, table):
    for marker in (
        CommitMarker("stream", 0),
        CommitMarker("stream", 0),
        CommitMarker("other", 0),
        CommitMarker("stream", 1),
        CommitMarker("stream", 0),
    ):
        table.append(create_df(spark, [(9,)], "id int"), marker)
    assert_rows(table.read().where("id = 9"), [(9, None)] * 3)


@pytest.mark.parametrize(
    ("row", "schema", "complaint"),
    [
        ((3, 0.5), "id int, speed double", "unknown column speed"),
        ((3,), "id bigint", "id is bigint, not int"),
    ],
)
def test_strict_append_rejects_schema_mismatch_without_writing(
    spark, table, row, schema, complaint
):
    with pytest.raises(SchemaMismatchError, match=complaint):
        table.append(create_df(spark, [row], schema))
    assert (table.pointer.number, table.unused_folders()) == (1, [])


def test_schema_evolution_adds_columns_and_widens_types_without_rewriting(spark, table):
    [old_folder] = table.folders()
    table.append(
        create_df(spark, [(2**40, 0.5)], "id bigint, speed double"), evolve=True
    )
    assert_rows(table.read(), [(1, "a", None), (2, "b", None), (2**40, None, 0.5)])
    assert old_folder in table.folders()
    with pytest.raises(SchemaMismatchError, match="id is string"):
        table.append(create_df(spark, [("x",)], "id string"), evolve=True)


@pytest.mark.parametrize(
    "layout",
    [None, id_range_layout("id", width=2, partitions=3)],
    ids=["whole", "partitioned"],
)
def test_sync_scope_matches_dict_reference_model(spark, table, layout):
    table.replace(table.read(), layout=layout)
    rng, keys, expected = random.Random(7), [None, *range(-2, 7)], {1: ["a"], 2: ["b"]}
    for step in range(6):
        changes = {key: [f"v{step}"] * rng.randrange(3) for key in rng.sample(keys, 4)}
        df = create_df(
            spark,
            [(key, value) for key, values in changes.items() for value in values],
            SCHEMA,
        )
        table.sync_scope(
            df, create_df(spark, [(key,) for key in changes], "id int"), ["id"]
        )
        expected |= changes
        assert_rows(
            table.read(),
            [(key, value) for key, values in expected.items() for value in values],
        )


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(spark, table):
    rows = [(1, "a"), (2, "b"), (15, "c"), (None, "d"), (None, "e")]
    before = table.replace(
        create_df(spark, rows, SCHEMA), layout=id_range_layout("id", width=10)
    ).partition_folders()
    source = create_df(spark, [(2, "new"), (27, "far"), (None, "f")], SCHEMA)
    assert {file.split("/")[-2] for file in table.read_near(source).inputFiles()} == {
        "table_part=0",
        "table_part=none",
    }
    table.upsert(source, ["id"])

    assert table.partition_folders()["1"] == before["1"]
    assert set(table.unused_folders()) & set(before.values()) == {
        before["0"],
        before["none"],
    }
    assert "Join" not in physical_plan(table.read())
    parquet_df = spark.read.option("recursiveFileLookup", True).parquet(
        *table.folders()
    )
    assert_rows(
        parquet_df,
        [
            (1, "a"),
            (2, "new"),
            (15, "c"),
            (27, "far"),
            (None, "d"),
            (None, "e"),
            (None, "f"),
        ],
    )


def test_upsert_rejects_duplicate_source_keys(spark, table):
    with pytest.raises(AmbiguousMergeError, match='{"id":7}'):
        table.upsert(
            create_df(spark, [(7, "x"), (7, "y"), (None, "x"), (None, "y")], SCHEMA),
            ["id"],
        )
    assert table.pointer.number == 1


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, table):
    table.replace(table.read(), layout=id_range_layout("id", width=1))
    with pytest.raises(ValueError, match="not read"):
        table.replace_partitions(["1"], create_df(spark, [(2, "stray")], SCHEMA))
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_string_keys_are_hash_partitioned(spark, table):
    table.replace(table.read(), layout=key_layout(table.schema, ["value"]))
    table.upsert(create_df(spark, [(9, "a"), (8, "a/b=c")], SCHEMA), ["value"])
    assert_rows(table.read(), [(9, "a"), (2, "b"), (8, "a/b=c")])


@pytest.mark.parametrize(
    "layout", [None, id_range_layout("id", width=10)], ids=["whole", "partitioned"]
)
def test_interrupted_append_completes_on_retry(spark, table, layout):
    folders = table.replace(table.read(), layout=layout).folders()
    df = create_df(spark, [(3, "c"), (13, "d")], SCHEMA)
    with stopping_at("silver.rows"):
        table.append(df, CommitMarker("loads", 1))
    table.append(df, CommitMarker("loads", 1))
    assert_rows(table.read(), [(1, "a"), (2, "b"), (3, "c"), (13, "d")])
    assert len(table.folders()) == len(folders) + bool(layout)


def test_concurrent_write_conflict_fails_later_commit(spark, lake, table, monkeypatch):
    original_write = table._write

    def write_after_concurrent_commit(*args):
        lake.table("silver.rows").upsert(
            create_df(spark, [(3, "faster")], SCHEMA), ["id"]
        )
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.upsert(create_df(spark, [(3, "slower")], SCHEMA), ["id"])
    assert_rows(table.read().where("id = 3"), [(3, "faster")])


def test_lakehouse_lists_tables_and_registers_sql_views(spark, lake, table):
    assert list(lake.layer("silver")) == ["rows"]
    lake.view("silver.rows")
    assert_rows(spark.sql("SELECT max(id) FROM silver_rows"), [(2,)])
    with pytest.raises(FileNotFoundError):
        lake.read("silver.other")
    with pytest.raises(ValueError, match="table name"):
        lake.table("../rows")
