import pytest
from pitlake.sources.external import Connection, JdbcDatabase
from pitlake.sources.files import read_file_stream
from pitlake.sources.layouts import id_range_layout
from tests.support import assert_rows, create_df, land_parquet

SCHEMA = "id int, value string"


def read_in_new_session(spark, name):
    return spark.newSession().sql(f"SELECT id, value FROM {name}")


@pytest.mark.parametrize(
    "layout", [None, id_range_layout("id", width=10)], ids=["whole", "partitioned"]
)
def test_published_table_and_view_reflect_every_write_mode(spark, lake, layout):
    table = lake.table("shop.rows")
    table.create(create_df(spark, [], SCHEMA).schema, layout)
    lake.publish("shop.rows")
    spark.sql(
        "CREATE VIEW IF NOT EXISTS shop.latest AS SELECT id, value FROM shop.rows"
    )
    writes = [
        (lambda df: None, [], []),
        (table.append, [(1, "a"), (20, "b")], [(1, "a"), (20, "b")]),
        (table.append, [(2, "c")], [(1, "a"), (2, "c"), (20, "b")]),
        (
            lambda df: table.upsert(df, ["id"]),
            [(1, "A"), (30, "d")],
            [(1, "A"), (2, "c"), (20, "b"), (30, "d")],
        ),
        (lambda df: table.replace(df, layout=layout), [(31, "e")], [(31, "e")]),
        (
            lambda df: table.replace(df.selectExpr("*", "1 AS run"), split_by="run"),
            [(5, "f")],
            [(5, "f")],
        ),
        (table.append, [(6, "g")], [(5, "f"), (6, "g")]),
    ]
    for write, rows, expected in writes:
        write(create_df(spark, rows, SCHEMA))
        assert_rows(lake.publish("shop.rows").select("id", "value"), expected)
        assert_rows(read_in_new_session(spark, "shop.latest"), expected)


def test_new_columns_and_streamed_rows_are_published(spark, lake, landing):
    for schema in ("id int", "`odd name` struct<a: array<string>>"):
        df = create_df(spark, [(None,)], schema)
        lake.table("shop.changing").replace(df)
        assert lake.publish("shop.changing").dtypes == df.dtypes
    land_parquet(landing, [(1, "a")], SCHEMA)
    lake.stream_table("shop.streamed").fill(
        read_file_stream(spark, str(landing), "parquet", SCHEMA)
    )
    lake.publish("shop.streamed")
    assert_rows(read_in_new_session(spark, "shop.streamed"), [(1, "a")])


def test_publish_does_not_overwrite_table_created_outside_lakehouse(spark, lake):
    spark.range(3).write.saveAsTable("default.foreign")
    lake.table("default.foreign").replace(spark.range(1))
    with pytest.raises(FileExistsError):
        lake.publish("default.foreign")
    assert spark.table("default.foreign").count() == 3


def test_jdbc_catalog_prefers_timestamp_ntz_by_default(spark):
    database = JdbcDatabase(spark, Connection("jdbc:nowhere", "shop"))
    assert (
        spark.conf.get(f"spark.sql.catalog.{database.catalog}.preferTimestampNTZ")
        == "true"
    )
