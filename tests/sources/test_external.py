"""Pushdown tests against a real JDBC source: Spark's bundled Derby database, running in memory in the test JVM."""

import pytest

from pitlake import cli
from pitlake.plans.customers import queries, sales
from pitlake.sources.external import Connection, JdbcDatabase
from tests.support import NOW, assert_rows, data_dir, physical_plan, rows_of

URL = "jdbc:derby:memory:shop;create=true"


@pytest.fixture(scope="module")
def connection(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    for name in ("customer", "orders"):
        spark.read.parquet(f"{data_dir()}/{name}.parquet").write.jdbc(
            URL, f'"shop"."{name}"'
        )
    return Connection(URL, "shop", max_connections=3)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (queries.external_customer_sales, "PushedAggregates: [COUNT(*), SUM("),
        (queries.external_top_orders, "PushedTopN: ORDER BY"),
        (
            queries.federated_order_join,
            "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint,o_totalprice",
        ),
    ],
)
def test_jdbc_pushdown_is_applied_and_preserves_results(
    spark, connection, query, pushed
):
    result = query(spark, data_dir(), connection)
    assert pushed in physical_plan(result)
    assert_rows(result, rows_of(query(spark, data_dir())))


def test_preview_fetches_only_returned_rows(spark, connection):
    preview = queries.preview_external_table(spark, data_dir(), connection)
    preview.collect()
    scan = preview._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 10
    customers = set(rows_of(spark.read.parquet(f"{data_dir()}/customer.parquet")))
    for df in (preview, queries.preview_external_table(spark, data_dir())):
        assert len(set(rows_of(df)) & customers) == df.count() == 10


def test_jdbc_database_lists_tables_and_partitions_reads(spark, connection):
    database = JdbcDatabase(spark, connection)
    assert "shop" in database.schema_names()
    assert database.table_names() == ["customer", "orders"]
    assert database.table("orders", "o_orderkey").rdd.getNumPartitions() == 3


def test_snapshot_overwrites_previous_snapshot(spark, lake, connection):
    for _ in range(2):
        orders = queries.snapshot_external_tables(
            spark, data_dir(), lake.root, connection
        )
    assert_rows(orders, rows_of(queries.snapshot_external_tables(spark, data_dir())))
    assert list(lake.layer("snapshot")) == ["customer", "orders"]


def test_snapshot_cli_command(spark, lake, connection, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    assert (
        cli.main(
            [
                "snapshot",
                "customer:c_custkey",
                "--url",
                URL,
                "--schema",
                "shop",
                "--lake",
                lake.root,
            ]
        )
        == 0
    )
    customers = spark.read.parquet(f"{data_dir()}/customer.parquet")
    assert_rows(lake.read("snapshot.customer").drop("ingested_at"), rows_of(customers))


def test_missing_table_fails_snapshot_before_writing(spark, lake, connection):
    with pytest.raises(LookupError, match="no table invoices"):
        sales.snapshot_tables(
            JdbcDatabase(spark, connection),
            lake,
            {"orders": None, "invoices": None},
            NOW,
        )
    assert not lake.layer("snapshot")
