"""Order reports, written so that filters, aggregations and top-n are pushed down to the source database."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.times import timestamp_literal
from pitlake.lakehouse import Lakehouse
from pitlake.operators.ranking import top_n
from pitlake.session import map_concurrently
from pitlake.sources.external import Database

LARGE_AMOUNT = 10_000
# Tables to snapshot, each mapped to the integer partition column used for parallel reads.
SPLIT_COLUMNS = {"customer": "c_custkey", "orders": "o_orderkey"}


def snapshot_tables(
    database: Database,
    lake: Lakehouse,
    split_columns: Mapping[str, str | None],
    now: datetime,
) -> dict[str, DataFrame]:
    """Overwrite each ``snapshot.<name>`` table with a full copy of the external table, adding ``ingested_at``."""
    available = {name.lower() for name in database.table_names()}
    if missing := [name for name in split_columns if name.lower() not in available]:
        raise LookupError(
            f"The source has no table {', '.join(missing)}; it has {', '.join(sorted(available))}"
        )

    def snapshot_table(name: str) -> DataFrame:
        df = database.table(name, split_columns[name]).withColumn(
            "ingested_at", timestamp_literal(now)
        )
        return lake.table(f"snapshot.{name}").replace(df).read()

    return map_concurrently(lake.spark, snapshot_table, split_columns)


def customer_sales(orders: DataFrame, threshold: float = LARGE_AMOUNT) -> DataFrame:
    """Return the order count and total of each customer whose total exceeds ``threshold``."""
    totals = orders.groupBy("o_custkey").agg(
        F.count("*").alias("sales_cnt"), F.sum("o_totalprice").alias("total_due")
    )
    return totals.where(F.col("total_due") > threshold)


def top_orders(
    orders: DataFrame, n: int = 5, threshold: float = LARGE_AMOUNT
) -> DataFrame:
    """Return the ``n`` largest orders whose total price exceeds ``threshold``."""
    large_orders = orders.where(F.col("o_totalprice") > threshold).select(
        "o_orderkey", "o_custkey", "o_totalprice"
    )
    return top_n(large_orders, [F.desc("o_totalprice"), "o_orderkey"], n)


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers and sort by descending total price."""
    joined = orders.join(customers, F.expr("o_custkey = c_custkey")).selectExpr(
        "o_orderkey",
        "c_custkey",
        "c_name",
        "c_mktsegment",
        "date(o_orderdate) AS order_date",
        "o_totalprice",
    )
    return joined.orderBy(F.desc_nulls_last("o_totalprice"), "o_orderkey")
