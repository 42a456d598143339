"""Entry points that run the customer jobs and reports on a directory of Parquet tables.

Functions that take ``output`` write their tables under that root, which defaults to a new shared directory. Functions
that take ``connection`` read from that database, falling back to the tables in ``data_dir`` if it is omitted.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.lakehouse import Lakehouse
from pitlake.plans import AS_OF
from pitlake.plans.customers import sales
from pitlake.sources.external import Connection, open_database
from pitlake.sources.parquet import ParquetTable


def snapshot_external_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    connection: Connection | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Copy the external customers and orders into local snapshots, and return the orders snapshot."""
    database = open_database(spark, connection, data_dir)
    return sales.snapshot_tables(
        database, Lakehouse(spark, output), sales.SPLIT_COLUMNS, now
    )["orders"]


def preview_external_table(
    spark: SparkSession,
    data_dir: str,
    connection: Connection | None = None,
    table: str = "customer",
    n: int = 10,
) -> DataFrame:
    """Return ``n`` arbitrary rows of an external table without fetching the rest."""
    return open_database(spark, connection, data_dir).preview(table, n)


def external_customer_sales(
    spark: SparkSession, data_dir: str, connection: Connection | None = None
) -> DataFrame:
    """Return the order count and total of each customer whose total exceeds ``sales.LARGE_AMOUNT``."""
    return sales.customer_sales(
        open_database(spark, connection, data_dir).table("orders")
    )


def external_top_orders(
    spark: SparkSession, data_dir: str, connection: Connection | None = None
) -> DataFrame:
    """Return the five largest orders above ``sales.LARGE_AMOUNT``."""
    return sales.top_orders(open_database(spark, connection, data_dir).table("orders"))


def federated_order_join(
    spark: SparkSession, data_dir: str, connection: Connection | None = None
) -> DataFrame:
    """Join live external orders to the customer snapshot in ``data_dir``, sorted by descending total price."""
    orders = open_database(spark, connection, data_dir).table(
        "orders", sales.SPLIT_COLUMNS["orders"]
    )
    return sales.orders_with_customers(
        orders, ParquetTable(spark, data_dir, "customer").read()
    )
