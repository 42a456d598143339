"""Publish the racing tables to the catalog so that other Spark jobs can query them with SQL."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitlake.lakehouse import Lakehouse
from pitlake.plans.racing.silver import (
    DRIVER_HISTORY,
    get_default_rules,
    prepare_drivers,
    parse_results,
)
from pitlake.plans.racing.tables import RacingTables
from pitlake.session import run_concurrently
from pitlake.sources.tables import CommitMarker
from pitlake.streaming.merges import merge_history

STANDINGS = "gold.driver_standings"
STANDINGS_SQL = """
    SELECT driver_id, season_year, driver_code, concat(forename, ' ', surname) AS driver_name, points_sum AS points,
        wins, podiums, races_count,
        rank() OVER (PARTITION BY season_year ORDER BY points_sum DESC, wins DESC) AS standing
    FROM gold.agg_driver_season JOIN silver.drivers USING (driver_id)
    WHERE valid_to IS NULL
"""
SUMMARY_SCHEMA = "object_name string, kind string, row_count bigint, driver_count bigint, total_points double"

# Catalog objects published by each load, mapped to (driver column, points column).
_CATALOG_OBJECTS = {
    "bronze.results": (None, None),
    "silver.drivers": ("driver_id", None),
    "gold.fact_results": ("driver_id", "points"),
    "gold.agg_driver_season": ("driver_id", "points_sum"),
    STANDINGS: ("driver_id", "points"),
}


def publish_to_catalog(lake: Lakehouse, table_names: Iterable[str]) -> None:
    """Publish each table's current version. The standings view is created once and reflects its underlying tables."""
    for name in table_names:
        lake.publish(name)
    if not lake.spark.catalog.tableExists(STANDINGS):
        lake.spark.sql(f"CREATE VIEW {STANDINGS} AS {STANDINGS_SQL}")


def publish_load(
    lake: Lakehouse,
    messages_df: DataFrame,
    races_df: DataFrame,
    drivers_df: DataFrame,
    mark: CommitMarker,
    now: datetime,
) -> None:
    """Load a batch of result messages, raw races and raw drivers into the season tables and publish them.

    Appends to bronze, merges into the driver history and overwrites the gold tables. Replaying the latest load
    with the same commit marker is idempotent.
    """
    history_table = lake.table("silver.drivers")
    observations_table = lake.table("kept.drivers")
    tables = RacingTables(
        lake.spark, lambda entity: lake.read(f"bronze.{entity}"), get_default_rules(now)
    )

    def rebuild_gold() -> None:
        lake.table("bronze.races").append(races_df, mark)
        lake.table("typed.results").append(parse_results(messages_df), mark)
        tables.provide("typed.results", lake.read("typed.results"))
        tables.pin("silver.results").store(lake, "gold.fact_results").store(
            lake, "gold.agg_driver_season"
        )

    run_concurrently(
        lake.spark,
        rebuild_gold,
        lambda: lake.table("bronze.results").append(messages_df, mark),
        lambda: merge_history(
            prepare_drivers(drivers_df),
            history_table,
            observations_table,
            DRIVER_HISTORY,
            mark,
        ),
    )
    publish_to_catalog(lake, (name for name in _CATALOG_OBJECTS if name != STANDINGS))


def summarize_catalog_objects(spark: SparkSession) -> DataFrame:
    """Return the row count, distinct driver count and total points of each published object, using only the catalog."""

    def build_summary_sql(
        name: str, driver_column: str | None, points_column: str | None
    ) -> str:
        kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        driver_count_expr = (
            f"count(DISTINCT {driver_column})" if driver_column else "bigint(NULL)"
        )
        total_points_expr = (
            f"coalesce(sum({points_column}), 0)" if points_column else "double(NULL)"
        )
        return (
            f"SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count, {driver_count_expr} AS driver_count,"
            f" {total_points_expr} AS total_points FROM {name}"
        )

    return spark.sql(
        " UNION ALL ".join(
            build_summary_sql(name, *columns)
            for name, columns in _CATALOG_OBJECTS.items()
        )
    )
