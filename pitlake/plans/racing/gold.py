"""The gold star schema: a fact table at driver-race result grain, four dimensions and three additive aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import typed_null
from pitlake.operators.history import IS_OPEN
from pitlake.operators.joins import join_lookup
from pitlake.plans.racing.schemas import RESULT_IDS
from pitlake.sources.files import LINEAGE_COLUMNS

FACT_COLUMNS = (
    *RESULT_IDS,
    "circuit_id",
    "grid",
    "finish_position",
    "position_order",
    "points",
    "laps",
    "time_ms",
    "fastest_lap_speed",
)
DIMENSION_ENTITIES = {
    "dim_race": "races",
    "dim_circuit": "circuits",
    "dim_constructor": "constructors",
    "dim_driver": "drivers",
}
AGGREGATE_KEYS = {
    "agg_driver_season": ("driver_id", "season_year"),
    "agg_constructor_season": ("constructor_id", "season_year"),
    "agg_driver_circuit": ("driver_id", "circuit_id"),
}
GOLD_TABLES = ("fact_results", *DIMENSION_ENTITIES, *AGGREGATE_KEYS)

IS_WIN = "position_order = 1"
IS_PODIUM = "position_order <= 3"
IS_CURRENT = "is_current = 1"


def fact_results(results_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Build the fact table, adding ``circuit_id`` and assigning pit-lane starters (grid 0) the race's max grid + 1.

    The results are scanned twice. The max grid position is joined to the races first, so the results are joined once.
    """
    max_grid_df = results_df.groupBy("race_id").agg(F.max("grid").alias("last_slot"))
    race_lookup_df = max_grid_df.join(
        races_df.select("race_id", "circuit_id"), "race_id"
    )
    grid_position = F.when(F.col("grid") > 0, F.col("grid")).otherwise(
        F.col("last_slot") + 1
    )
    return (
        join_lookup(results_df, race_lookup_df, ["race_id"])
        .withColumn("grid", grid_position)
        .select(*FACT_COLUMNS)
    )


def fact_without_grid(results_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Build the fact table in a single scan of the results, leaving ``grid`` null for consumers that do not need it."""
    joined_df = results_df.join(races_df.select("race_id", "circuit_id"), "race_id")
    return joined_df.withColumn("grid", typed_null("int")).select(*FACT_COLUMNS)


def build_dimension(name: str, silver_df: DataFrame) -> DataFrame:
    """Build a dimension from its silver table, keeping every row and the descriptive attributes."""
    if name == "dim_driver":
        return silver_df.withColumn("is_current", F.expr(IS_OPEN).cast("int"))
    excluded_columns = (
        ("circuit_id", "start_time") if name == "dim_race" else ("valid_coordinates",)
    )
    return silver_df.drop(*LINEAGE_COLUMNS, *excluded_columns)


def season_results(fact_df: DataFrame, dim_race_df: DataFrame) -> DataFrame:
    """Select the fact columns needed for aggregation and add the season. Results with no matching race are dropped."""
    projected_df = fact_df.select(
        "race_id",
        "driver_id",
        "constructor_id",
        "circuit_id",
        "grid",
        "position_order",
        "points",
    )
    return join_lookup(
        projected_df, dim_race_df.select("race_id", "season_year"), ["race_id"]
    )


def aggregate_results(results_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate ``season_results`` by ``group_keys``. Driver aggregates also sum positions for averages in reports."""
    measures = [
        F.count_distinct("race_id").alias("races_count"),
        F.count_if(F.expr(IS_WIN)).alias("wins"),
        F.count_if(F.expr(IS_PODIUM)).alias("podiums"),
        F.sum("points").alias("points_sum"),
    ]
    if "driver_id" in group_keys:
        measures += [
            F.sum("grid").alias("grid_position_sum"),
            F.sum("position_order").alias("position_order_sum"),
        ]
    return results_df.groupBy(*group_keys).agg(*measures)
