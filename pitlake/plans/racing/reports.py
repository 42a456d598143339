"""Dashboard datasets built on the star schema.

``drivers`` holds the current records of the driver dimension, so drivers appear under their latest name in all seasons.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.operators.joins import join_lookup
from pitlake.operators.ranking import top_n
from pitlake.operators.windows import with_rank, with_running_total, with_share
from pitlake.plans.racing.gold import IS_CURRENT, IS_PODIUM, IS_WIN
from pitlake.session import materialize


def _join_driver_details(
    df: DataFrame, drivers: DataFrame, name_col: Column | None = None
) -> DataFrame:
    name_col = F.concat_ws(" ", "forename", "surname") if name_col is None else name_col
    return join_lookup(
        df,
        drivers.select("driver_id", "driver_code", name_col.alias("driver_name")),
        ["driver_id"],
    )


def driver_standings(seasons: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rank known drivers within each season by points, then wins. The name is null if either part is null."""
    standings = _join_driver_details(
        seasons, drivers, F.concat("forename", F.lit(" "), "surname")
    ).select(
        "driver_id",
        "season_year",
        "driver_code",
        "driver_name",
        F.col("points_sum").alias("points"),
        "wins",
        "podiums",
        "races_count",
    )
    return with_rank(
        materialize(standings), ["season_year"], ["points", "wins"], "standing"
    )


def constructor_standings(seasons: DataFrame, dim_constructor: DataFrame) -> DataFrame:
    """Return season totals and points share per constructor, counting only those in ``dim_constructor``."""
    standings = seasons.join(dim_constructor, "constructor_id").selectExpr(
        "constructor_id",
        "season_year",
        "constructor_name",
        "races_count",
        "wins",
        "podiums",
        "points_sum AS points",
    )
    return with_share(materialize(standings), ["season_year"], "points", "points_share")


def top_constructors(
    seasons: DataFrame, dim_constructor: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` constructors in ``dim_constructor`` by wins across all seasons."""
    totals = seasons.groupBy("constructor_id").agg(
        F.count("*").alias("seasons"),
        F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"),
        F.sum("points_sum").alias("points"),
    )
    names = dim_constructor.groupBy("constructor_id").agg(
        F.min("constructor_name").alias("constructor_name")
    )
    return top_n(
        names.join(totals, "constructor_id"),
        [F.desc("wins"), F.desc("points"), "constructor_id"],
        n,
    )


def circuit_driver_stats(
    circuit_totals: DataFrame, dim_circuit: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Enrich the totals per driver and circuit with driver names and circuit locations."""
    label_cols = ["driver_id", "circuit_id", "driver_code", "driver_name"]
    location_cols = [
        "circuit_ref",
        "circuit_name",
        "country",
        "locality",
        "lat",
        "lng",
        "alt",
    ]
    measure_cols = [
        "races_count",
        "wins",
        "podiums",
        "points_sum AS points",
        "grid_position_sum",
        "position_order_sum",
    ]
    joined_df = _join_driver_details(circuit_totals, drivers).join(
        dim_circuit, "circuit_id"
    )
    return joined_df.selectExpr(*label_cols, *location_cols, *measure_cols)


def race_results(
    fact: DataFrame,
    dim_race: DataFrame,
    dim_circuit: DataFrame,
    dim_constructor: DataFrame,
    drivers: DataFrame,
) -> DataFrame:
    """Join each result to its four dimensions and add the driver's cumulative points for the season."""
    # Join the two large dimensions first to avoid shuffling the small dimensions' columns.
    joined_df = _join_driver_details(join_lookup(fact, dim_race, ["race_id"]), drivers)
    results = (
        joined_df.join(dim_circuit, "circuit_id")
        .join(dim_constructor, "constructor_id")
        .select(
            "result_id",
            "driver_id",
            "season_year",
            "season_round",
            "race_name",
            "race_date",
            "driver_code",
            "driver_name",
            "constructor_name",
            "circuit_id",
            "circuit_name",
            "country",
            "grid",
            "position_order",
            "points",
            F.when(F.expr(IS_WIN), 1).otherwise(0).alias("is_win"),
            F.when(F.expr(IS_PODIUM), 1).otherwise(0).alias("is_podium"),
            (F.col("grid") - F.col("position_order")).alias("positions_gained"),
        )
    )
    partition_cols = ["driver_id", "season_year"]
    return with_running_total(
        materialize(results),
        partition_cols,
        "season_round",
        "points",
        "cumulative_points",
    )


def start_vs_finish(
    fact: DataFrame, dim_circuit: DataFrame, drivers: DataFrame, min_races: int = 5
) -> DataFrame:
    """Compare average grid and finishing positions per driver and circuit.

    Rows are grouped by display labels rather than IDs, so drivers or circuits with identical labels are combined.
    """
    joined_df = _join_driver_details(fact, drivers).join(dim_circuit, "circuit_id")
    averages = joined_df.groupBy(
        "driver_code", "driver_name", "country", "circuit_name"
    ).agg(
        F.count("*").alias("races_count"),
        F.avg("grid").alias("avg_grid"),
        F.avg("position_order").alias("avg_finish"),
    )
    return averages.where(F.col("races_count") >= min_races)


# Maps each dataset to its report function and gold input tables, in argument order.
DATASETS = {
    "driver_standings": (driver_standings, ["agg_driver_season", "dim_driver"]),
    "constructor_standings": (
        constructor_standings,
        ["agg_constructor_season", "dim_constructor"],
    ),
    "top_constructors": (
        top_constructors,
        ["agg_constructor_season", "dim_constructor"],
    ),
    "circuit_driver_stats": (
        circuit_driver_stats,
        ["agg_driver_circuit", "dim_circuit", "dim_driver"],
    ),
    "race_results": (
        race_results,
        ["fact_results", "dim_race", "dim_circuit", "dim_constructor", "dim_driver"],
    ),
    "start_vs_finish": (start_vs_finish, ["fact_results", "dim_circuit", "dim_driver"]),
}


def dataset(
    name: str, read_table: Callable[[str], DataFrame], **options: int
) -> DataFrame:
    """Compute one of the ``DATASETS`` from the gold tables, such as those of a refreshed lakehouse."""

    def read_gold_table(table: str) -> DataFrame:
        df = read_table(f"gold.{table}")
        return df.where(IS_CURRENT) if table == "dim_driver" else df

    report_fn, input_tables = DATASETS[name]
    return report_fn(*map(read_gold_table, input_tables), **options)
