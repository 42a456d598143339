"""Race-day rainfall from raw weather API responses, and driver performance in wet and dry races."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.operators.fields import with_json_object
from pitlake.operators.joins import join_lookup
from pitlake.operators.ranking import latest_per_key

FIRST_WEATHER_SEASON = 2022
RACE_HOURS = range(12, 19)
WET_THRESHOLD_MM = 0.1
SAFE_FINISH_THRESHOLD_PERCENT = 90
# Labels for the four wet-weather driver categories.
RAINMASTER = "Rainmaster (High Gain, Safe)"
GAMBLER = "Gambler (High Gain, High Risk)"
CRUISER = "Cruiser (Low Gain, Safe)"
STRUGGLER = "Struggler (Low Gain, High Risk)"

# The variant type distinguishes "0.3" from 0.3, and one malformed hourly value does not invalidate the others.
_RESPONSE_SCHEMA = "struct<hourly: struct<precipitation: array<variant>>>"


def weather_requests(
    races: DataFrame, circuits: DataFrame, start_season: int = FIRST_WEATHER_SEASON
) -> DataFrame:
    """Return the date and coordinates to request from the weather API for each race from ``start_season`` on."""
    race_dates = (
        races.where(F.col("season_year") >= start_season)
        .select("race_id", "race_date", "circuit_id")
        .distinct()
    )
    locations = latest_per_key(
        circuits.select("circuit_id", "lat", "lng", "ingested_at"),
        ["circuit_id"],
        ["ingested_at"],
    )
    return join_lookup(race_dates, locations.drop("ingested_at"), ["circuit_id"])


def compute_race_rainfall(
    responses: DataFrame, requests: DataFrame, hours: range = RACE_HOURS
) -> DataFrame:
    """Compute mean precipitation over the race hours from the latest response for each requested race.

    Races whose response has a non-200 HTTP status are excluded. A request that failed without a status or returned
    no usable readings defaults to 0 mm and is flagged as ``defaulted``.
    """
    latest = latest_per_key(responses.drop("requested_at"), ["race_id"], ["reply_id"])
    eligible = latest.where("coalesce(http_status, 200) = 200").join(
        requests, "race_id", "left_semi"
    )
    readings = F.slice("reply.hourly.precipitation", hours.start + 1, len(hours))
    total = F.aggregate(
        readings,
        F.lit(0.0),
        lambda acc, reading: acc + F.to_json(reading).try_cast("double"),
    )
    mean = F.when(F.col("http_status") == 200, F.try_divide(total, F.size(readings)))
    means = with_json_object(eligible, "reply_json", _RESPONSE_SCHEMA, "reply").select(
        "race_id", mean.alias("mean")
    )
    return means.selectExpr(
        "race_id",
        "round(coalesce(mean, 0), 6) AS precipitation_mm",
        "mean IS NULL AS defaulted",
    )


def compute_wet_dry_stats(
    results: DataFrame, rainfall: DataFrame, drivers: DataFrame, min_races: int = 5
) -> DataFrame:
    """Compute positions gained and finish rate per current driver in wet and dry races, excluding pit-lane starts."""
    condition = (
        F.when(F.col("precipitation_mm") >= WET_THRESHOLD_MM, "Wet")
        .otherwise("Dry")
        .alias("weather_condition")
    )
    starts = join_lookup(
        results.where("grid > 0"), rainfall.select("race_id", condition), ["race_id"]
    )
    positions_gained = F.col("grid").cast("bigint") - F.col("finish_position")
    stats = (
        join_lookup(starts, drivers, ["driver_id"])
        .groupBy("driver_code", "forename", "surname", "weather_condition")
        .agg(
            F.round(F.avg(positions_gained), 2).alias("avg_positions_gained"),
            F.round(100 * F.count("finish_position") / F.count("*"), 2).alias(
                "finishes_percentage"
            ),
            F.count("*").alias("races_count"),
        )
    )
    return stats.where(F.col("races_count") >= min_races)


def classify_wet_weather_drivers(
    stats: DataFrame, safe_threshold: float = SAFE_FINISH_THRESHOLD_PERCENT
) -> DataFrame:
    """Classify drivers into four categories by positions gained and finish rate in wet races."""
    has_gain = F.col("avg_positions_gained") > 0
    is_safe = F.col("finishes_percentage") >= safe_threshold
    category = (
        F.when(has_gain & is_safe, RAINMASTER)
        .when(has_gain, GAMBLER)
        .when(~has_gain & is_safe, CRUISER)
    )
    wet_stats = stats.where("weather_condition = 'Wet'").drop(
        "weather_condition", "races_count"
    )
    return wet_stats.withColumn("driver_category", category.otherwise(STRUGGLER))
