"""Type casting and validation rules that route bronze rows to silver or quarantine."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import is_true, struct_of
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.fields import parse_payload, safe_cast
from pitlake.operators.history import Scd2Config
from pitlake.operators.joins import flag_parent_exists
from pitlake.operators.ranking import latest_keeping_null_keys
from pitlake.operators.rules import Rules, filter_valid_rows
from pitlake.plans.racing.schemas import (
    ENTITY_COLUMNS,
    MESSAGE_ORDER,
    get_result_fields,
)
from pitlake.sources.files import LINEAGE_COLUMNS

FIRST_SEASON = 1950

SILVER_RESULT_FIELDS = get_result_fields(
    "grid",
    "finish_position",
    "position_order",
    "points",
    "laps",
    "time_ms",
    "fastest_lap_speed",
)
DRIVER_ATTRIBUTES = (
    "driver_ref",
    "driver_number",
    "driver_code",
    "forename",
    "surname",
    "date_of_birth",
    "nationality",
)
DRIVER_HISTORY = Scd2Config(
    ["driver_id"], DRIVER_ATTRIBUTES, sequence="ingested_at", valid_at="ingested_at"
)


def _not_null_rules(*columns: str) -> dict[str, str]:
    return {f"valid_{column}": f"{column} IS NOT NULL" for column in columns}


# Validation rules per entity, keyed by the names reported in quarantine tables and metrics.
RESULT_RULES = {
    **_not_null_rules("result_id", "race_id", "driver_id", "constructor_id"),
    "valid_grid": "grid >= 0",
    **_not_null_rules("position_order"),
    "valid_position": "finish_position IS NULL OR finish_position >= 1",
    "valid_points": "points >= 0",
    "valid_laps": "laps IS NULL OR laps >= 0",
    "valid_speed": "fastest_lap_speed IS NULL OR fastest_lap_speed > 0",
    "race_exists": "race_exists",
}
DRIVER_RULES = _not_null_rules("driver_id")
WARNING_RULES = {
    "circuits": {"valid_coordinates": "abs(lat) <= 90 AND abs(lng) <= 180"}
}


def get_default_rules(now: datetime) -> dict[str, Rules]:
    """Return the default silver validation rules for each entity."""
    return {
        "results": RESULT_RULES,
        "circuits": _not_null_rules("circuit_id"),
        "constructors": {
            **_not_null_rules("constructor_id"),
            "valid_name": "constructor_name IS NOT NULL",
        },
        "drivers": DRIVER_RULES,
        "races": {
            **_not_null_rules("race_id", "circuit_id"),
            "valid_year": f"season_year BETWEEN {FIRST_SEASON} AND {now.year}",
            "valid_round": "season_round >= 1",
            "valid_date": "race_date IS NOT NULL",
        },
    }


def cast_entity(bronze_df: DataFrame, entity: str) -> DataFrame:
    """Cast bronze circuits, constructors, drivers or races to their target types. Supports batch and streaming."""
    typed_df = safe_cast(bronze_df, ENTITY_COLUMNS[entity])
    return (
        typed_df.withColumnRenamed("dob", "date_of_birth")
        if entity == "drivers"
        else typed_df
    )


def build_entity_candidates(bronze_df: DataFrame, entity: str) -> DataFrame:
    """Cast an entity's columns, preserving the raw values in ``delivered`` for debugging quarantined rows."""
    return cast_entity(
        bronze_df.withColumn("delivered", struct_of(ENTITY_COLUMNS[entity])), entity
    )


def parse_results(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming result messages, dropping the raw payload to keep it out of later shuffles."""
    return parse_payload(
        messages.select(*MESSAGE_ORDER, "raw_json"), "raw_json", SILVER_RESULT_FIELDS
    )


def build_result_candidates(typed_df: DataFrame, races: DataFrame) -> DataFrame:
    """Deduplicate to the latest parsed message per result, keeping all messages with a null result ID.

    Validation runs after deduplication, so an invalid update supersedes an earlier valid record.
    """
    latest_df = latest_keeping_null_keys(typed_df, "result_id", MESSAGE_ORDER)
    return flag_parent_exists(latest_df, races, "race_id", "race_exists")


def with_payloads(rejected_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Join rejected results back to bronze to add their ``raw_json`` payloads."""
    return materialize_join_side(rejected_df).join(
        messages.select(*MESSAGE_ORDER, "raw_json"), list(MESSAGE_ORDER)
    )


def kept_rows(candidates: DataFrame, entity: str, rules: Rules) -> DataFrame:
    """Return the rows that pass validation, projected to the silver schema with one flag per warning rule."""
    valid_df = filter_valid_rows(candidates, rules)
    if entity == "results":
        return valid_df.select(
            *(field.column for field in SILVER_RESULT_FIELDS), "sent_at"
        )
    flags = (
        is_true(F.expr(condition)).alias(name)
        for name, condition in WARNING_RULES.get(entity, {}).items()
    )
    columns = (
        ("driver_id", *DRIVER_ATTRIBUTES)
        if entity == "drivers"
        else ENTITY_COLUMNS[entity]
    )
    return valid_df.select(*columns, *flags, *LINEAGE_COLUMNS)


def prepare_drivers(bronze_df: DataFrame, rules: Rules = DRIVER_RULES) -> DataFrame:
    """Return the typed, valid driver rows that feed the SCD2 history. Supports batch and streaming."""
    return kept_rows(cast_entity(bronze_df, "drivers"), "drivers", rules)
