"""Schemas for the racing source data."""

from pitlake.operators.fields import Field

# Source CSV columns and target types for each entity, in file order. The first column is the ID.
ENTITY_COLUMNS = {
    "circuits": {
        "circuit_id": "bigint",
        "circuit_ref": "string",
        "circuit_name": "string",
        "locality": "string",
        "country": "string",
        "lat": "double",
        "lng": "double",
        "alt": "int",
    },
    "constructors": {
        "constructor_id": "bigint",
        "constructor_ref": "string",
        "constructor_name": "string",
        "nationality": "string",
    },
    "drivers": {
        "driver_id": "bigint",
        "driver_ref": "string",
        "driver_number": "int",
        "driver_code": "string",
        "forename": "string",
        "surname": "string",
        "dob": "date",
        "nationality": "string",
        "url": "string",
    },
    "races": {
        "race_id": "bigint",
        "season_year": "int",
        "season_round": "int",
        "circuit_id": "bigint",
        "race_name": "string",
        "race_date": "date",
        "start_time": "time",
    },
}
ENTITIES = tuple(ENTITY_COLUMNS)
ENTITY_IDS = {entity: next(iter(columns)) for entity, columns in ENTITY_COLUMNS.items()}
ENTITY_LABELS = {
    "circuits": "circuit_name",
    "constructors": "constructor_name",
    "drivers": "surname",
    "races": "race_name",
}

# The fields of a result message, in wire order.
RESULT_FIELDS = (
    Field("resultId", "result_id", "bigint", required=True),
    Field("raceId", "race_id", "bigint", required=True),
    Field("driverId", "driver_id", "bigint", required=True),
    Field("constructorId", "constructor_id", "bigint", required=True),
    Field("number", "car_number", "int"),
    Field("grid", "grid", "int", required=True),
    Field("position", "finish_position", "int"),
    Field("positionText", "position_text", required=True),
    Field("positionOrder", "position_order", "int", required=True),
    Field("points", "points", "double", required=True),
    Field("laps", "laps", "int", required=True),
    Field("time", "time_text"),
    Field("milliseconds", "time_ms", "bigint"),
    Field("fastestLap", "fastest_lap", "int"),
    Field("rank", "fastest_lap_rank", "int"),
    Field("fastestLapTime", "fastest_lap_time"),
    Field("fastestLapSpeed", "fastest_lap_speed", "double"),
    Field("statusId", "status_id", "int", required=True),
)
RESULT_COLUMNS = tuple(field.column for field in RESULT_FIELDS)
RESULT_IDS = RESULT_COLUMNS[:4]
RESULT_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in RESULT_FIELDS)
PUSHED_SCHEMA = f"{RESULT_SCHEMA}, source_file string, produced_at timestamp"
# The unique key of a message within its topic, and the columns that sort a result's messages from oldest to newest.
MESSAGE_KEY = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("sent_at", *MESSAGE_KEY)


def get_result_fields(*columns: str) -> list[Field]:
    """Return the ID fields and the fields for the given columns, in wire order."""
    return [field for field in RESULT_FIELDS if field.column in (*RESULT_IDS, *columns)]
