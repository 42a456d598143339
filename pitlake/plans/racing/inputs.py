"""Accessors for the racing source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.plans.racing.schemas import ENTITY_COLUMNS, PUSHED_SCHEMA
from pitlake.sources.files import build_string_schema
from pitlake.sources.messages import MESSAGE_SCHEMA, decode_messages
from pitlake.sources.parquet import ParquetTable


def raw_entity(spark: SparkSession, data_dir: str, entity: str) -> ParquetTable:
    """Return an entity's raw table, with source columns as strings plus lineage columns."""
    schema = f"{build_string_schema(ENTITY_COLUMNS[entity])}, source_file string, ingested_at timestamp"
    return ParquetTable(spark, data_dir, f"raw_{entity}", schema)


def message_log(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Return the broker's message log of race and sprint results."""
    return ParquetTable(spark, data_dir, "result_messages", MESSAGE_SCHEMA)


def messages(spark: SparkSession, data_dir: str, topic: str = "results") -> DataFrame:
    """Read one topic from the message log, decoding the payload into the string column ``raw_json``."""
    return decode_messages(
        message_log(spark, data_dir).read().where(F.col("topic") == topic)
    )


def pushed_results(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Return the table of typed results pushed with at-least-once delivery."""
    return ParquetTable(spark, data_dir, "pushed_results", PUSHED_SCHEMA)


def weather_replies(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Return the table of weather API responses for race days."""
    schema = "reply_id bigint, race_id bigint, requested_at timestamp, http_status int, reply_json string"
    return ParquetTable(spark, data_dir, "weather_replies", schema)


def access_roles(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Return the table of user role assignments and their team scopes."""
    return ParquetTable(
        spark,
        data_dir,
        "access_roles",
        "user_email string, user_role string, constructor_id bigint",
    )
