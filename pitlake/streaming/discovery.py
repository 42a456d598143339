"""JSON Lines ingestion with schema inference and schema evolution.

No record is rejected and no value is lost: if a field has no column, the raw line is also stored in ``wide_line``.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake.functions.columns import column, let
from pitlake.operators.fields import (
    Field,
    infer_types,
    rescue_payload,
    with_json_object,
)
from pitlake.operators.frames import inline_rows, create_local_dataframe
from pitlake.sources.files import LINEAGE_COLUMNS, read_line_stream
from pitlake.sources.tables import CommitMarker, StoredTable
from pitlake.streaming.drain import BatchProgress, for_each_batch
from pitlake.streaming.ingest import MAX_FILES_PER_BATCH
from pitlake.streaming.tables import StreamTable

# Exceeding this limit indicates that data values are being used as JSON keys, which should not become columns.
MAX_FIELDS = 2_000
_RESERVED_COLUMNS = (
    *LINEAGE_COLUMNS,
    "rescued_data",
    "corrupt_line",
    "wide_line",
    "_line",
    "_texts",
    "_as_sent",
)
_FIELD_METADATA_KEY = "json_field"
_COVERAGE_SCHEMA = (
    "field_name string, first_seen_at timestamp, filled_rows bigint, total_rows bigint"
)


def get_stored_fields(schema: StructType) -> list[Field]:
    """Return the JSON fields recorded in the column metadata of a table written by this module."""
    json_columns = (col for col in schema if _FIELD_METADATA_KEY in col.metadata)
    return [
        Field(col.metadata[_FIELD_METADATA_KEY], col.name, col.dataType.simpleString())
        for col in json_columns
    ]


def _extend_fields(fields: Sequence[Field], types: Mapping[str, str]) -> list[Field]:
    """Map each new field to a column. Unlike JSON keys, column names are case-insensitive; collisions get a suffix."""
    fields = list(fields)
    used_names = {
        name.lower()
        for name in ("", *_RESERVED_COLUMNS, *(field.column for field in fields))
    }
    for source in sorted(types.keys() - {field.source for field in fields}):
        name = source
        while name.lower() in used_names:
            name += "_"
        fields.append(Field(source, name, types[source]))
        used_names.add(name.lower())
    return fields


def _unknown_field_names(fields: Sequence[Field]) -> Column:
    known_names = F.from_json(
        F.lit(json.dumps([field.source for field in fields])), "array<string>"
    )
    return F.array_except(F.json_object_keys("_line"), known_names)


def _discover_new_fields(lines: DataFrame, fields: Sequence[Field]) -> list[str]:
    """Return the new field names to add as columns, most frequent first, keeping the total within ``MAX_FIELDS``.

    A line whose new fields alone would exceed the limit is ignored, so that it cannot use up the remaining capacity.
    """
    max_new_fields = MAX_FIELDS - len(fields)
    candidate_names = let(
        _unknown_field_names(fields),
        lambda names: F.when(F.size(names) <= max_new_fields, names),
    )
    field_counts = (
        lines.select(F.explode(candidate_names).alias("name")).groupBy("name").count()
    )
    return [
        name
        for name, _ in field_counts.orderBy(F.desc("count"), "name").take(
            max_new_fields
        )
    ]


def _parse_lines(
    lines: DataFrame, fields: Sequence[Field], *rescue_columns: str
) -> DataFrame:
    """Parse JSON lines into one column per field, storing the original field name in the column metadata.

    The field columns follow the lineage columns, ``rescue_columns`` and ``wide_line``.
    """
    json_columns = (
        column(field.column).alias(
            field.column, metadata={_FIELD_METADATA_KEY: field.source}
        )
        for field in fields
    )
    df = lines.withColumn(
        "wide_line", F.when(F.size(_unknown_field_names(fields)) > 0, F.col("_line"))
    )
    return rescue_payload(df, "_line", fields).select(
        *LINEAGE_COLUMNS, *rescue_columns, "wide_line", *json_columns
    )


def ingest_evolving(
    folder: str, table: StoredTable, now: datetime, max_files: int | None = None
) -> None:
    """Append new files with schema evolution: each new field adds a column, which is null for existing rows.

    Values are stored as strings, so a field can change its JSON type without data loss. The field-to-column mapping
    is persisted in the table schema.
    """

    def append_batch(batch: DataFrame, mark: CommitMarker) -> None:
        known_fields = get_stored_fields(table.schema)
        fields = _extend_fields(
            known_fields,
            dict.fromkeys(_discover_new_fields(batch, known_fields), "string"),
        )
        table.append(_parse_lines(batch, fields, "corrupt_line"), mark, evolve=True)

    table.create(
        StructType.fromDDL(
            "source_file string, ingested_at timestamp, corrupt_line string, wide_line string"
        )
    )
    for_each_batch(
        read_line_stream(table.spark, folder, now, max_files),
        table.checkpoint,
        append_batch,
    )


def compute_field_coverage(table: StoredTable) -> DataFrame:
    """Return when each field of an evolving table was first populated, with its non-null and total row counts."""

    def build_coverage_row(field: Field) -> tuple:
        is_not_null = column(field.column).isNotNull()
        return (
            field.source,
            F.min(F.when(is_not_null, F.col("ingested_at"))),
            F.count_if(is_not_null),
            F.count("*"),
        )

    rows = [build_coverage_row(field) for field in get_stored_fields(table.schema)]
    empty_df = create_local_dataframe(table.spark, [], _COVERAGE_SCHEMA)
    return (
        table.read()
        .select(inline_rows(empty_df.columns, rows))
        .where("filled_rows > 0")
        if rows
        else empty_df
    )


def _infer_field_types(spark: SparkSession, folder: str) -> dict[str, str]:
    lines = spark.read.load(folder, "text", "_line string", recursiveFileLookup=True)
    parsed = with_json_object(lines, "_line", "map<string, string>", "_members")
    return infer_types(
        parsed.select(F.explode("_members").alias("name", "text")),
        _discover_new_fields(lines, []),
    )


def ingest_inferred(
    folder: str, table: StreamTable, now: datetime, max_files: int = MAX_FILES_PER_BATCH
) -> list[BatchProgress]:
    """Append new files using the schema inferred on the first run. Later mismatches go to ``rescued_data``."""
    fields = (
        get_stored_fields(table.schema)
        if table.exists()
        else _extend_fields([], _infer_field_types(table.spark, folder))
    )
    if not fields:
        return []
    return table.fill(
        _parse_lines(
            read_line_stream(table.spark, folder, now, max_files),
            fields,
            "rescued_data",
            "corrupt_line",
        )
    )
