"""CSV and JSON files in landing folders."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.casts import NULL_MARKER
from pitlake.functions.columns import column, quoted
from pitlake.functions.times import timestamp_literal
from pitlake.operators.fields import infer_types
from pitlake.operators.frames import inline_rows
from pitlake.sources.filesystem import Folder
from pitlake.sources.tables import StoredTable

LINEAGE_COLUMNS = ("source_file", "ingested_at")

# RFC 4180 with a header. These options round-trip any string, including leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_MARKER,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Bronze tables may contain the default null marker as a literal string, so exports use a different marker.
EXPORT_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\NULL"}


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{quoted(name)} string" for name in columns)


def with_lineage(df: DataFrame, now: datetime) -> DataFrame:
    """Add ``source_file`` and ``ingested_at`` columns to a DataFrame read directly from a file source."""
    return df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "ingested_at": timestamp_literal(now),
        }
    )


def read_csv_as_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files as string columns, taking the column names from the header."""
    return spark.read.load(folder, "csv", recursiveFileLookup=True, **CSV_OPTIONS)


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files, inferring column types from all values.

    Spark's built-in inference would parse the gap ``+8.262`` as a number and the lap time ``1:36:12.345`` as a
    timestamp on the current date. Here both remain strings.
    """
    raw_df = read_csv_as_strings(spark, folder)
    unpivoted = raw_df.select(
        inline_rows(["name", "text"], [(name, column(name)) for name in raw_df.columns])
    )
    types = infer_types(unpivoted, raw_df.columns)
    return raw_df.withColumns(
        {name: column(name).cast(data_type) for name, data_type in types.items()}
    )


def read_file_stream(
    spark: SparkSession, folder: str, file_format: str, schema: str, **options: object
) -> DataFrame:
    """Stream files from a landing folder and its subfolders, regardless of file age."""
    Folder(spark, folder).make()
    return spark.readStream.load(
        folder,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFileAge="36500d",
        **options,
    )


def read_line_stream(
    spark: SparkSession, folder: str, now: datetime, max_files: int | None = None
) -> DataFrame:
    """Stream the non-blank lines of text files as a ``_line`` column, with lineage columns."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return with_lineage(
        read_file_stream(spark, folder, "text", "_line string", **options), now
    ).where("trim(_line) != ''")


def export_json_shards(df: DataFrame, path: str, num_files: int) -> StoredTable:
    """Export ``df`` as evenly sized JSON Lines files, replacing any previous export.

    Uses round-robin partitioning, so key skew does not produce uneven files. Call ``folders()`` on the result for
    the output location.
    """
    return StoredTable(df.sparkSession, path, "json").replace(df.repartition(num_files))
