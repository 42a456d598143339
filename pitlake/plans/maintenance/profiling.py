"""Data profiling and health checks for the tables in a layer."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.columns import column
from pitlake.operators.frames import inline_rows, create_local_dataframe, union_by_name
from pitlake.operators.rules import QualityError
from pitlake.session import materialize


class FileTable(Protocol):
    """A table backed by files in storage directories."""

    def read(self) -> DataFrame: ...

    def folders(self) -> list[str]: ...


def _column_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Compute row, column and null counts in a single scan, returning one row per column."""
    column_stats = [
        (
            table_name,
            col_name,
            F.count("*"),
            len(df.columns),
            F.count_if(column(col_name).isNull()),
        )
        for col_name in df.columns
    ]
    return df.select(
        inline_rows(
            ["table_name", "column_name", "row_count", "column_count", "null_count"],
            column_stats,
        )
    )


def _files(spark: SparkSession, table_name: str, folders: list[str]) -> DataFrame:
    """Return each file's size and modification time from the file listing, without reading its contents."""
    if folders:
        files_df = spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    else:
        files_df = create_local_dataframe(
            spark, [(0, None)], "length bigint, modificationTime timestamp"
        )
    return files_df.select(
        F.lit(table_name).alias("table_name"), "length", "modificationTime"
    )


def profile(tables: Mapping[str, FileTable]) -> DataFrame:
    """Profile every column of each table. Empty tables are flagged with ``is_problem``, except quarantine tables."""
    counts_df = union_by_name(
        _column_counts(name, table.read()) for name, table in tables.items()
    )
    files_df = union_by_name(
        _files(counts_df.sparkSession, name, table.folders())
        for name, table in tables.items()
    )
    file_stats_df = files_df.groupBy("table_name").agg(
        F.round(F.sum("length") / 2**20, 2).alias("size_mb"),
        F.max("modificationTime").alias("last_modified"),
    )
    is_problem = (F.col("row_count") == 0) & ~F.col("table_name").contains("quarantine")
    return counts_df.withColumn("is_problem", is_problem).join(
        file_stats_df, "table_name", "left"
    )


def validate_table_health(tables: Mapping[str, FileTable]) -> DataFrame:
    """Return the profile, or raise ``QualityError`` if there are no tables or a non-quarantine table is empty."""
    if not tables:
        raise QualityError("The layer has no tables")
    profile_df = materialize(profile(tables))
    if (
        empty_tables := profile_df.where("is_problem")
        .select("table_name")
        .distinct()
        .collect()
    ):
        raise QualityError(
            f"Empty tables: {', '.join(sorted(row.table_name for row in empty_tables))}"
        )
    return profile_df
