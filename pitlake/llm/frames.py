"""DataFrame helpers shared by the operators: document keys, temporary column names and checkpointing."""

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import column
from pitlake.session import materialize_parquet, tuned

# Applied only while an operator runs one of its own steps. Small Arrow batches limit per-task buffer memory.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def document_key() -> Column:
    """Build a document key that handles null and duplicate ids. Rows with the same id and text share a key.

    Keys are never null, and sort by id with null ids last.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the type the key has when read back from a table, so joins need no cast and can reuse its partitioning.
    return key.cast("struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_preserving_columns(
    df: DataFrame,
    temp_columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` and drop the ``temp_columns`` it adds, preserving input columns with the same names."""
    safe_names = [
        unique_column_name(df, name.lower()) if name.lower() in temp_columns else name
        for name in df.columns
    ]
    return (
        transform(df.toDF(*safe_names))
        .select(*map(column, safe_names))
        .toDF(*df.columns)
    )


def count_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of about ``partition_size`` needed for ``total_size``, at least one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files.

    Later steps recover from the checkpoint after executor loss, and only one step's shuffle files are on disk at once.
    """
    with tuned(df.sparkSession, STEP_SETTINGS):
        return materialize_parquet(df)
