"""Compaction and clustering, which change a table's file layout without changing its rows."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitlake.lakehouse import Lakehouse
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import join_lookup
from pitlake.session import tuned
from pitlake.sources.filesystem import FileStats
from pitlake.sources.parquet import ParquetTable
from pitlake.sources.tables import StoredTable

TARGET_FILE_BYTES = 128 * 2**20
# Split even small tables into this many files so that readers can benefit from file skipping.
MIN_CLUSTERED_FILES = 16


@dataclass(frozen=True)
class CompactionResult:
    """A table's file count and size in bytes before and after compaction."""

    before: FileStats
    after: FileStats


def compact(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite only the partitions that have more files than needed at ``target_bytes`` per file."""
    df, stats_before = table.read(), table.footprint()

    def target_file_count(stats: FileStats) -> int:
        return max(1, math.ceil(stats.bytes / target_bytes))

    fragmented_partitions = [
        partition
        for partition, stats in table.footprints().items()
        if stats.files > target_file_count(stats)
    ]
    if fragmented_partitions and table.layout:
        aqe_settings = {
            "advisoryPartitionSizeInBytes": target_bytes,
            "coalescePartitions.parallelismFirst": "false",
        }
        with tuned(
            table.spark,
            {
                f"spark.sql.adaptive.{name}": value
                for name, value in aqe_settings.items()
            },
        ):
            table.replace_partitions(
                fragmented_partitions, table.read(fragmented_partitions)
            )
    elif fragmented_partitions:
        # Coalescing avoids a shuffle, but limits parallelism to one task per output file.
        num_files = target_file_count(stats_before)
        use_coalesce = num_files >= table.spark.sparkContext.defaultParallelism
        table.replace(
            df.coalesce(num_files) if use_coalesce else df.repartition(num_files)
        )
    return CompactionResult(stats_before, table.footprint())


def compact_tables(
    lake: Lakehouse, table_names: Iterable[str], target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, CompactionResult]:
    """Compact several tables and return their file counts and sizes before and after."""
    return {name: compact(lake.table(name), target_bytes) for name in table_names}


def cluster(
    source: ParquetTable | StoredTable,
    target: StoredTable,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write the source rows to the target sorted by ``columns``, in files with non-overlapping key ranges.

    Equal keys share a file. A hot key, with more rows than the average file, gets its own file so that reads of
    adjacent keys can skip it; there are fewer hot keys than files. Source and target may be the same table.
    """
    df = source.read()
    num_files = max(
        MIN_CLUSTERED_FILES, math.ceil(source.footprint().bytes / target_bytes)
    )
    hot_keys = (
        df.groupBy(*columns)
        .count()
        .where(F.col("count") > df.select(F.count("*") / num_files).scalar())
    )
    hot_key_ids = materialize_join_side(
        hot_keys.select(*columns, F.monotonically_increasing_id().alias("_heavy"))
    )
    range_partitioned = (
        join_lookup(df, hot_key_ids, columns, "left")
        .repartitionByRange(num_files, *columns)
        .sortWithinPartitions(*columns)
    )
    with_run_ids = range_partitioned.withColumn(
        "key_run", F.arrow_udf(_run_numbers, "bigint").asNondeterministic()("_heavy")
    )
    target.replace(
        with_run_ids.drop("_heavy").sortWithinPartitions("key_run", *columns),
        split_by="key_run",
    )


def _run_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number a partition's runs of equal values: one per hot key, and one per range of other keys between them."""
    last_value, last_run_id = -1, 0
    for batch in batches:
        values = batch.fill_null(-1).to_numpy()
        run_ids = last_run_id + np.cumsum(np.diff(values, prepend=last_value) != 0)
        last_value, last_run_id = values[-1], run_ids[-1]
        yield pa.array(run_ids)
