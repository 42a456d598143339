"""Partition layouts for stored tables. The layout determines how much data a merge reads and rewrites."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from pitlake.functions.columns import quoted
from pitlake.operators.joins import filter_by_keys
from pitlake.operators.shares import TASK, TaskAllocation, allocate_tasks

PARTITION = "table_part"
IDS_PER_RANGE = 2**20
MAX_RANGES = 4_096
HASH_PARTITIONS = 64
# Minimum fraction of a task's load that justifies a separate output file.
_MIN_FILE_LOAD = 0.1
_HASH_STEPS = 2**30


class Layout(NamedTuple):
    """A table's partitioning and sort order.

    ``partition_by`` is a SQL expression for the partition value, which may contain only letters, digits and hyphens.
    """

    partition_by: str
    sort_by: Sequence[str] = ()

    def partition(self) -> Column:
        return F.coalesce(F.expr(self.partition_by).cast("string"), F.lit("none"))

    def shares(self, loads: DataFrame, scope: DataFrame) -> TaskAllocation:
        """Allocate write tasks to the partitions affected by ``scope``, weighted by total ``load`` in ``loads``."""
        partition_col = self.partition().alias(PARTITION)
        partition_loads = loads.groupBy(partition_col).agg(
            F.sum("load").alias("_tasks")
        )
        affected = filter_by_keys(
            partition_loads, scope.select(partition_col), [PARTITION]
        )
        return allocate_tasks(affected, [PARTITION], F.col("_tasks"), _MIN_FILE_LOAD)

    def arranged(
        self, df: DataFrame, allocation: TaskAllocation | None = None
    ) -> DataFrame:
        """Repartition and sort ``df`` for writing, splitting table partitions that are too large for one task.

        Without ``allocation``, splits are based on compressed size, and sorting may need many times that much space.
        """
        with_partition = df.withColumn(PARTITION, self.partition())
        if allocation is None:
            repartitioned = with_partition.hint("rebalance", PARTITION)
        else:
            columns = [F.col(quoted(name)) for name in with_partition.columns]
            fraction = F.pmod(F.xxhash64(*columns), F.lit(_HASH_STEPS)) / _HASH_STEPS
            repartitioned = allocation.dealt(
                allocation.with_groups(with_partition, "left"), fraction, columns
            ).drop(TASK)
        return repartitioned.sortWithinPartitions(PARTITION, *map(quoted, self.sort_by))


def id_range_layout(
    column: str,
    sort_by: Sequence[str] = (),
    width: int = IDS_PER_RANGE,
    partitions: int = MAX_RANGES,
) -> Layout:
    """Partition by ranges of ``width`` consecutive IDs, so that a batch of recent IDs affects few partitions.

    Ranges are assigned to partitions round-robin, which bounds the partition count for any ID distribution.
    """
    return Layout(
        f"pmod({quoted(column)} div {width}, {partitions})", list(sort_by or [column])
    )


def key_layout(schema: StructType, keys: Sequence[str]) -> Layout:
    """Partition on the first key, using ``id_range_layout`` for an integer key and hash partitioning otherwise."""
    if isinstance(schema[keys[0]].dataType, IntegralType):
        return id_range_layout(keys[0], keys)
    return Layout(f"pmod(xxhash64({quoted(keys[0])}), {HASH_PARTITIONS})", list(keys))


def history_layout(open_layout: Layout) -> Layout:
    """Build an SCD Type 2 layout. Closed versions are partitioned by UTC month of ``valid_to`` so merges skip them."""
    month = "left(string(date_from_unix_date(int(floor(unix_seconds(valid_to) / 86400)))), 7)"
    return open_layout._replace(
        partition_by=f"if(valid_to IS NULL, 'open-' || {open_layout.partition_by}, 'closed-' || {month})"
    )
