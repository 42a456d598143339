"""Partitioning of grouped rows by measured load, so that the work per task does not grow with table size.

Hash partitioning gives some tasks several groups and others none, and adaptive query execution sees only compressed
bytes. Here the cumulative load is split into equal ranges: small groups share a task, and a large group spans several.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import join_lookup

TASK = "_task"
# Number of hash buckets used to compute the cumulative load, so that no single task processes all groups.
_LANES = 64


class TaskAllocation(NamedTuple):
    """An assignment of ``groups``, identified by ``keys``, to contiguous ranges of ``tasks``."""

    groups: DataFrame
    keys: Sequence[str]
    lane_starts: list[float]
    tasks: int

    def with_groups(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row with the columns of its group."""
        if self.keys:
            return join_lookup(df, self.groups, self.keys, how)
        return df.withColumns(
            {name: self.groups.select(name).scalar() for name in self.groups.columns}
        )

    def dealt(
        self, df: DataFrame, fraction: Column, output_cols: Sequence[Column]
    ) -> DataFrame:
        """Repartition each row to the ``TASK`` at ``fraction`` of its group's range, keeping ``output_cols``.

        ``df`` must have the columns added by ``with_groups``.
        """
        group_offset = F.get(F.lit(self.lane_starts), "_lane") + F.col("_before")
        task_id = F.floor(
            (group_offset + fraction * F.col("_load"))
            * (self.tasks / (self.lane_starts[-1] or 1))
        )
        assigned = df.select(
            *output_cols,
            F.least(task_id, F.lit(self.tasks - 1)).cast("int").alias(TASK)
        )
        return assigned.repartitionById(self.tasks, TASK)


def allocate_tasks(
    groups: DataFrame, keys: Sequence[str], load: Column, min_load: float = 0
) -> TaskAllocation:
    """Allocate tasks to ``groups`` (one row per group), where ``load`` is the number of tasks a group would fill.

    Work is also spread to otherwise idle cores, as long as the load per task does not fall below ``min_load``.
    """
    with_load = groups.withColumn("_load", load.cast("double"))
    with_load = with_load.withColumn(
        "_lane", F.pmod(F.hash(*keys, "_load"), F.lit(_LANES))
    )
    preceding_window = (
        Window.partitionBy("_lane")
        .orderBy(*keys, "_load")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = materialize_join_side(
        with_load.withColumn(
            "_before", F.coalesce(F.sum("_load").over(preceding_window), F.lit(0.0))
        )
    )
    bucket_loads = dict(with_offsets.groupBy("_lane").sum("_load").collect())
    bucket_offsets = list(
        accumulate(
            (bucket_loads.get(bucket, 0) for bucket in range(_LANES)), initial=0.0
        )
    )
    cores = groups.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, int(bucket_offsets[-1] / min_load)) if min_load else cores
    return TaskAllocation(
        with_offsets,
        keys,
        bucket_offsets,
        max(1, usable_cores, math.ceil(bucket_offsets[-1])),
    )
