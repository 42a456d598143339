"""All-pairs scoring of queries and items in tiles of bounded size. Each tile emits only the top hits per query."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake.functions.columns import all_of, column
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.frames import union_by_name
from pitlake.operators.joins import join_lookup
from pitlake.operators.search import SearchConfig, top_k_hits
from pitlake.operators.shares import TASK, allocate_tasks

_BLOCKS_PER_TASK = 2
_BLOCKS_PER_SENDER = 4


class BlockInput(NamedTuple):
    """``rows`` to split into blocks of about ``block_rows`` rows. Rows with the same ``ids`` go to the same block."""

    rows: DataFrame
    ids: Sequence[str]
    block_rows: int


def group_by_filters(
    queries: DataFrame, items: DataFrame, filters: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Group items by the ``filters`` columns and replicate each query to every group it matches.

    Returns both DataFrames and the names of the added group columns. This scans the items once.
    """
    if not filters:
        return queries, items, []
    group_cols = {f"_group_{n}": column(name) for n, name in enumerate(filters)}
    items = items.withColumns(group_cols)
    group_lookup = items.select(*group_cols).distinct()
    for group_col, name in zip(group_cols, filters, strict=True):
        group_lookup = group_lookup.withColumn(
            name, F.explode(F.array_distinct(F.array(F.col(group_col), F.lit(None))))
        )
    return (
        join_lookup(queries, materialize_join_side(group_lookup), filters),
        items,
        list(group_cols),
    )


def search_tiles(
    queries: BlockInput,
    items: BlockInput,
    group_cols: Sequence[str],
    score_tile: Callable[[pa.Table, pa.Table], pa.Table],
    config: SearchConfig,
) -> DataFrame:
    """Apply ``score_tile`` to every pair of query block and item block within a group, and merge the hits.

    The task count scales with the number of shuffled rows, which are balanced across tasks to within one tile, so
    memory per task does not grow with table size. Tasks also buffer their shuffle output, so a side that is replicated
    to many tiles is first repartitioned across more tasks. Both inputs are read twice.
    """
    sides = {"_query_block": queries, "_item_block": items}

    def count_blocks(name: str) -> Column:
        return F.ceil(column("_filled", name))

    tagged = union_by_name(
        side.rows.select(*group_cols, F.lit(name).alias("_side"))
        for name, side in sides.items()
    )
    fractional_blocks = [
        (F.count_if(F.col("_side") == name) / side.block_rows).alias(name)
        for name, side in sides.items()
    ]
    counts = tagged.groupBy(*group_cols).agg(
        F.struct(*fractional_blocks).alias("_filled")
    )
    counts = counts.where(all_of(count_blocks(name) > 0 for name in sides))
    opposite_sides = dict(zip(sides, reversed(sides), strict=True))
    shuffled_blocks = {
        side: column("_filled", side) * count_blocks(other_side)
        for side, other_side in opposite_sides.items()
    }
    allocation = allocate_tasks(
        counts, group_cols, sum(shuffled_blocks.values()) / _BLOCKS_PER_TASK
    )
    [replication_tasks] = allocation.groups.agg(
        *(
            _replication_task_count(
                column("_filled", side), shuffled_blocks[side]
            ).alias(side)
            for side in sides
        )
    ).collect()
    tile_midpoint = (
        F.col("_query_block")
        + (F.col("_item_block") + 0.5) / count_blocks("_item_block")
    ) / count_blocks("_query_block")

    def replicate_to_tiles(side: str, other_side: str) -> DataFrame:
        """Hash each row into one block of ``side`` and replicate it for every block of ``other_side``."""
        df, id_cols, _ = sides[side]
        blocked = allocation.with_groups(df).withColumn(
            side, F.pmod(F.xxhash64(*id_cols), count_blocks(side))
        )
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitioned = (
            blocked.repartition(max(replication_tasks[side], cores), *id_cols)
            if replication_tasks[side]
            else blocked
        )
        tiled = partitioned.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), count_blocks(other_side) - 1))
        )
        # Re-alias the columns to avoid ambiguous references when a table is searched against itself.
        return allocation.dealt(
            tiled,
            tile_midpoint,
            [column(name).alias(name) for name in (*df.columns, *sides)],
        )

    tile_keys = [TASK, *sides, *group_cols]
    query_tiles, item_tiles = (
        replicate_to_tiles(side, other_side).groupBy(*tile_keys)
        for side, other_side in opposite_sides.items()
    )
    hits = query_tiles.cogroup(item_tiles).applyInArrow(
        score_tile, hit_schema(queries.rows, items.rows, config)
    )
    return top_k_hits(hits, config)


def _replication_task_count(input_blocks: Column, shuffled_blocks: Column) -> Column:
    """Return an aggregate for the number of tasks needed to replicate the input blocks, or null if fan-out is low."""
    has_high_fanout = F.sum(shuffled_blocks) > F.greatest(
        2 * F.sum(input_blocks), F.lit(_BLOCKS_PER_SENDER)
    )
    return F.when(has_high_fanout, F.ceil(F.sum(shuffled_blocks) / _BLOCKS_PER_SENDER))


def hit_schema(
    queries: DataFrame, items: DataFrame, config: SearchConfig
) -> StructType:
    """Build the schema of the hits that a task emits: query keys, item id, item details and score."""
    schema = StructType()
    for df, names in (
        (queries, config.query_keys),
        (items, [config.item_id, *config.details]),
    ):
        for name in names:
            schema.add(name, df.schema[name].dataType)
    return schema.add("score", "double")


def kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's ``k``-th highest score: the k-th highest of its per-slice maxima."""
    num_slices = min(4 * k, scores.shape[1])
    if not 0 < k <= num_slices:
        return np.full(len(scores), -np.inf)
    sliced_scores = scores[:, : scores.shape[1] // num_slices * num_slices].reshape(
        len(scores), -1, num_slices
    )
    return np.partition(
        np.fmax.reduce(sliced_scores, axis=1, initial=-np.inf), -k, axis=1
    )[:, -k]


def top_k_indices(
    query_indices: np.ndarray, scores: np.ndarray, config: SearchConfig
) -> np.ndarray:
    """Return the indices of each query's top-k scores, ordered by query and rank. Ties go to the lowest index."""
    order = np.lexsort((-scores.round(config.decimals), query_indices))
    sorted_queries = query_indices[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries)
        < config.k
    ]
