"""Skew-resistant alternatives to window functions.

A window function shuffles a whole group to one task. These operators aggregate first, compute on the small aggregate
and join it back, so groups can be of any size. They read their input twice: pass a stored or materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import join_lookup

STEPS_PER_BLOCK = 65_536


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add named aggregates of each row's group, like ``aggregate OVER (PARTITION BY keys)``."""
    return join_lookup(
        df, materialize_join_side(df.groupBy(*keys).agg(*aggregates)), keys
    )


def with_share(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of the group total of ``value_col``; null when that total is 0."""
    with_totals = with_group_aggregates(df, keys, F.sum(value_col).alias(output_col))
    return with_totals.withColumn(output_col, F.try_divide(value_col, output_col))


def with_rank(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the rank within the group by descending ``score_cols``. Ties share a rank and leave a gap, like ``RANK``."""
    tie_counts = df.groupBy(*keys, *score_cols).agg(F.count("*").alias("_ties"))
    running_count = F.sum("_ties").over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, score_cols))
    )
    ranks = tie_counts.select(
        *keys,
        *score_cols,
        (running_count - F.col("_ties") + 1).cast("int").alias(output_col),
    )
    return join_lookup(df, materialize_join_side(ranks), [*keys, *score_cols])


def with_running_total(
    df: DataFrame, keys: Sequence[str], step_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the group's inclusive running total of ``value_col``, ordered by ``step_col``. Tied rows share a total."""
    step_totals = df.groupBy(*keys, step_col).agg(F.sum(value_col).alias(output_col))
    running_totals = step_totals.withColumn(
        output_col, F.sum(output_col).over(Window.partitionBy(*keys).orderBy(step_col))
    )
    return join_lookup(df, running_totals, [*keys, step_col])


def with_overall_running_total(
    df: DataFrame, step_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the global running total of a non-null ``value`` to a DataFrame with one row per integer ``step_col``.

    Blocks of steps are summed in parallel; only the block totals are shuffled to a single task.
    """
    with_blocks = df.withColumn("_block", F.floor(F.col(step_col) / STEPS_PER_BLOCK))
    block_totals = with_blocks.groupBy("_block").agg(F.sum(value).alias("_amount"))
    preceding_total = F.sum("_amount").over(Window.orderBy("_block")) - F.col("_amount")
    offsets = block_totals.select("_block", preceding_total.alias("_offset"))
    block_cumsum = F.sum(value).over(Window.partitionBy("_block").orderBy(step_col))
    return with_blocks.join(offsets, "_block").select(
        *df.columns, (F.col("_offset") + block_cumsum).alias(output_col)
    )
