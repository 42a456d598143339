"""Lookup joins that tolerate skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import all_of, column
from pitlake.operators.frames import inline_rows, union_by_name


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a per-key lookup table using null-safe equality and an optional ``where`` condition.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which is not
    the case for a lookup just aggregated on the join key. Null-safe equality hashes differently, so it forces a
    separate shuffle of the small side and keeps the join eligible for skew optimization.
    """
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    keys_match = all_of(
        F.equal_null(column(key), alias) for key, alias in key_aliases.items()
    )
    join_condition = keys_match if where is None else keys_match & where
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key exists in ``keys_df``."""
    return join_lookup(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def flag_parent_exists(
    df: DataFrame, parents_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag whether each row's key exists in ``parents_df``. Duplicate parent keys do not cause join fan-out."""
    parent_keys_df = (
        parents_df.select(key).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return join_lookup(df, parent_keys_df, [key], "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def find_orphan_keys(
    facts_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(key_column, key_value, fact_rows)`` for foreign key values with no dimension row, including nulls.

    ``dimensions`` maps each foreign key to the table it references. All keys are counted in one pass.
    """
    key_cols = ["key_column", "key_value"]
    fact_keys_df = facts_df.select(
        inline_rows(key_cols, [(key, column(key)) for key in dimensions])
    )
    dimension_keys_df = union_by_name(
        df.select(F.lit(key), key).toDF(*key_cols) for key, df in dimensions.items()
    )
    return (
        fact_keys_df.groupBy(*key_cols)
        .agg(F.count("*").alias("fact_rows"))
        .join(dimension_keys_df.distinct(), key_cols, "left_anti")
    )
