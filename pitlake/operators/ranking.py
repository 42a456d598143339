"""Latest-per-key deduplication and top-k selection. All operators reduce the data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.columns import column, quoted, struct_of


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values (column names or expressions) per key. Nulls sort lowest.

    Ties are broken by the highest remaining columns in schema order, so a retried task picks the same row. Without
    ``order_by`` this is a deterministic ``dropDuplicates``. Partial aggregation reduces a hot key to one row per task.
    """
    order_cols = [item for item in order_by if isinstance(item, str)]
    order_exprs = [
        quoted(item) if isinstance(item, str) else item.alias(f"_by_{n}")
        for n, item in enumerate(order_by)
    ]
    other_cols = [
        quoted(name) for name in df.columns if name not in (*keys, *order_cols)
    ]
    latest = df.groupBy(*map(quoted, keys)).agg(
        F.max(F.struct(*order_exprs, *other_cols)).alias("_latest")
    )
    return latest.select(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )


def latest_keeping_null_keys(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Like ``latest_per_key``, but keep all null-key rows. The ``order_by`` columns must uniquely identify a row."""
    with_fallback_key = df.withColumn(
        "_own_group", F.when(column(key).isNull(), struct_of(order_by))
    )
    return latest_per_key(with_fallback_key, [key, "_own_group"], order_by).drop(
        "_own_group"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with their 1-based rank in ``place``.

    Spark applies the limit inside each task before the shuffle, up to ``windowGroupLimitThreshold`` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def top_n(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` without a full sort, with their 1-based rank in ``place``."""
    top_rows = df.orderBy(*order_by).limit(n)
    ranked = top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
    # Reapply the limit: Spark pushes it down to a JDBC source even if the dialect has no LIMIT clause, which drops it.
    return ranked.where(F.col("place") <= n)
