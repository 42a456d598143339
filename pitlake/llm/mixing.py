"""Resample sources to target mixture weights using Poisson replication.

A source's sampling rate is its target size divided by its current size. Each document's copy count is Poisson
distributed with that mean. Sampling uses a document hash, so it is deterministic across retries and partitionings.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.frames import count_partitions, unique_column_name
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.session import materialize

# Maps a source's name and current size to its weight. Weights need not sum to one.
type Weights = Callable[[Column, Column], Column]

PARTITION_BYTES = 128 * 2**20

# Beyond this many standard deviations, the Poisson tail mass is below the resolution of a 53-bit uniform sample.
_TAIL_DEVIATIONS = 10
_DRAW_BITS = 53
# Approximate row size, excluding the text.
_ROW_BYTES = 64


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Weight sources by name, with ``None`` for the null source. Unlisted sources get ``default_weight``."""
    if not all(
        0 <= weight < float("inf") for weight in (*weights.values(), default_weight)
    ):
        raise ValueError("Weights must be finite and not negative.")

    def get_weight(source: Column, _size: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default_weight)))

    return get_weight


def tempered_weights(exponent: float) -> Weights:
    """Weight sources by a power of their size: 1 preserves their proportions, and 0 weights them equally."""
    return lambda _source, size: F.pow(size, exponent)


def compute_sampling_rates(
    docs: DataFrame, weights: Weights, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Return ``(source, size, target_share, rate)`` for a mixture ``epochs`` times the size of ``docs``.

    ``size`` is the document size and defaults to the character count. Null is treated as a regular source. A source of
    size zero cannot meet a target share, so its rate is 0 and its weight is redistributed to the other sources.
    """
    return _build_sampling_plan(docs, weights, epochs, size).drop("bytes")


def _build_sampling_plan(
    docs: DataFrame, weights: Weights, epochs: float, size: Column | None
) -> DataFrame:
    if epochs < 0:
        raise ValueError("The number of epochs must not be negative.")
    size = F.coalesce(F.length("text") if size is None else size, F.lit(0))
    weight = F.when(
        F.col("size") > 0, weights(F.col("source"), F.col("size"))
    ).otherwise(0.0)
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ROW_BYTES
    source_stats_df = docs.groupBy("source").agg(
        F.sum(size).alias("size"), F.sum(row_bytes).alias("bytes")
    )
    source_stats_df = materialize(source_stats_df.withColumn("weight", weight))
    [[total_size, total_weight]] = source_stats_df.select(
        F.sum("size"), F.sum("weight")
    ).collect()
    target_share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(target_share * (epochs * (total_size or 0)), "size"), F.lit(0.0)
    )
    return source_stats_df.select(
        "source",
        "size",
        target_share.alias("target_share"),
        rate.alias("rate"),
        "bytes",
    )


def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of a truncated Poisson distribution, and its CDF starting at that count."""
    if mean <= 0:
        return 0, np.ones(1)
    half_width = _TAIL_DEVIATIONS * (np.sqrt(mean) + 2)
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width) + 1)
    # P(k) = P(k - 1) * mean / k. Work in log space to avoid overflow for large means.
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(mean) - np.log(counts[1:]))])
    cumulative_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(counts[0]), cumulative_weights / cumulative_weights[-1]


def _build_poisson_distributions(means: pa.Array) -> pa.Array:
    struct_type = pa.struct({"least": pa.int32(), "steps": pa.list_(pa.float64())})
    return pa.array(map(poisson_steps, means.to_pylist()), struct_type)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Resample and globally shuffle documents so that each ``source`` has its target share in expectation.

    Adds a 0-based ``copy_index`` and the sort key ``shuffle_key``. See ``compute_sampling_rates`` for the parameters.
    Null and empty texts have size zero, but are sampled at their source's rate. Rows with the same id and text get the
    same copy count and keys. Null ids are hashed like any other, and empty input produces empty output.
    Texts of any length and all other columns pass through, but existing columns with the two new names are overwritten.
    """
    source_col, distribution_col, hash_col = (
        unique_column_name(docs, name) for name in ("_source", "_law", "_draw")
    )
    distribution_udf = F.arrow_udf(
        _build_poisson_distributions, "struct<least: int, steps: array<double>>"
    )
    rates_df = _build_sampling_plan(docs, weights, epochs, size)
    [[expected_bytes]] = rates_df.select(
        F.ceil(F.sum(F.col("rate") * F.col("bytes")))
    ).collect()
    distributions_df = materialize_join_side(
        rates_df.select(
            F.col("source").alias(source_col),
            distribution_udf("rate").alias(distribution_col),
        )
    )

    hashed_df = docs.withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", "text"))
    uniform_sample = F.shiftrightunsigned(hash_col, 64 - _DRAW_BITS) / float(
        2**_DRAW_BITS
    )
    num_copies = F.col(distribution_col)["least"] + F.size(
        F.filter(
            F.col(distribution_col)["steps"],
            lambda cdf_value: cdf_value <= uniform_sample,
        )
    )
    replicated_df = hashed_df.join(
        distributions_df, F.col("source").eqNullSafe(F.col(source_col))
    ).withColumn(
        "copy_index",
        F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))),
    )
    keyed_df = replicated_df.withColumn(
        "shuffle_key", F.xxhash64(hash_col, "copy_index")
    )
    partitions = max(
        count_partitions(expected_bytes, PARTITION_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return _sort_by_hash(
        keyed_df.drop(source_col, distribution_col, hash_col), "shuffle_key", partitions
    )


def _sort_by_hash(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    """Sort globally by a 64-bit hash. Hashes are uniformly distributed, so range bounds need no sampling pass."""
    partition_id = F.shiftright((F.shiftright(key, 32) + 2**31) * partitions, 32)
    return rows.repartitionById(
        partitions, partition_id.cast("int")
    ).sortWithinPartitions(key)
