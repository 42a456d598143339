"""Shared configuration and ranking helpers for keyword search, vector search and rank fusion."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.operators.frames import union_by_name
from pitlake.operators.ranking import top_per_group

# Rank constant for reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
RRF_K = 60


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a top-``k`` search, with items identified by ``item_id`` and queries by ``query_keys``.

    ``filters`` are columns of both tables on which an item must match the query, unless the query's value is null. Hits
    are ranked by score rounded to ``decimals``, then by item id, so summation order cannot change a ranking.
    ``details`` are additional item columns that a vector search passes through to its hits.
    """

    query_keys: Sequence[str]
    item_id: str
    k: int
    filters: Sequence[str] = ()
    decimals: int = 6
    details: Sequence[str] = ()


def _rounded_score(config: SearchConfig) -> Column:
    """Round the score exactly as NumPy's ``round`` does, so that per-task and final rankings agree on ties."""
    scale = 10.0**config.decimals
    return F.rint(F.col("score") * scale) / scale


def top_k_hits(scored: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the top-k ``(place, item, score)`` rows for each query."""
    top_hits = top_per_group(
        scored,
        config.query_keys,
        [_rounded_score(config).desc(), config.item_id],
        config.k,
    )
    return top_hits.select(
        *config.query_keys, "place", config.item_id, *config.details, "score"
    )


def with_ranked_score(hits: DataFrame, config: SearchConfig) -> DataFrame:
    """Replace ``score`` with the rounded value used for ranking, so that ranks and scores are consistent."""
    return hits.withColumn("score", _rounded_score(config))


def fuse_rankings(rankings: Sequence[DataFrame], config: SearchConfig) -> DataFrame:
    """Merge rankings with reciprocal rank fusion, which does not require scores on a common scale."""
    hits = union_by_name(rankings).groupBy(*config.query_keys, config.item_id)
    return top_k_hits(
        hits.agg(F.sum(1.0 / (RRF_K + F.col("place"))).alias("score")), config
    )
