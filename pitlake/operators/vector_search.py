"""Exact nearest neighbour search by cosine similarity. Queries and items need a non-null ``embedding`` column.

Query-item pairs are never materialized as rows. Each task multiplies a query block by an item block and emits only
the top k per query; Spark then merges these partial results.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitlake.functions.vectors import to_matrix
from pitlake.operators.ranking import top_per_group
from pitlake.operators.search import SearchConfig, top_k_hits
from pitlake.operators.tiles import (
    BlockInput,
    top_k_indices,
    group_by_filters,
    hit_schema,
    kth_score_lower_bound,
    search_tiles,
)
from pitlake.session import materialize

# Rows per block: 16 MB at 1,024 dimensions. At most one query block is ever broadcast.
BLOCK_ROWS = 4_096
_QUERIES_PER_PRODUCT = 256
# Divided by the embedding dimension to get the blocks per tile side. Larger tiles leave fewer hits to merge.
_TILE_DIMENSIONS = 2_048
_MAX_TILE_BLOCKS = 8


@dataclass(frozen=True)
class VectorSearch(SearchConfig):
    """Vector search configuration.

    ``above`` is an exclusive score threshold. ``skip_own_id`` excludes items whose id equals the first query key.
    """

    above: float = -np.inf
    skip_own_id: bool = False
    block_rows: int = BLOCK_ROWS


def knn_search(queries: DataFrame, items: DataFrame, config: VectorSearch) -> DataFrame:
    """Search all items. Broadcast the queries if they fit in one block; otherwise shuffle both sides into blocks."""
    queries = queries.select(
        *dict.fromkeys([*config.query_keys, *config.filters]), "embedding"
    )
    items = items.select(
        *dict.fromkeys([config.item_id, *config.details, *config.filters]), "embedding"
    )
    query_block = queries.limit(config.block_rows + 1).toArrow()
    if len(query_block) > config.block_rows:
        blocks_per_tile = (
            min(
                _MAX_TILE_BLOCKS,
                _TILE_DIMENSIONS // max(1, len(query_block["embedding"][0])),
            )
            or 1
        )
        grouped = group_by_filters(
            materialize(queries), materialize(items), config.filters
        )
        return knn_search_by_group(
            *grouped,
            replace(config, filters=(), block_rows=blocks_per_tile * config.block_rows),
        )

    queries_bc = queries.sparkSession.sparkContext.broadcast(query_block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _top_k_across_blocks(queries_bc.value, batches, config)

    return top_k_hits(
        items.mapInArrow(search_partition, hit_schema(queries, items, config)), config
    )


def knn_search_by_group(
    queries: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    config: VectorSearch,
) -> DataFrame:
    """Search only the items in each query's group. Large groups are split into blocks on both sides.

    Both inputs are read twice.
    """
    schema = to_arrow_schema(hit_schema(queries, items, config))

    def search_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        hits = _top_k_across_blocks(query_block, item_block.to_batches(), config)
        return pa.Table.from_batches(hits) if hits else schema.empty_table()

    inputs = BlockInput(queries, config.query_keys, config.block_rows), BlockInput(
        items, [config.item_id], config.block_rows
    )
    return search_tiles(*inputs, group_cols, search_tile, config)


def limit_duplicate_vectors(
    items: DataFrame, group_cols: Sequence[str], config: VectorSearch
) -> DataFrame:
    """Keep at most k + 1 copies of a vector per group. Ties are broken by lowest id, so the rest can never be hits."""
    dedup_keys = ["_hash", *group_cols, *config.filters, "embedding"]
    limited = top_per_group(
        items.withColumn("_hash", F.xxhash64("embedding")),
        dedup_keys,
        [config.item_id],
        config.k + 1,
    )
    return limited.drop("_hash", "place")


def _equality_matrix(
    query_values: pa.ChunkedArray, item_values: pa.ChunkedArray
) -> np.ndarray:
    """Return the pairwise equality matrix of query and item values. Nulls never match."""
    distinct_values = pc.unique(query_values).drop_null()
    query_codes = np.asarray(pc.index_in(query_values, distinct_values).fill_null(-1))
    return query_codes[:, None] == np.asarray(
        pc.index_in(item_values, distinct_values).fill_null(-2)
    )


def _top_k_across_blocks(
    queries: pa.Table, items: Iterable[pa.RecordBatch], config: VectorSearch
) -> list[pa.RecordBatch]:
    """Return each query's top k hits over all items, holding only one item block and the running top k in memory."""
    top_hits = []
    thresholds = np.full(len(queries), config.above, np.float64)
    for batch in items:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = pa.Table.from_batches([batch.slice(start, BLOCK_ROWS)])
            hits = pa.concat_tables(
                [*top_hits, _top_k_in_block(queries, block, thresholds, config)]
            ).sort_by(config.item_id)
            hits = hits.take(
                top_k_indices(
                    hits["_asking"].to_numpy(), hits["score"].to_numpy(), config
                )
            )
            top_hits = [hits]
            counts = np.bincount(hits["_asking"].to_numpy(), minlength=len(queries))
            has_k_hits = counts == max(config.k, 1)
            thresholds[has_k_hits] = hits["score"].to_numpy()[
                counts.cumsum()[has_k_hits] - 1
            ]
    if not top_hits:
        return []
    keys = {key: queries[key].take(hits["_asking"]) for key in config.query_keys}
    return pa.table(
        keys | {name: hits[name] for name in (config.item_id, *config.details, "score")}
    ).to_batches()


def _top_k_in_block(
    queries: pa.Table, items: pa.Table, thresholds: np.ndarray, config: VectorSearch
) -> pa.Table:
    """Return each query's top k hits in an item block, pruning those that score clearly below its threshold.

    The ``_asking`` column holds the query's row index.
    """
    items = items.sort_by(config.item_id)
    query_indices = [np.empty(0, int)]
    item_indices = [np.empty(0, int)]
    scores = [np.empty(0)]
    item_vectors = to_matrix(items["embedding"])
    item_sq_norms = np.einsum("ij,ij->i", item_vectors, item_vectors)
    for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
        batch = queries.slice(start, _QUERIES_PER_PRODUCT)
        vectors = to_matrix(batch["embedding"])
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        dot_products = vectors @ item_vectors.T
        # A query's norm does not affect its ranking, so only the top candidates are divided by it.
        projections = dot_products * (1 / _safe_norms(item_sq_norms))
        for name in config.filters:
            matches_filter = (
                _equality_matrix(batch[name], items[name])
                | np.asarray(batch[name].is_null())[:, None]
            )
            np.putmask(projections, ~matches_filter, np.nan)
        if config.skip_own_id:
            np.putmask(
                projections,
                _equality_matrix(batch[config.query_keys[0]], items[config.item_id]),
                np.nan,
            )
        min_scores = np.fmax(
            thresholds[start : start + len(batch)],
            kth_score_lower_bound(projections, config.k) / _safe_norms(sq_norms),
        )
        # A slightly lower score may still tie after rounding and win the tie-break on id.
        bounds = (min_scores - 2 * 10.0**-config.decimals) * _safe_norms(sq_norms)
        rows, columns = np.divmod(
            np.flatnonzero(projections >= bounds[:, None]), len(items)
        )
        cosines = dot_products[rows, columns] / _safe_norms(
            sq_norms[rows] * item_sq_norms[columns]
        )
        selected = np.flatnonzero(cosines > config.above)
        selected = selected[top_k_indices(rows[selected], cosines[selected], config)]
        query_indices.append(start + rows[selected])
        item_indices.append(columns[selected])
        scores.append(cosines[selected])
    hits = {
        name: items[name].take(np.concatenate(item_indices))
        for name in (config.item_id, *config.details)
    }
    return pa.table(
        {
            "_asking": np.concatenate(query_indices),
            **hits,
            "score": np.concatenate(scores),
        }
    )


def _safe_norms(sq_norms: np.ndarray) -> np.ndarray:
    """Convert squared norms to norms, using 1 for zero vectors to avoid division by zero."""
    return np.sqrt(np.where(sq_norms == 0, 1, sq_norms))
