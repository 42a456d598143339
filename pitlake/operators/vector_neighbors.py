"""Approximate nearest neighbours for every vector in a table, within its scope. One algorithm handles all scope sizes.

A scope of n vectors is partitioned into about sqrt(n) k-means cells. The centroids are held in a DataFrame, so there
is no limit on the number of scopes or cells. The number of cells to probe is chosen per query, using each cell's
size, mean and variance to estimate how many true neighbours it contains. Tightly clustered data needs one or two
probes; for unclustered data or a very small scope, most cells are probed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pitlake.functions.columns import column
from pitlake.functions.vectors import l2_normalize, to_matrix, to_unit_matrix
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import join_lookup
from pitlake.operators.search import with_ranked_score
from pitlake.operators.vector_search import (
    BLOCK_ROWS,
    VectorSearch,
    knn_search_by_group,
    limit_duplicate_vectors,
)
from pitlake.session import materialize

DEFAULT_RECALL = 0.92

_KMEANS_ITERATIONS = 3
_ESTIMATES_PER_BATCH = 2**19
_BISECTIONS = 14
_MIN_DEVIATION = 1e-3


def approximate_neighbors(
    vectors: DataFrame,
    key_col: str,
    scope_col: str,
    k: int,
    dimensions: int,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Find each vector's approximate ``k`` nearest neighbours with the same ``scope_col``, or globally if it is null.

    Returns ``(key_col, place, neighbor_id, score)``, where the score is the exact cosine similarity. Self-matches are
    excluded. The approximation never shortens a result list, and each list has an expected recall of ``recall``.
    """
    config = VectorSearch([key_col], "neighbor_id", k, decimals=12, skip_own_id=True)
    probes, items = plan_probes(vectors, scope_col, config, dimensions, recall)
    return with_ranked_score(
        knn_search_by_group(probes, items, ["_scope", "cell_id"], config), config
    )


def plan_probes(
    vectors: DataFrame,
    scope_col: str,
    config: VectorSearch,
    dimensions: int,
    recall: float = DEFAULT_RECALL,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries, one row per probed cell, and the items. The join keys are ``_scope`` and ``cell_id``."""
    [key_col] = config.query_keys
    own_and_global_scope = F.explode(
        F.array_distinct(F.array(scope_col, F.lit(None)))
    ).alias("_scope")
    candidates = vectors.select(key_col, scope_col, own_and_global_scope, "embedding")
    candidates = candidates.select(
        key_col, "_scope", F.equal_null(scope_col, "_scope").alias("_asks"), "embedding"
    )
    scope_sizes = candidates.groupBy("_scope").agg(
        F.count("*").alias("_rows"), F.bool_or("_asks").alias("_asked")
    )
    members = join_lookup(
        candidates,
        materialize_join_side(scope_sizes.where("_asked").drop("_asked")),
        ["_scope"],
    )
    members = materialize(
        members.withColumn("_block", F.pmod(F.xxhash64(key_col), _block_count()))
    )

    def assign_cells(centroids: DataFrame) -> DataFrame:
        return _apply_with_scope_cells(
            members, centroids, _nearest_cell, "cell_id", "bigint"
        )

    def select_probes(queries: pa.Table, cells: pa.Table) -> pa.Array:
        return _select_probe_cells(queries, cells, config.k, recall)

    seed_groups = members.groupBy(
        "_scope",
        "_rows",
        F.pmod(F.xxhash64(key_col), F.ceil(F.sqrt("_rows"))).alias("cell_id"),
    )
    centroids = seed_groups.agg(
        l2_normalize(F.min_by("embedding", F.xxhash64(key_col, "_rows"))).alias(
            "centre"
        )
    )
    for _ in range(_KMEANS_ITERATIONS - 1):
        centroids = materialize(_compute_centroids(assign_cells(centroids), dimensions))
    assigned = materialize(assign_cells(centroids))
    items = limit_duplicate_vectors(
        assigned.withColumnRenamed(key_col, config.item_id), ["_scope"], config
    )
    items = materialize(
        items.select(config.item_id, "_scope", "_rows", "cell_id", "embedding")
    )
    cells = _compute_centroids(items, dimensions)
    routed = materialize(
        _apply_with_scope_cells(
            assigned.where("_asks"), cells, select_probes, "_cells", "array<bigint>"
        )
    )
    return routed.select(
        key_col, "_scope", F.explode("_cells").alias("cell_id"), "embedding"
    ), items.drop("_rows")


def _block_count() -> Column:
    return F.ceil(F.col("_rows") / BLOCK_ROWS)


def _compute_centroids(assigned: DataFrame, dimensions: int) -> DataFrame:
    mean = F.expr(f"array({', '.join(f'avg(_unit[{n}])' for n in range(dimensions))})")
    cells = assigned.withColumn("_unit", l2_normalize(F.col("embedding"))).groupBy(
        "_scope", "_rows", "cell_id"
    )
    return cells.agg(F.count("*").alias("size"), mean.alias("centre"))


def _apply_with_scope_cells(
    members: DataFrame,
    cells: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Array],
    output_col: str,
    sql_type: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to each block of a scope's members and all cells of that scope."""

    def append_column(block: pa.Table, scope_cells: pa.Table) -> pa.Table:
        return (
            block.append_column(output_col, func(block, scope_cells.sort_by("cell_id")))
            if len(block)
            else pa.table({})
        )

    replicated_cells = cells.select(
        *(column(name).alias(name) for name in cells.columns),
        F.explode(F.sequence(F.lit(0), _block_count() - 1)).alias("_block"),
    )
    cogrouped = members.groupBy("_scope", "_block").cogroup(
        replicated_cells.groupBy("_scope", "_block")
    )
    return cogrouped.applyInArrow(
        append_column,
        members.schema.toNullable().add(output_col, DataType.fromDDL(sql_type)),
    )


def _row_batches(num_rows: int, cells: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(num_rows), min(num_rows, num_rows * cells // _ESTIMATES_PER_BATCH + 1)
    )


def _nearest_cell(members: pa.Table, cells: pa.Table) -> pa.Array:
    vectors = to_unit_matrix(members["embedding"])
    centroids = to_matrix(cells["centre"])
    sq_norms = np.square(centroids).sum(axis=1)
    relative_distances = (
        sq_norms - 2 * vectors[batch] @ centroids.T
        for batch in _row_batches(len(vectors), len(centroids))
    )
    return cells["cell_id"].take(
        np.concatenate([batch.round(9).argmin(axis=1) for batch in relative_distances])
    )


def _select_probe_cells(
    queries: pa.Table, cells: pa.Table, k: int, recall: float
) -> pa.Array:
    """Select the fewest top-ranked cells per query that cover ``k`` candidates and ``recall`` of its expected hits."""
    vectors = to_unit_matrix(queries["embedding"])
    centroids = to_matrix(cells["centre"])
    cell_ids = cells["cell_id"].to_numpy()
    sizes = cells["size"].to_numpy()
    own_cell_idx = np.searchsorted(cell_ids, queries["cell_id"].to_numpy())
    variances = np.maximum(1 - np.square(centroids).sum(axis=1), 0)
    ratios = _variance_ratios(vectors, centroids[own_cell_idx])
    probe_cells = []
    for batch in _row_batches(len(vectors), len(centroids)):
        # A query cannot match itself, so exclude it from its own cell's size and mean.
        is_own_cell = own_cell_idx[batch, None] == np.arange(len(cell_ids))
        counts = sizes - is_own_cell
        mean_cosines = (
            vectors[batch] @ centroids.T * sizes - is_own_cell
        ) / np.maximum(counts, 1)
        # Unlike cosines, angles have about the same variance in near and far cells.
        std_devs = np.sqrt(ratios[batch, None] * variances) + _MIN_DEVIATION
        z_scores = _cell_z_scores(
            np.arccos(mean_cosines.clip(-1, 1)), std_devs, counts, k
        )
        order = np.argsort(-z_scores, axis=1)
        counts, expected_hits = (
            np.take_along_axis(arr, order, 1)
            for arr in (counts, counts * _normal_cdf(z_scores))
        )
        should_probe = expected_hits.cumsum(
            axis=1
        ) - expected_hits < recall * expected_hits.sum(axis=1, keepdims=True)
        should_probe |= counts.cumsum(axis=1) - counts < k
        probe_cells += [
            cell_ids[ranked[mask]]
            for ranked, mask in zip(order, should_probe, strict=True)
        ]
    return pa.array(probe_cells, pa.list_(pa.int64()))


def _variance_ratios(vectors: np.ndarray, assigned_centroids: np.ndarray) -> np.ndarray:
    """Return the fraction of the other vectors' residual variance along each vector, at least 1 / dimensions."""
    residuals = vectors - assigned_centroids
    sq_projections = (vectors @ (residuals.T @ residuals) * vectors).sum(
        axis=1
    ) - np.square((vectors * residuals).sum(axis=1))
    return np.maximum(
        sq_projections / max(np.square(residuals).sum(), 1e-12), 1 / vectors.shape[1]
    )


def _cell_z_scores(
    angles: np.ndarray, std_devs: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Bisect for the angular radius expected to contain ``k`` vectors, and return its z-score in each cell."""
    radius = np.full((len(angles), 1), np.pi / 2)
    step = np.pi / 4
    for _ in range(_BISECTIONS):
        z_scores = (radius - angles) / std_devs
        radius += np.where(
            (sizes * _normal_cdf(z_scores)).sum(axis=1, keepdims=True) < k, step, -step
        )
        step /= 2
    return z_scores


def _normal_cdf(z_scores: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 0.0002 (Page, 1977)."""
    return (
        1
        + np.tanh(np.sqrt(2 / np.pi) * z_scores * (1 + 0.044715 * np.square(z_scores)))
    ) / 2
