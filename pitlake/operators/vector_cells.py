"""Inverted file (IVF) index cells: k-means centroid training, cell assignment and nearest-cell probing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.vectors import to_list_array, to_unit_matrix
from pitlake.session import materialize

# Centroids are broadcast, so their total size is capped: 128 MB, or 262,144 cells of 64 dimensions.
MAX_CENTROID_ELEMENTS = 2**24
# Training has converged when an iteration reassigns at most this fraction of the vectors.
SETTLED_SHARE = 0.04
MAX_PASSES = 100

_SEED_VECTORS_PER_CELL = 32
_MAX_SEED_ELEMENTS = 2**23
_SEED_ITERATIONS = 10
_DISTANCES_PER_BATCH = 2**21
# Upper bound on the rounding error between scalar multiples of a vector after normalization.
_DIRECTION_TOLERANCE = 1e-5


def _nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return each unit vector's ``count`` nearest cells, by distance rounded to six decimals and then by cell id."""

    def nearest_in_batch(batch: np.ndarray) -> np.ndarray:
        distances = np.sqrt(np.maximum(1 + sq_norms - 2 * batch @ centroids.T, 0))
        if count == 1:
            return distances.round(6).argmin(axis=1, keepdims=True)
        return (
            np.rint(distances * 1e6) * len(centroids) + np.arange(len(centroids))
        ).argpartition(count - 1)[:, :count]

    sq_norms = np.square(centroids).sum(axis=1)
    return np.vstack(
        [
            *map(
                nearest_in_batch,
                np.array_split(
                    vectors, len(vectors) * len(centroids) // _DISTANCES_PER_BATCH + 1
                ),
            )
        ]
    )


def _cell_stats(
    vectors: np.ndarray, centroids: np.ndarray, prev_centroids: np.ndarray
) -> np.ndarray:
    """Compute each cell's vector count, number of vectors reassigned since ``prev_centroids``, and vector sum."""
    cell_ids = _nearest_cells(vectors, centroids)
    stats = np.zeros((len(centroids), 2 + centroids.shape[1]))
    np.add.at(
        stats,
        cell_ids[:, 0],
        np.hstack(
            [
                np.ones_like(cell_ids),
                cell_ids != _nearest_cells(vectors, prev_centroids),
                vectors,
            ]
        ),
    )
    return stats


def _aggregate_cell_stats(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> np.ndarray:
    """Aggregate ``_cell_stats`` over a table. A task emits one sum per cell and dimension, regardless of row count."""
    shape = (len(centroids), 2 + centroids.shape[1])
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        (centroids, prev_centroids)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = sum(
            (
                _cell_stats(to_unit_matrix(b["embedding"]), *centroids_bc.value)
                for b in batches
            ),
            np.zeros(shape),
        )
        indices = np.flatnonzero(stats)
        yield pa.record_batch({"slot": indices, "amount": stats.flat[indices]})

    partial_stats = vectors.select("embedding").mapInArrow(
        aggregate_partition, "slot bigint, amount double"
    )
    merged_stats = (
        partial_stats.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    stats = np.zeros(shape)
    stats.flat[np.asarray(merged_stats["slot"])] = np.asarray(merged_stats["amount"])
    return stats


def _update_centroids(stats: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the cell means as the new centroids.

    Empty cells are reinitialized from the seeds farthest from any centroid, or dropped if all seeds match a centroid.
    """
    non_empty = stats[stats[:, 0] > 0]
    centroids = non_empty[:, 2:] / non_empty[:, :1]
    if len(centroids) == len(stats):
        return centroids
    distances = np.linalg.norm(
        seeds - centroids[_nearest_cells(seeds, centroids)[:, 0]], axis=1
    )
    farthest = np.argsort(-distances, kind="stable")[: len(stats) - len(centroids)]
    return np.vstack(
        [centroids, seeds[farthest[distances[farthest] > _DIRECTION_TOLERANCE]]]
    )


def _sample_seeds(vectors: DataFrame, cells: int) -> np.ndarray:
    """Take a bounded, deterministic sample of distinct vectors. Only the rows with the lowest hashes are shuffled."""
    sample_key = F.abs(F.xxhash64("embedding") / 2.0**63)
    [[distinct_count, dimensions]] = vectors.select(
        F.approx_count_distinct(sample_key), F.max(F.size("embedding"))
    ).collect()
    if not distinct_count:
        return np.empty((0, 0))
    if not 0 < cells * dimensions <= MAX_CENTROID_ELEMENTS:
        raise ValueError(
            f"The number of cells must be from 1 to {MAX_CENTROID_ELEMENTS // dimensions}"
        )
    sample_size = max(
        cells, min(cells * _SEED_VECTORS_PER_CELL, _MAX_SEED_ELEMENTS // dimensions)
    )
    candidates = (
        vectors.where(sample_key <= 2 * sample_size / distinct_count)
        .select("embedding")
        .distinct()
    )
    return to_unit_matrix(
        candidates.orderBy(sample_key).limit(sample_size).toArrow()["embedding"]
    )


def train_centroids(vectors: DataFrame, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means on all normalized vectors, one scan per iteration, initialized from a few seed vectors per cell.

    Returns the centroids used for cell assignment and the means of the resulting cells. There are fewer cells than
    requested only if there are fewer distinct unit vectors. Unlike MLlib's k-means, this caches nothing, reinitializes
    empty cells and stops as soon as few vectors are reassigned, which is sufficient for an index.
    """
    seeds = _sample_seeds(vectors, cells)
    if not len(seeds):
        return seeds, seeds
    centroids = seeds[:cells]
    for _ in range(_SEED_ITERATIONS):
        centroids = _update_centroids(_cell_stats(seeds, centroids, centroids), seeds)

    stats = _aggregate_cell_stats(vectors, centroids, centroids)
    for _ in range(MAX_PASSES):
        means = _update_centroids(stats, seeds)
        next_stats = _aggregate_cell_stats(vectors, means, centroids)
        if (
            stats[:, 0].all()
            and next_stats[:, 1].sum() <= SETTLED_SHARE * next_stats[:, 0].sum()
        ):
            return centroids, means
        centroids, stats = means, next_stats
    raise RuntimeError(f"The {cells} cells did not settle within {MAX_PASSES} passes")


def assign_cells(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add each vector's ``cell_id`` and the ``distance`` from the normalized vector to that cell's mean."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast((centroids, means))

    @F.arrow_udf("cell_id int, distance double")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        unit_vectors, (cell_centroids, cell_means) = (
            to_unit_matrix(embeddings),
            centroids_bc.value,
        )
        cell_ids = _nearest_cells(unit_vectors, cell_centroids)[:, 0].astype(np.int32)
        distances = np.linalg.norm(unit_vectors - cell_means[cell_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cell_ids, distances], ["cell_id", "distance"]
        )

    return vectors.withColumn(
        "_cell", assign_cell.asNondeterministic()("embedding")
    ).select(*vectors.columns, "_cell.*")


def probe_nearest_cells(
    queries: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    """Explode each query into one row per ``cell_id`` of its ``count`` nearest centroids, or of all if fewer exist."""
    centroids_bc, count = queries.sparkSession.sparkContext.broadcast(centroids), min(
        count, len(centroids)
    )

    @F.arrow_udf("array<int>")
    def nearest_cells(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            _nearest_cells(
                to_unit_matrix(embeddings), centroids_bc.value, count
            ).astype(np.int32)
        )

    routed = materialize(queries.withColumn("_cells", nearest_cells("embedding")))
    return routed.select(*queries.columns, F.explode("_cells").alias("cell_id"))
