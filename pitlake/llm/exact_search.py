"""Exact top-k inner-product search over a vector-approximation file (Weber, Schek and Blott, 1998).

The file stores each component's one-byte quantization cell in one column and the exact vectors in another. The filter
phase scans only the cells to compute lower and upper bounds on every score, and prunes pages that cannot contain one of
a query's results. The refinement phase reads exact vectors in descending order of upper bound, until no remaining
vector can reach the k-th best score. With the negated score as the distance, this is ascending order of the distance
lower bound.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pitlake.llm.batches import segment_indices, sizes_to_offsets, split_ranges_by_size
from pitlake.llm.frames import count_partitions, settle
from pitlake.operators.joins import join_lookup
from pitlake.operators.ranking import top_per_group

PAGE_COMPONENTS = 2**19
PAGES_PER_TASK = 64
QUERIES_PER_TASK = 4096
_BOUNDS_PER_BATCH = 2**20
# Every candidate meets this threshold, but skipped vectors (scored -inf) do not.
_MIN_SCORE_THRESHOLD = -sys.float_info.max
_CANDIDATE_PAGE_SCHEMA = (
    "query_id bigint, page bigint, upper double, lowers array<double>"
)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid ``(vec_id, embedding)`` rows, with components cast to bigint or double.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_integer = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    embedding = F.col("embedding").cast(
        "array<bigint>" if is_integer else "array<double>"
    )
    is_finite = F.forall(
        embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        F.col("vec_id").cast("bigint"), embedding.alias("embedding")
    )


def build_approximation_file(
    vectors: DataFrame, bits: int = 8, page_components: int = PAGE_COMPONENTS
) -> DataFrame:
    """Pack the valid vectors into pages that can be stored and searched repeatedly. Requires no shuffle.

    Within each page, every dimension is quantized into ``2 ** bits`` equal-frequency cells.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits.")

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy() + 1
            for start, end in split_ranges_by_size(
                sizes_to_offsets(sizes), page_components
            ):
                exact_vectors = _to_padded_matrix(batch["embedding"][start:end])
                ids, edges, cells = Page.of(
                    batch["vec_id"][start:end].to_numpy(), exact_vectors, bits
                )
                values = [ids, edges.ravel(), cells.tobytes(), exact_vectors.ravel()]
                yield pa.record_batch(
                    [[value] for value in values], [*Page._fields, "exact"]
                )

    valid_vectors = filter_valid_vectors(vectors)
    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = (
        f"ids array<bigint>, edges array<double>, cells binary, exact {embedding_type}"
    )
    # Page boundaries depend on row order, so materialize the pages before any downstream use.
    return settle(
        valid_vectors.mapInArrow(build_pages, schema).withColumn(
            "page", F.monotonically_increasing_id()
        )
    )


def exact_top_k(
    queries: DataFrame,
    pages: DataFrame,
    k: int,
    skip_own_id: bool = True,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products, ties broken by smaller id.

    ``queries`` has ``vec_id`` and ``embedding``, and ``pages`` comes from ``build_approximation_file``. Integer vectors
    give exact integer scores, which must fit in 64 bits. Shorter vectors are zero-padded. Every indexed row is a
    candidate, including duplicates; queries are deduplicated by id, keeping the greatest vector. A query returns fewer
    than ``k`` rows if there are fewer candidates, and none if the index is empty. Other columns are ignored, whatever
    their names. Each task handles about ``queries_per_task`` queries, even when many of them hit the same page.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    deduplicated = (
        filter_valid_vectors(queries).groupBy("vec_id").agg(F.max("embedding"))
    )
    queries = settle(deduplicated.toDF("query_id", "embedding"))
    page_bounds = settle(
        compute_score_bounds(queries, pages, k, skip_own_id, queries_per_task)
    )
    candidates = settle(prune_candidate_pages(page_bounds, k))
    hits = _compute_exact_scores(
        candidates, queries, pages, k, skip_own_id, queries_per_task
    )
    ranked = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def compute_score_bounds(
    queries: DataFrame,
    pages: DataFrame,
    k: int,
    skip_own_id: bool,
    queries_per_task: int,
) -> DataFrame:
    """Compute score bounds for ``(query_id, embedding)`` rows without reading the exact vectors.

    Each task scans one shard of pages for one block of queries. For each page that may contain one of a query's top
    ``k`` in that shard, it returns the page's maximum ``upper`` bound and, as ``lowers``, those of its lower bounds
    that are in the shard's top ``k``.
    """
    num_blocks = count_partitions(queries.count(), queries_per_task)
    num_pages = pages.count()
    cores_per_block = pages.sparkSession.sparkContext.defaultParallelism // num_blocks
    bucket_counts = {
        "block": num_blocks,
        "shelf": max(
            count_partitions(num_pages, PAGES_PER_TASK), min(num_pages, cores_per_block)
        ),
    }

    def scan_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        vectors = _to_padded_matrix(block["embedding"].combine_chunks())
        upper_bounds = np.empty((len(block), len(shard)))
        lower_bounds = np.empty((len(block), len(shard), k))
        for page_idx, row in enumerate(shard.to_batches(1)):
            for query_slice, lower, upper in Page.from_row(row).bounds(
                vectors, query_ids if skip_own_id else None
            ):
                (
                    upper_bounds[query_slice, page_idx],
                    lower_bounds[query_slice, page_idx],
                ) = upper.max(axis=1), _top_k_per_row(lower, k)
        thresholds = np.maximum(
            _top_k_per_row(lower_bounds.reshape(len(block), len(shard) * k), k).min(
                axis=1
            ),
            _MIN_SCORE_THRESHOLD,
        )
        query_idx, page_idx = np.nonzero(upper_bounds >= thresholds[:, None])
        is_top_k = lower_bounds[query_idx, page_idx] >= thresholds[query_idx, None]
        top_lower_bounds = pa.ListArray.from_arrays(
            sizes_to_offsets(is_top_k.sum(axis=1)).astype(np.int32),
            lower_bounds[query_idx, page_idx][is_top_k],
        )
        page_ids = shard["page"].to_numpy()[page_idx]
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "page": page_ids,
                "upper": upper_bounds[query_idx, page_idx],
                "lowers": top_lower_bounds,
            }
        )

    def bucket_and_replicate(
        df: DataFrame, key_col: str, bucket_col: str, replica_col: str
    ) -> GroupedData:
        bucketed = df.withColumn(
            bucket_col,
            F.pmod(F.xxhash64(key_col), F.lit(bucket_counts[bucket_col])).cast("int"),
        )
        return bucketed.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))),
        ).groupBy(*bucket_counts)

    shards = bucket_and_replicate(
        pages.select("page", *Page._fields), "page", "shelf", "block"
    )
    return (
        bucket_and_replicate(queries, "query_id", "block", "shelf")
        .cogroup(shards)
        .applyInArrow(scan_shard, _CANDIDATE_PAGE_SCHEMA)
    )


def prune_candidate_pages(page_bounds: DataFrame, k: int) -> DataFrame:
    """Keep the pages from ``compute_score_bounds`` that can reach a query's k-th highest lower bound (``floor``)."""
    lower_bounds = page_bounds.select("query_id", F.explode("lowers").alias("floor"))
    thresholds = top_per_group(lower_bounds, ["query_id"], [F.desc("floor")], k).where(
        F.col("place") == k
    )
    joined = join_lookup(page_bounds, thresholds, ["query_id"], "left").fillna(
        {"floor": _MIN_SCORE_THRESHOLD}
    )
    return joined.where("upper >= floor").select("query_id", "page", "floor")


def _compute_exact_scores(
    candidates: DataFrame,
    queries: DataFrame,
    pages: DataFrame,
    k: int,
    skip_own_id: bool,
    queries_per_task: int,
) -> DataFrame:
    """Return the top ``(query_id, vec_id, score)`` rows per query-page pair. Hot pages are salted to limit skew."""
    element_types = (
        queries.schema["embedding"].dataType.elementType,
        pages.schema["exact"].dataType.elementType,
    )
    is_integer = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    sql_type, score_type = (
        ("bigint", np.int64) if is_integer else ("double", np.float64)
    )

    def search_page(page_queries: pa.Table, page: pa.Table) -> pa.Table:
        query_ids = page_queries["query_id"].to_numpy()
        vectors = _to_padded_matrix(page_queries["embedding"].combine_chunks())
        top_hits = [
            TopKHits(k, score_type, threshold)
            for threshold in page_queries["floor"].to_numpy()
        ]
        [row] = page.to_batches()
        Page.from_row(row).search(
            vectors,
            row["exact"].flatten().to_numpy(),
            top_hits,
            query_ids if skip_own_id else None,
        )
        return pa.table(
            {
                "query_id": query_ids.repeat([len(hits.ids) for hits in top_hits]),
                "vec_id": np.concatenate([hits.ids for hits in top_hits]),
                "score": np.concatenate([hits.scores for hits in top_hits]),
            }
        )

    salt_counts = candidates.groupBy("page").agg(
        F.ceil(F.count("*") / queries_per_task).alias("turns")
    )
    salted = join_lookup(candidates, salt_counts, ["page"]).withColumn(
        "turn", F.pmod(F.xxhash64("query_id"), "turns")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    grouped_pages = (
        join_lookup(pages, salt_counts, ["page"])
        .withColumn("turn", all_salts)
        .drop("turns")
        .groupBy("page", "turn")
    )
    grouped_queries = join_lookup(salted.drop("turns"), queries, ["query_id"]).groupBy(
        "page", "turn"
    )
    return grouped_queries.cogroup(grouped_pages).applyInArrow(
        search_page, f"query_id bigint, vec_id bigint, score {sql_type}"
    )


class TopKHits:
    """The running top-k hits of one query, in rank order, and the number of exact vectors read for it.

    ``floor`` is the pruning threshold: a score that ``k`` candidates are known to reach.
    """

    def __init__(
        self, k: int, score_type: type, floor: float = _MIN_SCORE_THRESHOLD
    ) -> None:
        self.k, self.floor = k, floor
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, score_type)
        self.vectors_read = 0

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        self.vectors_read += len(ids)
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            self.floor = max(self.floor, float(self.scores[-1]))


class Page(NamedTuple):
    """A page of quantized vectors. In dimension ``d``, cell ``c`` spans ``edges[d, c]`` to ``edges[d, c + 1]``."""

    ids: np.ndarray
    edges: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, exact_vectors: np.ndarray, bits: int) -> "Page":
        columns = exact_vectors.T.astype(np.float64)
        edges = np.sort(columns)[
            :, np.linspace(0, len(ids) - 1, 2**bits + 1).round().astype(int)
        ]
        cells = [
            np.searchsorted(dim_edges[1:-1], column, "right")
            for dim_edges, column in zip(edges, columns, strict=True)
        ]
        return cls(ids, edges, np.array(cells, np.uint8))

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> "Page":
        ids, edges = (row[name].flatten().to_numpy() for name in ("ids", "edges"))
        cells = np.frombuffer(row["cells"][0].as_buffer(), np.uint8).reshape(
            -1, len(ids)
        )
        return cls(ids, edges.reshape(len(cells), -1), cells)

    def search(
        self,
        queries: np.ndarray,
        exact_vectors: np.ndarray,
        top_hits: list[TopKHits],
        skipped_ids: np.ndarray | None,
    ) -> None:
        """Update each query's ``top_hits`` from this page. ``exact_vectors`` holds the page's vectors, flattened."""
        num_dims = min(queries.shape[1], len(self.cells))
        exact_vectors = exact_vectors.reshape(len(self.ids), -1)[:, :num_dims]
        for query_slice, _, upper_bounds in self.bounds(queries, skipped_ids):
            for query, hits, upper in zip(
                queries[query_slice, :num_dims],
                top_hits[query_slice],
                upper_bounds,
                strict=True,
            ):
                candidates = np.flatnonzero(upper >= hits.floor)
                candidates = candidates[np.argsort(-upper[candidates])]
                batch_size = hits.k
                while len(candidates):
                    batch = candidates[:batch_size]
                    candidates = candidates[batch_size:]
                    hits.offer(
                        self.ids[batch], (exact_vectors[batch] * query).sum(axis=1)
                    )
                    candidates = candidates[upper[candidates] >= hits.floor]
                    batch_size = 2 * batch_size

    def bounds(
        self, queries: np.ndarray, skipped_ids: np.ndarray | None
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each query batch's slice with the lower and upper score bounds implied by each vector's cells.

        Both bounds are ``-inf`` for vectors that a query skips.
        """
        num_dims = min(queries.shape[1], len(self.cells))
        edges = self.edges[:num_dims]
        cells = self.cells[:num_dims].astype(np.intp)
        low = np.take_along_axis(edges, cells, 1)
        high = np.take_along_axis(edges, cells + 1, 1)
        rounding_error = (
            (num_dims + 4)
            * np.finfo(np.float64).eps
            * np.maximum(np.abs(low), np.abs(high))
        )
        centres = (low + high) / 2
        radii = (high - low) / 2 + rounding_error
        batch_size = count_partitions(_BOUNDS_PER_BATCH, len(self.ids))
        for start in range(0, len(queries), batch_size):
            query_slice = slice(start, start + batch_size)
            query_batch = queries[query_slice, :num_dims].astype(np.float64)
            approx_scores = query_batch @ centres
            max_error = np.abs(query_batch) @ radii
            if skipped_ids is not None:
                approx_scores[skipped_ids[query_slice, None] == self.ids] = -np.inf
            yield query_slice, approx_scores - max_error, approx_scores + max_error


def _top_k_per_row(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` largest values of each row, unsorted and padded with ``-inf`` if needed."""
    if (pad_width := k - matrix.shape[1]) > 0:
        return np.pad(matrix, ((0, 0), (0, pad_width)), constant_values=-np.inf)
    return np.partition(matrix, -k, axis=1)[:, -k:]


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to a common width of at least 1."""
    sizes = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=1)), components.dtype)
    matrix[segment_indices(sizes)] = components
    return matrix
