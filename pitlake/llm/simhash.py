"""Near-duplicate detection with SimHash (Charikar, 2002), using exact comparison of fingerprint tiles.

A tile holds fingerprints with the same popcount (number of set bits). Tiles are compared all-pairs by Hamming distance,
using XOR and popcount. Tile pairs whose popcounts differ by more than the radius cannot match and are skipped.

Pruning by popcount alone would leave a quadratic number of tile pairs. Fingerprints are therefore first hashed into
buckets of a few thousand under several bit masks, so that any two within the radius share a bucket under at least one
mask (Manku et al., 2007).
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.columns import struct_of
from pitlake.llm.batches import map_texts
from pitlake.llm.components import find_connected_components, with_component_root
from pitlake.llm.frames import (
    document_key,
    count_partitions,
    settle,
    unique_column_name,
)
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import join_lookup

SEED = 42
BUCKET_ROWS = 4096
TILE_ROWS = 1024

_BITS = 64
_SHINGLES_PER_BATCH = 2**15
_EDGES_PER_FLUSH = 2**19


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null, empty and blank texts have the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bit_vectors = [
            _majority_bits(value or b"", shingle_words)
            for value in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(
            np.packbits(bit_vectors, axis=1, bitorder="little").view("<i8").ravel()
        )

    return map_texts(text, lambda: compute_fingerprints, "bigint")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, linking fingerprints within Hamming distance ``radius``.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null. Texts
    without words are clustered like any others. Duplicate rows are preserved, sharing an id does not link rows, and
    empty input gives empty output. Identical fingerprints form a single node, so exact duplicates are never expanded
    into pairs. Texts may have any length, and other columns are ignored.
    """
    fingerprints, nodes = _cluster_fingerprints(docs, shingle_words, radius)
    components = join_lookup(nodes, _get_canonical_documents(nodes), ["root"])
    labels = components.select(
        "fingerprint", F.col("key")["doc_id"].alias("component_id")
    )
    return join_lookup(
        fingerprints.select("key.doc_id", "fingerprint"), labels, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per component of ``simhash_components``: the row with the smallest id, nulls last.

    Ties on id are broken by a hash of the text, and ties between duplicate documents by a hash of the other columns.
    All columns pass through, regardless of their names.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    canonical_docs = _get_canonical_documents(
        _cluster_fingerprints(docs, shingle_words, radius)[1]
    )
    candidates = docs.withColumn(key_col, document_key()).join(
        canonical_docs.select(F.col("key").alias(key_col)), key_col, "left_semi"
    )
    non_text_cols = struct_of(name for name in docs.columns if name != "text")
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(non_text_cols))
    )
    return (
        candidates.withColumn(rank_col, F.row_number().over(dedup_window))
        .where(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, fingerprint)`` for each row, and ``first_key`` and ``root`` for each distinct fingerprint."""
    fingerprints = settle(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    nodes = settle(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    )
    return fingerprints, with_component_root(
        nodes,
        find_connected_components(
            find_near_duplicate_edges(nodes.select("fingerprint"), radius)
        ),
        "fingerprint",
    )


def _get_canonical_documents(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("root").agg(F.min("first_key").alias("key"))


def bucket_masks(
    radius: int, num_fingerprints: int, bucket_rows: int = BUCKET_ROWS
) -> list[int]:
    """Return signed integer bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    With the bits split into ``radius + n`` blocks, at least ``n`` blocks match exactly. A larger ``n`` needs more masks
    but is more selective, so ``n`` is chosen to minimize the comparisons for ``num_fingerprints`` fingerprints.
    """

    def estimate_comparisons(equal_blocks: int) -> float:
        key_cardinality = 2 ** (_BITS * equal_blocks / (radius + equal_blocks))
        return math.comb(radius + equal_blocks, equal_blocks) * max(
            bucket_rows, num_fingerprints / key_cardinality
        )

    equal_blocks = min(range(1, 6), key=estimate_comparisons)
    bits = np.int64(1) << np.arange(_BITS)
    block_masks = [
        int(block.sum()) for block in np.array_split(bits, radius + equal_blocks)
    ]
    return [
        sum(selected_masks)
        for selected_masks in combinations(block_masks, equal_blocks)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    bucket_rows: int = BUCKET_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges over distinct ``fingerprint`` values with the same connectivity as all pairs within ``radius`` bits.

    Each task reduces its matching pairs to a spanning forest.
    """
    if not 0 <= radius < _BITS:
        raise ValueError("The radius must be between 0 and 63 bits.")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, buffer_size = [], 0
        for batch in batches:
            for tile, other_tile in zip(
                batch["members"], batch["other_members"], strict=True
            ):
                left = tile.values.to_numpy()
                right = other_tile.values.to_numpy()
                matches = np.flatnonzero(
                    np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
                )
                edge_buffer.append(
                    np.stack([left[matches // len(right)], right[matches % len(right)]])
                )
                buffer_size += len(matches) + 1
                if buffer_size > _EDGES_PER_FLUSH:
                    yield _build_spanning_forest(np.hstack(edge_buffer))
                    edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield _build_spanning_forest(np.hstack(edge_buffer))

    tiles = settle(_build_tiles(fingerprints, radius, bucket_rows, tile_rows))
    other_tiles = tiles.toDF("bucket", "other_ones", "other_slot", "other_members")
    popcount_diff = F.col("other_ones") - F.col("ones")
    pairs = tiles.drop("members").join(other_tiles.drop("other_members"), "bucket")
    pairs = pairs.where(
        popcount_diff.between(1, radius)
        | (popcount_diff == 0) & (F.col("slot") <= F.col("other_slot"))
    )
    pairs_with_members = pairs.join(tiles, ["bucket", "ones", "slot"]).join(
        other_tiles, ["bucket", "other_ones", "other_slot"]
    )
    return pairs_with_members.select("members", "other_members").mapInArrow(
        compare_tiles, "node bigint, root bigint"
    )


def _build_tiles(
    fingerprints: DataFrame, radius: int, bucket_rows: int, tile_rows: int
) -> DataFrame:
    """Return ``(bucket, ones, slot, members)`` tiles. Groups skewed by near duplicates are salted across slots."""
    num_fingerprints = fingerprints.count()
    fingerprint = F.col("fingerprint")
    masks = bucket_masks(radius, num_fingerprints, bucket_rows)
    num_buckets = count_partitions(num_fingerprints, bucket_rows)
    bucketed = fingerprints.select(
        fingerprint,
        F.posexplode(F.lit(masks).cast("array<bigint>")).alias("way", "mask"),
    )
    bucket = F.col("way").cast("bigint") * num_buckets + F.pmod(
        F.xxhash64(fingerprint.bitwiseAND(F.col("mask"))), F.lit(num_buckets)
    )
    bucketed = bucketed.select(
        bucket.alias("bucket"), F.bit_count(fingerprint).alias("ones"), fingerprint
    )
    slot_counts = bucketed.groupBy("bucket", "ones").agg(
        F.ceil(F.count("*") / tile_rows).alias("slots")
    )
    bucketed = join_lookup(
        bucketed,
        materialize_join_side(slot_counts.where("slots > 1")),
        ["bucket", "ones"],
        "left",
    )
    slot = F.pmod(F.xxhash64(fingerprint, "bucket"), F.coalesce("slots", F.lit(1)))
    return bucketed.groupBy("bucket", "ones", slot.alias("slot")).agg(
        F.collect_list(fingerprint).alias("members")
    )


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges[:, edges[0] != edges[1]], return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
