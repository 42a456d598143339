"""Exact substring deduplication (Lee et al., 2022): remove substrings of a minimum length seen in an earlier document.

A single suffix array over the corpus would have to fit on one machine. Instead, the corpus is split into ``fragments``
so that identical substrings are routed to the same one of many small suffix arrays. Documents stay in *blocks*, which
send two rounds of requests to *shards*:

1. Count the occurrences of each anchor. A unique anchor cannot be part of a duplicate, so most text is never sent to a
   shard. An anchor too frequent for one suffix array is a hot key (*crowded*), and its windows are partitioned by their
   own hashes.
2. Find the windows of the remaining fragments that occur in an earlier document. Shards do this by interval expansion.

Each block deduplicates its requests, so copies and common passages reach a shard once per block. Responses are returned
in request order, so positions do not need to be shuffled.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.batches import binary_array, byte_buffers, sizes_to_offsets
from pitlake.llm.fragments import (
    MASK_DTYPE,
    DeduplicatedFragments,
    FragmentSplitter,
    merge_masks,
)
from pitlake.llm.frames import count_partitions, settle

BLOCK_BYTES = 4 * 2**20

_ROW_BYTES = 32
_UNIQUE, _SHARED, _CROWDED = range(3)
_ANCHOR_COUNT_DTYPE = np.dtype([("route", np.uint64), ("count", np.uint16)])
_MAX_ANCHOR_COUNT = np.iinfo(np.uint16).max
_MESSAGE_SCHEMA = "block bigint, shard bigint, payload binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans as end-exclusive byte
    offsets, the ``kept`` bytes, and those bytes as ``text``, where partial characters become replacement characters.

    Substrings are matched against the original input and never span documents. Null texts are treated as empty. Repeats
    within a document, or between rows with the same id, are kept, so duplicate rows get identical results. Null ids
    sort last. Empty input gives empty output. ``block_bytes`` sets how much text a task holds at a time; it does not
    affect the result, and longer texts are still processed whole. Other columns are ignored, regardless of their names.
    """
    if not 1 <= min_length <= 2**16:
        raise ValueError("The minimum length must be between 1 and 65,536 bytes.")
    splitter = FragmentSplitter(min_length)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    binary_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes.alias("data")
    )
    [[total_bytes]] = binary_docs.select(
        F.sum(F.octet_length("data").cast("bigint") + _ROW_BYTES)
    ).collect()
    num_partitions = max(
        count_partitions(total_bytes, block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = binary_docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "data"), F.lit(num_partitions))
    ).groupBy("block")

    def build_count_requests(block: pa.Table) -> pa.Table:
        return _Block(block, splitter).anchor_parcels(num_partitions)

    def build_window_requests(block: pa.Table, anchor_classes: pa.Table) -> pa.Table:
        return _Candidates(_Block(block, splitter), anchor_classes).parcels(
            num_partitions
        )

    def remove_duplicates(block: pa.Table, responses: pa.Table) -> pa.Table:
        is_mask = responses["is_mask"].to_numpy()
        return _Candidates(_Block(block, splitter), responses.filter(~is_mask)).remove(
            responses.filter(is_mask)
        )

    count_requests = blocks.applyInArrow(build_count_requests, _MESSAGE_SCHEMA)
    anchor_classes = settle(
        _process_shard_requests(
            count_requests,
            _ANCHOR_COUNT_DTYPE,
            lambda anchors: _classify_anchors(anchors, splitter.max_per_route),
        )
    )
    window_requests = blocks.cogroup(anchor_classes.groupBy("block")).applyInArrow(
        build_window_requests, _MESSAGE_SCHEMA
    )
    masks = settle(
        _process_shard_requests(
            window_requests, splitter.record, splitter.earlier_windows
        )
    )
    responses = anchor_classes.withColumn("is_mask", F.lit(False)).union(
        masks.withColumn("is_mask", F.lit(True))
    )
    result = blocks.cogroup(responses.groupBy("block")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _pack_shard_requests(block: int, requests: np.ndarray, num_shards: int) -> pa.Table:
    """Pack requests, which must be sorted by route, into one row per destination shard.

    Spark's shuffle codec only compresses repeats, which distinct fragments lack, so payloads are entropy-coded here.
    """
    shard_ids, starts = np.unique(
        (requests["route"] >> 32) * np.uint64(num_shards) >> 32, return_index=True
    )
    compress = zstandard.ZstdCompressor(1).compress
    bounds = pairwise([*starts.tolist(), len(requests)])
    payloads = pa.array(
        [compress(requests[start:end].tobytes()) for start, end in bounds], pa.binary()
    )
    return pa.table(
        {
            "block": np.full(len(shard_ids), block),
            "shard": shard_ids.astype(np.int64),
            "payload": payloads,
        }
    )


def _process_shard_requests(
    messages: DataFrame,
    request_dtype: np.dtype,
    handler: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply ``handler`` to all of a shard's requests at once, replacing each payload with its responses."""

    def process_shard(shard: pa.Table) -> pa.Table:
        requests = list(
            map(zstandard.ZstdDecompressor().decompress, shard["payload"].to_pylist())
        )
        responses = handler(np.frombuffer(b"".join(requests), request_dtype))
        payloads = binary_array(
            responses,
            sizes_to_offsets(list(map(len, requests)))
            // request_dtype.itemsize
            * responses.itemsize,
        )
        return shard.select(["block", "shard"]).append_column("payload", payloads)

    return messages.groupBy("shard").applyInArrow(process_shard, _MESSAGE_SCHEMA)


def _unpack_shard_responses(messages: pa.Table, response_dtype: np.dtype) -> np.ndarray:
    """Return a block's responses in request order."""
    return byte_buffers(messages.sort_by("shard")["payload"].combine_chunks())[0].view(
        response_dtype
    )


def _classify_anchors(anchors: np.ndarray, max_per_route: int) -> np.ndarray:
    _, anchor_indices = np.unique(anchors["route"], return_inverse=True)
    totals = np.bincount(anchor_indices, anchors["count"])
    anchor_classes = np.select(
        [totals >= min(max_per_route, _MAX_ANCHOR_COUNT), totals > 1],
        [_CROWDED, _SHARED],
        _UNIQUE,
    )
    return anchor_classes.astype(np.uint8)[anchor_indices]


class _Block:
    """A group of documents and their fragments. Every stage rebuilds the same block, regardless of input row order."""

    def __init__(self, docs: pa.Table, splitter: FragmentSplitter) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        self.cutter = splitter
        self.number = docs["block"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.data, self.offsets = byte_buffers(docs["data"].combine_chunks())
        self.runs = splitter.runs(self.data, self.offsets)

    def anchor_parcels(self, num_shards: int) -> pa.Table:
        anchors, counts = np.unique(self.runs.anchors, return_counts=True)
        requests = np.empty(len(anchors), _ANCHOR_COUNT_DTYPE)
        requests["route"], requests["count"] = anchors, np.minimum(
            counts, _MAX_ANCHOR_COUNT
        )
        return _pack_shard_requests(self.number, requests, num_shards)

    def without(
        self, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        """Build the result rows by removing sorted, possibly overlapping spans of ``data`` from the given documents."""
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        doc_indices = doc_indices[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(self.offsets)))
        cumulative_removed = sizes_to_offsets(ends - starts)[span_offsets]
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        retained_bytes = self.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[doc_indices], ends - self.offsets[doc_indices]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "n_removed": np.diff(cumulative_removed),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": binary_array(retained_bytes, self.offsets - cumulative_removed),
            }
        )


class _Candidates:
    """The fragments of a block whose anchors occur more than once."""

    def __init__(self, block: _Block, anchor_responses: pa.Table) -> None:
        anchors, anchor_indices = np.unique(block.runs.anchors, return_inverse=True)
        anchor_classes = _unpack_shard_responses(anchor_responses, np.dtype(np.uint8))
        candidate_indices = np.flatnonzero(anchor_classes[anchor_indices] != _UNIQUE)
        self._block = block
        self._texts, self._starts, windows, routes = (
            column[candidate_indices] for column in block.runs
        )
        doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self._texts
        ]
        self._whole = DeduplicatedFragments(
            block.cutter.cut(block.data, self._starts, windows, routes, doc_ids)
        )
        is_hot_key = np.isin(
            self._whole.distinct["route"], anchors[anchor_classes == _CROWDED]
        )
        rerouted_fragments, self._pieces = block.cutter.scatter(
            self._whole.distinct, is_hot_key
        )
        self._asked = DeduplicatedFragments(rerouted_fragments)

    def parcels(self, num_shards: int) -> pa.Table:
        return _pack_shard_requests(
            self._block.number, self._asked.distinct, num_shards
        )

    def remove(self, mask_responses: pa.Table) -> pa.Table:
        masks = self._whole.spread(
            merge_masks(
                self._asked.spread(_unpack_shard_responses(mask_responses, MASK_DTYPE)),
                self._pieces,
            )
        )
        match_indices = np.flatnonzero(masks)
        masks = masks[match_indices]
        starts = self._starts[match_indices]
        # All windows in a fragment overlap, so the first and last duplicate windows cover every byte between them.
        first_window = np.bitwise_count((masks & -masks) - 1)
        last_window = np.frexp(masks)[1] - 1
        ends = starts + last_window + self._block.cutter.length
        return self._block.without(
            self._texts[match_indices], starts + first_window, ends
        )
