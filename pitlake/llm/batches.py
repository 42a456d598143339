"""Shared executor-side helpers for size-bounded batching and for handling texts and tokens as NumPy buffers."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20
WHITE_SPACE = b" \t\n\v\f\r"
_NON_WHITESPACE_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))


def byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to boundary offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position within that segment, given consecutive segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def split_ranges_by_size(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into ``(start, end)`` ranges that exceed ``target_size`` by at most one segment."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def iter_text_slices(
    texts: pa.Array, target_bytes: int | None = None
) -> Iterator[pa.Array]:
    """Slice a batch at text boundaries, so that working memory depends on the longest text, not the batch size."""
    return (
        texts[start:end]
        for start, end in split_ranges_by_size(
            byte_buffers(texts)[1], target_bytes or SLICE_BYTES
        )
    )


def lookup_distinct_indices(
    values: pa.Array, vocabulary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or ``len(vocabulary)`` if it is missing.

    Neither array may contain duplicates. The hash table is built from ``values``, so a large ``vocabulary`` is only
    scanned.
    """
    indices = np.full(len(values) + 1, len(vocabulary))
    indices[pc.index_in(vocabulary, values).fill_null(len(values)).to_numpy()] = (
        np.arange(len(vocabulary))
    )
    return indices[:-1]


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise hold memory that others need."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Compute one value per text in an Arrow UDF.

    Each task calls ``mapper_factory`` once and applies the returned function to each batch slice. Only the text
    column is sent to Python, so the other columns may have any type.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            yield from map(mapper, iter_text_slices(batch))
        mapper = batch = None
        release_memory()

    # Spark inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    return F.arrow_udf(map_batches, result_type).asNondeterministic()(text)


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in order. Text ``i`` has ``indices[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


def split_tokens(
    texts: pa.Array, byte_class_table: bytes = _NON_WHITESPACE_TABLE
) -> TokenBatch:
    """Tokenize texts into runs of bytes of the same class, lowercasing A-Z. Class 0 bytes are dropped as delimiters."""
    data, offsets = byte_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(byte_class_table), np.uint8)
    is_token_byte = byte_classes != 0
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = is_token_byte[boundaries[:-1]]
    tokens = binary_array(
        data[is_token_byte].tobytes().lower(),
        sizes_to_offsets(np.diff(boundaries)[is_token]),
    ).dictionary_encode()
    return TokenBatch(
        tokens.dictionary,
        tokens.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_token], offsets),
    )
