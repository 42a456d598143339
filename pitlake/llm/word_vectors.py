"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), and pooled document features.

Each word is hashed to a sparse index vector of +1 and -1. Its word vector is the sum of the index vectors of the words
before and after it, across the corpus. This takes a single pass of integer counting and needs no shared vocabulary.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pitlake.llm.batches import WHITE_SPACE, split_tokens, iter_text_slices
from pitlake.llm.counters import sum_counters

# Signs of the non-zero entries of an index vector.
_SIGNS = (1, -1, 1, -1)
_POOLED_AT_ONCE = 2**13
# Cosine similarity features compare each word with the words this many positions after it.
_DISTANCES = (1, 2, 3, 4)
# Pseudo-count that smooths the means, so that very short texts do not get extreme values by chance.
_NEUTRAL_WORDS = 8

# Runs of ASCII punctuation are tokenized separately from adjacent letters and digits.
_BYTE_KINDS = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)


def learn_word_vectors(
    docs: DataFrame, rows: int = 2**16, width: int = 64
) -> np.ndarray:
    """Return a matrix of unit vectors indexed by word hash, trained on every token in the corpus.

    Half of ``width`` encodes the previous word and half the next word. Hash collisions make rare words share rows, so
    the size is fixed regardless of corpus size. Whitening removes the component common to all contexts.
    """
    if width % 2 or not 2 <= width <= 512:
        raise ValueError("The width must be even, and between 2 and 512.")
    half_width = width // 2

    def add_contexts(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for texts in iter_text_slices(batch["text"]):
            hashes, indices, bounds = _hash_tokens(texts)
            row_offsets = (hashes % rows * width).astype(np.int64)
            has_previous = np.ones(len(indices) + 1, bool)
            has_previous[bounds] = False
            left = indices[:-1][has_previous[1:-1]]
            right = indices[1:][has_previous[1:-1]]
            right_offsets = row_offsets[right]
            left_offsets = row_offsets[left] + half_width
            for entry, sign in enumerate(_SIGNS):
                buckets = ((hashes >> (56 - 8 * entry) & 255) % half_width).astype(
                    np.uint8
                )
                np.add.at(sums, right_offsets + buckets[left], sign)
                np.add.at(sums, left_offsets + buckets[right], sign)

    sums = sum_counters(docs.select("text"), rows * width, add_contexts).reshape(
        rows, width
    )
    return _whiten(sums.astype(np.float32))


def pooled_widths(vectors: np.ndarray) -> list[int]:
    """Return the width of each feature group produced by ``pool_texts``."""
    return [vectors.shape[1]] * 2 + [1] * (len(_DISTANCES) + 2)


def pool_texts(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each full text into one feature vector. A text without tokens gets all zeros.

    The features are the mean and mean square of its word vectors, the mean cosine similarities of nearby words, the
    norm of the mean (a measure of coherence), and the log token count.
    """
    hashes, indices, bounds = _hash_tokens(texts)
    rows = (hashes % len(vectors)).astype(np.intp)[indices]
    width = vectors.shape[1]
    (sums, squares), cosines = np.zeros((2, len(texts), width)), np.zeros(
        (len(texts), len(_DISTANCES))
    )
    for text_idx, (text_start, text_end) in enumerate(pairwise(bounds.tolist())):
        for start in range(text_start, text_end, _POOLED_AT_ONCE):
            window = vectors.take(
                rows[start : min(text_end, start + _POOLED_AT_ONCE + max(_DISTANCES))],
                axis=0,
            )
            chunk = window[:_POOLED_AT_ONCE]
            sums[text_idx] += np.einsum("ij->j", chunk)
            squares[text_idx] += (
                np.einsum("ij,ij->j", chunk, chunk) - len(chunk) / width
            )
            shifted_chunks = (
                window[distance : distance + len(chunk)] for distance in _DISTANCES
            )
            cosines[text_idx] += [
                np.einsum("ij,ij->", chunk[: len(shifted)], shifted)
                for shifted in shifted_chunks
            ]
    counts = np.diff(bounds)[:, None]
    means = np.hstack([sums, squares, cosines]) / (counts + _NEUTRAL_WORDS)
    coherence = np.linalg.norm(means[:, :width], axis=1, keepdims=True)
    return np.hstack([means, coherence, np.log1p(counts)]).astype(np.float32)


def _whiten(sums: np.ndarray) -> np.ndarray:
    """Return centered, ZCA-whitened unit vectors, weighting each word by the norm of its row in ``sums``."""
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    vectors = _unit(sums)
    weights = norms / max(norms.sum(), 1)
    vectors -= (weights * vectors).sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh((weights * vectors).T @ vectors)
    return _unit(
        vectors
        @ (
            eigenvectors
            / np.sqrt(np.abs(eigenvalues) + np.float32(1e-6))
            @ eigenvectors.T
        )
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, indices, bounds = split_tokens(texts, _BYTE_KINDS)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes, indices.astype(np.intp), bounds


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.float32(1e-12)
    )
