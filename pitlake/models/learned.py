"""A text embedding model fitted on the corpus itself, for deployments without a pretrained model.

Spark computes each term's inverse document frequency (IDF). A text's TF-IDF weights are then mapped to a dense vector
by a sparse random projection (Kane and Nelson, 2014), which approximately preserves cosine similarity, and therefore
matches on rare names.
"""

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.text import terms
from pitlake.models.stand_ins import split_terms

# Terms are hashed into this many features, so the model takes 8 MB regardless of vocabulary size.
FEATURES = 2**21
DIMENSIONS = 1_024
_SLOTS_PER_FEATURE = 16


def fit_term_weights(df: DataFrame, column: str) -> DataFrame:
    """Compute IDF weights as a ``(feature, weight)`` table. Features that occur in fewer texts get higher weights."""
    features = F.transform(
        F.array_distinct(terms(F.col(column))),
        lambda term: (F.crc32(term) % FEATURES).cast("int"),
    )
    doc_freqs = (
        df.select(F.explode(F.array_distinct(features)).alias("feature"))
        .groupBy("feature")
        .count()
    )
    idf = F.log((df.select(F.count("*")).scalar() + 1) / (F.col("count") + 0.5))
    return doc_freqs.select("feature", idf.cast("float").alias("weight"))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer. Its pseudorandom bits avoid storing a random projection matrix."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True, eq=False)
class LearnedEmbedder:
    """Embeds texts using fitted IDF weights. Terms not seen during fitting are ignored."""

    weights: np.ndarray

    @classmethod
    def load(cls, term_weights: DataFrame) -> "LearnedEmbedder":
        """Build the model from the output of ``fit_term_weights``, which has at most ``FEATURES`` rows."""
        table = term_weights.toArrow()
        weights = np.zeros(FEATURES, np.float32)
        weights[np.asarray(table["feature"])] = np.asarray(table["weight"])
        return cls(weights)

    @property
    def name(self) -> str:
        return f"learned_{zlib.crc32(self.weights):08x}"

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        band_width = DIMENSIONS // _SLOTS_PER_FEATURE
        bands = np.arange(_SLOTS_PER_FEATURE, dtype=np.uint64)
        vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
        for vector, text in zip(vectors, texts, strict=True):
            counts = Counter(split_terms(text))
            features = np.array(
                [zlib.crc32(term.encode()) % FEATURES for term in counts], np.uint64
            )
            tf_idf = self.weights[features] * (1 + np.log(list(counts.values())))
            hashes = _splitmix64_finalize(
                features[:, None] * _SLOTS_PER_FEATURE + bands + 1
            )
            buckets = (bands * band_width + hashes % band_width).astype(np.intp)
            signed_weights = np.where(hashes >> 63, 1, -1) * tf_idf[:, None]
            vector[:] = np.bincount(buckets.ravel(), signed_weights.ravel(), DIMENSIONS)
        return vectors
