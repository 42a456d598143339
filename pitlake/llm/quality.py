"""Score document quality with a calibrated MLP over random-indexing word vectors pooled per document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.batches import binary_array, byte_buffers, map_texts
from pitlake.llm.network import MlpClassifier, fit_mlp
from pitlake.llm.word_vectors import learn_word_vectors, pool_texts, pooled_widths
from pitlake.operators.broadcasts import materialize_join_side

MAX_EXAMPLES = 30_000


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size (16 MB) word vector matrix and the classifier trained on the pooled vectors."""

    word_vectors: Broadcast
    network: MlpClassifier


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Learn word vectors from all ``docs``, and train the classifier on those with a ``quality`` in ``labels``.

    The classifier is trained in memory on up to ``max_examples`` labeled documents, selected by lowest id hash. Labels
    are ignored if they are not 0 or 1, have a null id or match no document. Conflicting labels resolve to 0. With no
    training examples, the model scores every text 0.5.
    """
    word_vectors = learn_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        features = pool_texts(texts, broadcast_vectors.value)
        return binary_array(
            features, np.arange(len(features) + 1) * features.strides[0]
        )

    valid_labels_df = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = materialize_join_side(
        matched_labels_df.sort(F.xxhash64("doc_id")).limit(max_examples)
    )
    examples_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    examples_df = examples_df.select(
        F.xxhash64("doc_id").alias("draw"),
        "label",
        map_texts("text", lambda: extract_features, "binary").alias("features"),
    )
    # Duplicate document ids can fan out the join, so apply the limit again.
    sample = examples_df.sort("draw", "features").limit(max_examples).toArrow()

    group_sizes = pooled_widths(word_vectors)
    features = (
        byte_buffers(sample["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, sum(group_sizes))
    )
    return QualityModel(
        broadcast_vectors, fit_mlp(features, sample["label"].to_numpy(), group_sizes)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document's quality is 1. Requires no shuffle.

    The score depends only on the full text, so identical texts and duplicate rows get the same score. Null, empty and
    blank texts are all scored as having no tokens. Empty input produces empty output. Texts may have any length.
    Other columns pass through, but an existing ``score`` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(
                pool_texts(texts, model.word_vectors.value)
            ).round(12)
        )

    return docs.withColumn("score", map_texts("text", lambda: score_batch, "double"))
