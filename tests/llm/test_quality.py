"""The low-quality text in this file is prose that was deliberately corrupted for testing."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pitlake.llm import queries, word_vectors
from pitlake.llm.network import fit_temperature, fit_mlp
from pitlake.llm.quality import fit_quality_model, score_quality
from pitlake.llm.word_vectors import learn_word_vectors, pool_texts
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_rows,
    generate_text,
    create_text_df,
    with_colliding_columns,
)
from tests.support import assert_rows, data_dir, create_df, rows_of

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    return " ".join(f"{word}###" for word in generate_text(seed).split())


def test_classifies_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    labels = dict(
        rows_of(
            queries.read_table(spark, input_dir, "labels").select("doc_id", "quality")
        )
    )
    scored = rows_of(queries.quality_scores(spark, input_dir))
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    rows = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id)
                if doc_id % 3 == 0
                else generate_text(doc_id)
            ),
        )
        for doc_id in range(60)
    ]
    labels = [(doc_id, int(doc_id % 3 != 0)) for doc_id, _ in rows]
    flipped = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    scores = rows_of(
        queries.with_quality_scores(
            create_text_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
        )
    )
    rescored_df = queries.with_quality_scores(
        create_text_df(spark, rows).coalesce(1), create_df(spark, flipped, LABEL_SCHEMA)
    )
    assert_rows(rescored_df, scores)


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        "red CAT sleeps",
        "red dog sleeps",
        "sleeps owl red",
        "a stone falls",
        "lone",
        "word",
    ]
    vectors = learn_word_vectors(create_text_df(spark, list(enumerate(texts))))
    cat, dog, owl, lone, word = (
        vectors[xxhash.xxh3_64_intdigest(token) % len(vectors)]
        for token in (b"cat", b"dog", b"owl", b"lone", b"word")
    )
    assert (cat @ dog, lone @ word) == pytest.approx((1, 1), abs=1e-5)
    assert cat @ owl < 0.7


def test_pooling_is_independent_of_batch_size(monkeypatch):
    vectors = np.random.default_rng(11).normal(size=(64, 8)).astype(np.float32)
    texts = pa.array([generate_text(1, 100)])
    expected = pool_texts(texts, vectors)
    monkeypatch.setattr(word_vectors, "_POOLED_AT_ONCE", 7)
    assert pool_texts(texts, vectors) == pytest.approx(expected, abs=1e-5)


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(8_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    network = fit_mlp(
        features[:6_000], (rng.random(8_000) < true_probs)[:6_000].astype(int), [1, 1]
    )
    assert (
        np.abs(network.probabilities(features[6_000:]) - true_probs[6_000:]).mean()
        < 0.03
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(13)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows(spark):
    examples = [
        (
            doc_id,
            generate_low_quality_text(doc_id) if doc_id % 2 else generate_text(doc_id),
        )
        for doc_id in range(100, 140)
    ]
    docs = with_colliding_columns(create_text_df(spark, edge_case_rows() + examples))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in examples]
    labels += [(1, 1), (1, 1), (3, 0), (4, None), (None, 1), (99, 1), (6, 7)]
    scored_df = score_quality(
        docs,
        fit_quality_model(
            docs, with_colliding_columns(create_df(spark, labels, LABEL_SCHEMA)), 35
        ),
    )
    assert_colliding_columns_preserved(scored_df)
    scores = rows_of(scored_df.select("text", "score"))
    assert len(scores) == len(edge_case_rows() + examples) and len(set(scores)) == len(
        dict(scores)
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for text, score in scores if not (text or "").strip()}) == 1
    assert all((dict(scores)[text] < 0.5) == doc_id % 2 for doc_id, text in examples)


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        create_text_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert_rows(
        score_quality(create_text_df(spark, [(1, "some text")]), model),
        [(1, "some text", 0.5)],
    )
    assert_rows(score_quality(create_text_df(spark, []), model), [])
