import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitlake.llm import queries
from pitlake.llm.class_model import fit_class_model, score_texts
from pitlake.llm.exchange import find_best_moves, exchange_classes, build_gain_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_rows,
    generate_text,
    create_text_df,
    with_colliding_columns,
    write_documents,
)
from tests.support import assert_rows, data_dir, rows_of

END = b""


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def reference_unigram_rows(rows):
    held_out_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    train_texts = [
        text
        for (_, text), is_held_out in zip(rows, held_out_mask, strict=True)
        if not is_held_out
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    for (doc_id, text), is_held_out in zip(rows, held_out_mask, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, is_held_out, len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score


def build_reference_scorer(train_texts, class_of, num_classes):
    counts = Counter(token for text in train_texts for token in tokens(text))
    ngram_counts = {}
    for text in train_texts:
        sequence = [0, 0, *map(class_of, tokens(text))]
        for end, length in itertools.product(range(2, len(sequence)), range(3)):
            ngram_counts.setdefault(tuple(sequence[end - length : end]), Counter())[
                sequence[end]
            ] += 1

    def transition_prob(history, class_id):
        backoff = transition_prob(history[1:], class_id) if history else 1 / num_classes
        successors = ngram_counts.get(history)
        return (
            (successors[class_id] + len(successors) * backoff)
            / (successors.total() + len(successors))
            if successors
            else backoff
        )

    def emission_prob(token):
        in_class_counts = [
            count for word, count in counts.items() if class_of(word) == class_of(token)
        ]
        return (
            1
            if token == END
            else (counts[token] + 0.1)
            / (sum(in_class_counts) + 0.1 * (len(in_class_counts) + 1))
        )

    def score(text):
        sequence = [0, 0, *map(class_of, tokens(text))]
        steps = enumerate(tokens(text))
        return sum(
            math.log10(
                transition_prob(tuple(sequence[n : n + 2]), sequence[n + 2])
                * emission_prob(t)
            )
            for n, t in steps
        )

    return score


def test_exchange_clustering_recovers_grammar_word_classes():
    rng = random.Random(16)
    word_groups = [[1, 2, 3, 4], [5, 6, 7, 8], [9, 10, 11]]
    bigrams = np.zeros((13, 13), np.int64)
    for _ in range(2_000):
        sentence = [
            0,
            *(rng.choice(words) for words in word_groups * rng.randint(1, 3)),
            0,
        ]
        np.add.at(bigrams, (sentence[:-1], sentence[1:]), 1)
    classes = exchange_classes(bigrams, 4)
    assert sorted(sorted(set(classes[words])) for words in [[0], *word_groups]) == [
        [0],
        [1],
        [2],
        [3],
    ]


def test_exchange_clustering_converges_to_local_optimum():
    token_ids = np.random.default_rng(17).zipf(1.5, 300) % 9
    bigrams = np.zeros((9, 9), np.int64)
    np.add.at(bigrams, (token_ids, np.roll(token_ids, -1)), 1)

    def log_likelihood(labels):
        counts = Counter(
            zip(labels[token_ids], labels[np.roll(token_ids, -1)], strict=True)
        )
        totals = Counter(labels[token_ids])
        return sum(
            count * math.log(count / totals[left] / totals[right])
            for (left, right), count in counts.items()
        )

    classes = exchange_classes(bigrams, 4)
    candidates = (
        np.where(np.arange(9) == word, target, classes)
        for word in range(1, 9)
        for target in (1, 2, 3)
    )
    assert max(map(log_likelihood, candidates)) <= log_likelihood(classes) + 0.3


def test_best_moves_match_brute_force():
    rng = np.random.default_rng(18)
    token_ids = rng.zipf(1.3, 400) % 30
    classes = np.append(0, rng.integers(1, 5, 29))
    bigrams = np.zeros((30, 30), np.int64)
    np.add.at(bigrams, (token_ids, np.roll(token_ids, -1)), 1)

    def log_likelihood(labels):
        counts = Counter(
            zip(labels[token_ids], labels[np.roll(token_ids, -1)], strict=True)
        )
        totals = Counter(labels[token_ids])
        return sum(
            count * math.log(count / totals[left] / totals[right])
            for (left, right), count in counts.items()
        )

    one_hot = np.eye(5, dtype=np.int64)[classes]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    context_counts = np.stack(
        [off_diagonal @ one_hot, off_diagonal.T @ one_hot], axis=1
    )
    targets, gains = find_best_moves(
        context_counts, bigrams.diagonal(), classes, one_hot.T @ bigrams @ one_hot
    )
    for word in range(1, 30):
        scores = {
            target: log_likelihood(np.where(np.arange(30) == word, target, classes))
            for target in range(1, 5)
        }
        assert [
            scores[targets[word]],
            log_likelihood(classes) + gains[word],
        ] == pytest.approx([max(scores.values())] * 2)


def test_best_moves_are_independent_of_gain_table_size():
    rng = np.random.default_rng(19)
    token_ids = rng.zipf(1.3, 2_000) % 30
    classes = np.append(0, rng.integers(1, 5, 29))
    bigrams = np.zeros((30, 30), np.int64)
    np.add.at(bigrams, (token_ids, np.roll(token_ids, -1)), 1)
    one_hot = np.eye(5, dtype=np.int64)[classes]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    context_counts = np.stack(
        [off_diagonal @ one_hot, off_diagonal.T @ one_hot], axis=1
    )
    class_bigrams = one_hot.T @ bigrams @ one_hot
    small_table_moves, large_table_moves = (
        find_best_moves(
            context_counts,
            bigrams.diagonal(),
            classes,
            class_bigrams,
            build_gain_table(class_bigrams)[:n],
        )
        for n in (2, 2_000)
    )
    assert np.array_equal(small_table_moves, large_table_moves)


def test_rare_words_with_same_suffix_are_classified_by_context(spark):
    sentences = [
        f"the noun{n}ing will verb{(n + step) % 30}ing now"
        for n in range(30)
        for step in range(3)
    ]
    model = fit_class_model(
        create_text_df(spark, list(enumerate(sentences))),
        6,
        clustered_words=3,
        held_words=3,
    )
    rows = [
        (1, "the noun1ing will verb9ing now"),
        (2, "the verb9ing will noun1ing now"),
    ]
    scores = dict(
        rows_of(
            score_texts(create_text_df(spark, rows), model).select("doc_id", "score")
        )
    )
    assert scores[1] > scores[2] + 3


@pytest.mark.parametrize("held_words", [20, 10_000])
def test_scores_match_reference_regardless_of_lexicon_size(spark, held_words):
    train_texts = [generate_text(n, 25) for n in range(30)] + [
        "",
        f"{'long' * 20} {'long' * 20}",
    ]
    unseen_texts = [generate_text(-1, 25), "never seen", None, "long" * 20]
    model = fit_class_model(
        create_text_df(spark, list(enumerate(train_texts))),
        6,
        clustered_words=20,
        held_words=held_words,
    )
    words = sorted(
        {token for text in train_texts + unseen_texts for token in tokens(text)} - {END}
    )
    classes = dict(
        zip(words, model.lexicon.value.look_up(pa.array(words))[0], strict=True)
    )
    classes |= dict(model.vocabulary.select("word", "class").collect()) | {END: 0}
    score = build_reference_scorer(train_texts, classes.get, 6)
    rows = list(enumerate(train_texts[-4:] + unseen_texts))
    expected = [
        (doc_id, score(text), 10 ** (-score(text) / len(tokens(text))))
        for doc_id, text in rows
    ]
    assert_rows(
        score_texts(create_text_df(spark, rows), model).select(
            "doc_id", "score", "perplexity"
        ),
        expected,
    )
    assert model.transitions.sum(axis=-1) == pytest.approx(1)


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored_df = queries.language_model_scores(spark, data_dir())
    rows = rows_of(
        queries.read_table(spark, data_dir(), "documents").select("doc_id", "text")
    )
    assert_rows(scored_df.drop("score", "perplexity"), reference_unigram_rows(rows))
    assert_rows(
        scored_df.where("held_out").selectExpr("sum(score) > sum(base_score)"),
        [(True,)],
    )


def test_handles_edge_case_rows(spark, tmp_path):
    scored_df = queries.language_model_scores(
        spark, write_documents(tmp_path, edge_case_rows())
    )
    assert_rows(
        scored_df.where("score < 0 AND perplexity > 1").drop("score", "perplexity"),
        reference_unigram_rows(edge_case_rows()),
    )


def test_empty_training_set_yields_uniform_model(spark):
    model = fit_class_model(create_text_df(spark, []), classes=10)
    scored_df = score_texts(
        with_colliding_columns(create_text_df(spark, [(1, "two words")])), model
    )
    assert_colliding_columns_preserved(scored_df)
    assert_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "perplexity"),
        [(3, 0, 0.0, 10.0)],
    )
    assert_rows(score_texts(create_text_df(spark, []), model), [])


def test_training_reads_each_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_text_df(spark, [(1, "a b a"), (2, None), (3, "b c")])
    model = fit_class_model(docs_df.mapInArrow(count_rows, docs_df.schema), 3)
    assert rows_read.value == 3
    assert rows_of(model.vocabulary.select("word", "count")) == [
        (b"a", 2),
        (b"b", 2),
        (b"c", 1),
    ]
