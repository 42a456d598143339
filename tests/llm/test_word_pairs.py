import numpy as np
import pytest

from pitlake.llm import word_pairs
from pitlake.llm.exchange import CONVERGENCE_TOLERANCE, find_best_moves, log_likelihood
from pitlake.llm.word_pairs import (
    IntegerCodec,
    exchange_all_words,
    build_id_sequences,
    build_token_blocks,
)
from tests.llm.corpus import create_text_df


def reference_exchange_clustering(ids, classes, class_count):
    """Return the final classes, sweep count and trial count, recomputing class bigram counts in full for each trial."""
    bigrams = np.zeros((len(classes), len(classes)), np.int64)
    np.add.at(bigrams, (ids[:-1], ids[1:]), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(class_count, dtype=np.int64)
    rng = np.random.default_rng(0)
    gain = np.inf
    sweeps = 0
    trials = 0
    while gain > CONVERGENCE_TOLERANCE * np.count_nonzero(ids):
        class_bigrams = one_hot[classes].T @ bigrams @ one_hot[classes]
        gain = 0
        sweeps = sweeps + 1
        context_counts = np.stack(
            [off_diagonal @ one_hot[classes], off_diagonal.T @ one_hot[classes]], axis=1
        )
        targets, estimated_gains = find_best_moves(
            context_counts, bigrams.diagonal(), classes, class_bigrams
        )
        word_ids = 1 + np.flatnonzero(estimated_gains[1:] > 0)
        while len(word_ids):
            candidate, trials = classes.copy(), trials + 1
            candidate[word_ids] = targets[word_ids]
            actual_gain = log_likelihood(
                one_hot[candidate].T @ bigrams @ one_hot[candidate]
            ) - log_likelihood(class_bigrams)
            if actual_gain > estimated_gains[word_ids].sum() / 4:
                classes, gain = candidate, actual_gain
                break
            word_ids = word_ids[rng.permutation(len(word_ids))[: len(word_ids) // 2]]
    return classes, sweeps, trials


@pytest.fixture
def walk(spark):
    """Return synthetic word IDs, a DataFrame of the packed IDs, and a random initial assignment to six classes."""
    rng = np.random.default_rng(20)
    ids = np.concatenate([np.arange(40), rng.zipf(1.3, 600) % 40, [0]])
    sequences_df = spark.createDataFrame(
        [(IntegerCodec().packed(ids),)], "tokens binary"
    )
    return ids, sequences_df, np.append(0, rng.integers(1, 6, 39)).astype(np.int8)


def test_sweep_scans_bigrams_at_most_twice_regardless_of_backtracking(
    walk, monkeypatch
):
    ids, sequences_df, initial_classes = walk
    expected, sweeps, trials = reference_exchange_clustering(ids, initial_classes, 6)
    to_arrow_calls = []
    original_to_arrow = type(sequences_df).toArrow
    monkeypatch.setattr(
        type(sequences_df),
        "toArrow",
        lambda df: to_arrow_calls.append(df) or original_to_arrow(df),
    )
    assert (
        exchange_all_words(
            sequences_df, np.count_nonzero(ids), initial_classes, 6
        ).tolist()
        == expected.tolist()
    )
    assert trials > sweeps
    assert len(to_arrow_calls) <= 1 + 2 * sweeps


def test_classes_match_reference_with_many_shards_and_small_trial_batches(
    walk, monkeypatch
):
    ids, sequences_df, initial_classes = walk
    monkeypatch.setattr(word_pairs, "_SHARD_TOKENS", 250)
    monkeypatch.setattr(word_pairs, "_WORDS_PER_ROW", 4)
    monkeypatch.setattr(word_pairs, "_CELLS_PER_RECOUNT", 2 * 6**2)
    classes = exchange_all_words(
        sequences_df, np.count_nonzero(ids), initial_classes, 6
    )
    assert (
        classes.tolist()
        == reference_exchange_clustering(ids, initial_classes, 6)[0].tolist()
    )


def test_vocabulary_lookup_does_not_sort_words(spark, large_tables, monkeypatch):
    blocks_df = build_token_blocks(create_text_df(spark, [(1, "b A b")]).select("text"))
    vocabulary_df = spark.createDataFrame(
        [(b"a", 1), (b"b", 2)], "word binary, id bigint"
    )
    monkeypatch.setattr(word_pairs, "settle", lambda df: df)
    sequences_df = build_id_sequences(blocks_df, vocabulary_df, 2)
    assert [
        IntegerCodec().unpacked(row.tokens).tolist() for row in sequences_df.collect()
    ] == [[0, 2, 1, 2, 0]]
    assert (
        "Sort [word" not in sequences_df._jdf.queryExecution().executedPlan().toString()
    )


def test_integer_codec_round_trips_every_bit_width():
    for bits in range(64):
        values = [2**bits - 1, 0, 2**bits // 3]
        assert (
            IntegerCodec().unpacked(IntegerCodec().packed(np.array(values))).tolist()
            == values
        )
