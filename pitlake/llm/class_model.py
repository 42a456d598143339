"""Score texts with a class-based n-gram language model (Brown et al., 1992).

    P(word | history) = P(class | the classes before) * P(word | class)

Words are the runs between ASCII white space, with A-Z in lower case, and every text closes with an end token. Class
transitions are smoothed by Witten-Bell interpolation. Emissions add a constant to each word's count, and keep one such
share per class for its unknown words.

Every word is counted exactly and exchanged by its own pairs, and the vocabulary stays a table. For scoring, tasks hold
a bounded number of frequent words, so hot words are never join keys, and the counts and classes of all others are
joined in. A word that training never saw takes the class that most words with its ending have.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.batches import (
    binary_array,
    byte_buffers,
    sizes_to_offsets,
    map_texts,
    lookup_distinct_indices,
    split_ranges_by_size,
    split_tokens,
)
from pitlake.llm.counters import sum_counters
from pitlake.llm.exchange import BOUNDARY, exchange_classes
from pitlake.llm.frames import settle, unique_column_name
from pitlake.llm.word_pairs import (
    IntegerCodec,
    exchange_all_words,
    build_id_sequences,
    assign_word_ids,
    build_token_blocks,
)

SMOOTHING = 0.1

_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 509
_MAX_LEXICON_WORD_LENGTH = 64
_COUNTS_PER_FLUSH = 2**20
_TOKENS_PER_SLICE = 2**19
_MAX_NGRAM_CELLS = 2**24
_PARTIAL_SCORES_SCHEMA = "struct<n_words: bigint, n_held: bigint, lift: double, classes: binary, others: array<binary>>"


class Lexicon(NamedTuple):
    """Broadcast lookup tables: frequent words with their counts and classes, and the class of each suffix.

    The last entry of ``ending_classes`` is the fallback for unseen suffixes.
    """

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    endings: pa.Array
    ending_classes: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and count, or its suffix's class and 0 if it is not in the lexicon."""
        indices = _places(words, self.words)
        fallback_classes = self.ending_classes[
            _places(pa.array(_extract_suffixes(words)), self.endings)
        ]
        classes = np.where(
            indices < len(self.words),
            np.append(self.classes, 0)[indices],
            fallback_classes,
        )
        return classes, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` has ``(word, count, class)`` rows; all other fields are bounded in size."""

    vocabulary: DataFrame
    lexicon: Broadcast
    # P(class | history), with the predicted class on the last axis and the history on the other axes.
    transitions: np.ndarray
    # Token and distinct word counts per class. The boundary class counts end tokens.
    class_tokens: np.ndarray
    class_words: np.ndarray


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    order: int = 3,
    clustered_words: int = 2560,
    held_words: int = 2**18,
) -> ClassModel:
    """Fit a class n-gram model of the given ``order`` on every word of ``docs``. Null texts are treated as empty.

    Exchange clustering runs over the full vocabulary. It is initialized by clustering the ``clustered_words`` most
    frequent words in a single process, which needs about ``clustered_words ** 2`` counters. ``held_words`` is the
    number of words, of up to 64 bytes each, to broadcast for scoring; it does not affect the scores.
    """
    if (
        classes < 2
        or order < 1
        or classes**order > _MAX_NGRAM_CELLS
        or clustered_words > held_words
    ):
        raise ValueError(
            "It takes two classes, at most 2 ** 24 class n-grams, and no more clustered than held words."
        )
    blocks = build_token_blocks(docs.select("text"))
    partial_counts = blocks.mapInArrow(_count_words, "word binary, count bigint")
    vocabulary = assign_word_ids(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    [[vocab_size, num_tokens]] = vocabulary.select(
        F.count("*"), F.sum("count")
    ).collect()
    sequences = build_id_sequences(blocks, vocabulary, vocab_size)
    initial_classes = _initialize_classes(
        sequences, vocabulary, vocab_size, classes, clustered_words
    )
    sc = docs.sparkSession.sparkContext
    word_classes = sc.broadcast(
        exchange_all_words(sequences, num_tokens or 0, initial_classes, classes)
    )
    ngrams = _count_ngrams(sequences, word_classes, classes, order)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            class_ids = word_classes.value[batch["id"].to_numpy()].astype(np.int32)
            fields = {
                "word": batch["word"],
                "count": batch["count"],
                "class": class_ids,
                "ending": _extract_suffixes(batch["word"]),
            }
            yield pa.record_batch(fields)

    vocabulary = settle(
        vocabulary.mapInArrow(
            assign_classes, "word binary, count bigint, class int, ending bigint"
        )
    )
    class_sizes = dict(vocabulary.groupBy("class").count().collect())
    class_words = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(classes)]
    )
    class_tokens = ngrams.reshape(-1, classes).sum(axis=0)
    lexicon = sc.broadcast(
        _build_lexicon(vocabulary, held_words, 1 + class_words[1:].argmax())
    )
    return ClassModel(
        vocabulary.drop("ending"),
        lexicon,
        witten_bell(ngrams),
        class_tokens,
        class_words,
    )


def witten_bell(ngrams: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to conditional probabilities of the last symbol, interpolated with all lower orders.

    The lower-order distribution is weighted by the history's number of distinct continuations.
    """
    lower_order = (
        witten_bell(ngrams.sum(axis=0)) if ngrams.ndim > 1 else 1 / len(ngrams)
    )
    weights = np.maximum(np.count_nonzero(ngrams, axis=-1, keepdims=True), 1)
    return (ngrams + weights * lower_order) / (
        ngrams.sum(axis=-1, keepdims=True) + weights
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace the ``text`` column with score columns.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the model's log10 probability of the whole
    text), ``perplexity``, and ``base_score`` (the log10 probability under a unigram model with the same smoothing).

    A null or empty text is scored as a single end token. Scores depend only on the text, so ids may be null or
    duplicated, and duplicate rows get the same scores. A model fitted on no rows treats every token as OOV. Empty input
    gives empty output. Texts may have any length. Other columns pass through unless they share a score column's name.
    """
    lexicon = model.lexicon
    order = model.transitions.ndim
    # A word's emission probability is its class's OOV probability times a lift that depends only on the word's count.
    oov_probs = SMOOTHING / (model.class_tokens + SMOOTHING * (model.class_words + 1))
    oov_probs[BOUNDARY] = 1
    ngram_scores = np.log10(model.transitions * oov_probs).ravel()
    num_classes = len(oov_probs)
    class_dtype = np.min_scalar_type(-num_classes)

    def score_lexicon_words(texts: pa.Array) -> pa.Array:
        words, indices, offsets = split_tokens(texts)
        word_classes, counts = lexicon.value.look_up(words)
        is_miss = (counts == 0)[indices]
        miss_offsets = sizes_to_offsets(is_miss)[offsets]
        n_words = np.diff(offsets)
        # Suffix-based classes are fallbacks that the join may override. Flag them by inverting their bits.
        sequence = np.where(counts == 0, ~word_classes, word_classes).astype(
            class_dtype
        )[indices]
        fields = {
            "n_words": n_words,
            "n_held": n_words - np.diff(miss_offsets),
            "lift": _sum_segments(np.log10(1 + counts / SMOOTHING)[indices], n_words),
            "classes": binary_array(sequence.tobytes(), offsets * class_dtype.itemsize),
            "others": pa.ListArray.from_arrays(
                miss_offsets.astype(np.int32), words.take(indices[is_miss])
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def score_classes(sequences: pa.Array, corrections: pa.Array) -> pa.Array:
        data, byte_offsets = byte_buffers(sequences)
        sequence = data.view(class_dtype).copy()
        offsets = byte_offsets // class_dtype.itemsize
        fallback_indices = np.flatnonzero(sequence < 0)
        sequence[fallback_indices] = ~sequence[fallback_indices]
        positions, corrected_classes = np.divmod(
            corrections.flatten().to_numpy(), num_classes
        )
        row_starts = np.repeat(
            np.searchsorted(fallback_indices, offsets[:-1]),
            corrections.value_lengths().fill_null(0).to_numpy(),
        )
        sequence[fallback_indices[row_starts + positions]] = corrected_classes
        scores = np.zeros(len(sequences))
        for start, end in split_ranges_by_size(offsets, _TOKENS_PER_SLICE):
            bounds = offsets[start : end + 1]
            indices = _ngram_indices(
                np.insert(
                    sequence[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], BOUNDARY
                ),
                num_classes,
                order,
            )
            scores[start:end] = _sum_segments(
                ngram_scores[indices], np.diff(bounds) + 1
            )
        return pa.array(scores)

    row_id_col, partial_col, joined_col, class_score_col = (
        unique_column_name(docs, name) for name in ("_row", "_held", "_joined", "_rest")
    )
    partial_scores = map_texts(
        "text", lambda: score_lexicon_words, _PARTIAL_SCORES_SCHEMA
    )
    df = settle(
        docs.withColumn(partial_col, partial_scores)
        .drop("text")
        .withColumn(row_id_col, F.monotonically_increasing_id())
    )
    vocab_matches = df.select(
        row_id_col, F.posexplode(F.col(partial_col)["others"]).alias("place", "word")
    ).join(model.vocabulary, "word")
    totals = F.struct(
        F.count("*").alias("n_known"),
        F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("lift"),
        F.collect_list(
            F.col("place").cast("bigint") * num_classes + F.col("class")
        ).alias("classes"),
    )
    df = df.withColumn(partial_col, F.col(partial_col).dropFields("others"))
    df = df.join(
        vocab_matches.groupBy(row_id_col).agg(totals.alias(joined_col)),
        row_id_col,
        "left",
    )
    df = df.withColumn(
        class_score_col,
        F.arrow_udf(score_classes, "double")(
            F.col(partial_col)["classes"], F.col(joined_col)["classes"]
        ),
    )
    return df.withColumns(
        _build_score_columns(
            F.col(partial_col), F.col(joined_col), F.col(class_score_col), model
        )
    ).drop(row_id_col, partial_col, joined_col, class_score_col)


def _build_score_columns(
    partial: Column, joined: Column, class_score: Column, model: ClassModel
) -> dict[str, Column]:
    num_end_tokens = int(model.class_tokens[BOUNDARY])
    total_tokens = int(model.class_tokens.sum())
    has_end_token = int(num_end_tokens > 0)
    oov_prob = SMOOTHING / (
        total_tokens + SMOOTHING * (int(model.class_words.sum()) + has_end_token + 1)
    )
    n_tokens = partial["n_words"] + 1
    lift = partial["lift"] + F.coalesce(joined["lift"], F.lit(0.0))
    score = lift + class_score
    return {
        "n_tokens": n_tokens,
        "n_known": partial["n_held"]
        + F.coalesce(joined["n_known"], F.lit(0))
        + has_end_token,
        "score": score,
        "perplexity": F.pow(10.0, -score / n_tokens),
        "base_score": lift
        + math.log10(1 + num_end_tokens / SMOOTHING)
        + n_tokens * math.log10(oov_prob),
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts over a task's token blocks, flushing whenever the bounded buffer fills."""
    pending: list[pa.Table] = []
    codec = IntegerCodec()

    def flush() -> list[pa.RecordBatch]:
        counts = (
            pa.concat_tables(pending)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        pending.clear()
        return (
            counts.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    for batch in batches:
        for words, tokens in zip(batch["words"], batch["tokens"], strict=True):
            pending.append(
                pa.table(
                    {
                        "word": words.values,
                        "count": np.bincount(codec.unpacked(tokens.as_py()))[1:],
                    }
                )
            )
            if sum(map(len, pending)) > _COUNTS_PER_FLUSH:
                yield from flush()
    if pending:
        yield from flush()
    # The Python worker outlives the task and would otherwise retain memory that other workers need.
    pa.default_memory_pool().release_unused()


def _initialize_classes(
    sequences: DataFrame,
    vocabulary: DataFrame,
    vocab_size: int,
    classes: int,
    clustered_words: int,
) -> np.ndarray:
    """Return an initial class per word id by clustering units: frequent words, and suffix hash buckets for the rest."""
    top_words = _collect_top_words(vocabulary, clustered_words)["word"].combine_chunks()

    def map_to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = _places(batch["word"], top_words)
            buckets = _extract_suffixes(batch["word"]) % _SUFFIX_BUCKETS
            unit_ids = 1 + np.where(
                indices < len(top_words), _SUFFIX_BUCKETS + indices, buckets
            )
            ids = batch["id"].to_numpy()
            run_starts = np.flatnonzero(np.diff(ids, prepend=-1) != 1)
            runs = binary_array(
                unit_ids.astype(dtype).tobytes(),
                np.append(run_starts, len(ids)) * dtype.itemsize,
            )
            yield pa.record_batch({"first": ids[run_starts], "units": runs})

    num_units = 1 + _SUFFIX_BUCKETS + len(top_words)
    dtype = np.min_scalar_type(num_units)
    word_to_unit = np.full(1 + vocab_size, BOUNDARY, dtype)
    for first_id, run in vocabulary.mapInArrow(
        map_to_units, "first bigint, units binary"
    ).collect():
        word_to_unit[first_id : first_id + len(run) // dtype.itemsize] = np.frombuffer(
            run, dtype
        )
    broadcast_units = sequences.sparkSession.sparkContext.broadcast(word_to_unit)
    bigram_counts = _count_ngrams(sequences, broadcast_units, num_units, 2)
    broadcast_units.destroy()
    return exchange_classes(bigram_counts, classes).astype(
        np.min_scalar_type(-classes)
    )[word_to_unit]


def _count_ngrams(
    sequences: DataFrame, word_to_symbol: Broadcast, num_symbols: int, order: int
) -> np.ndarray:
    def update_counters(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        codec = IntegerCodec()
        for tokens in batch["tokens"]:
            sequence = word_to_symbol.value.take(codec.unpacked(tokens.as_py())[1:])
            np.add.at(counters, _ngram_indices(sequence, num_symbols, order), 1)

    return sum_counters(sequences, num_symbols**order, update_counters).reshape(
        (num_symbols,) * order
    )


def _build_lexicon(
    vocabulary: DataFrame, held_words: int, largest_class: int
) -> Lexicon:
    top_words = _collect_top_words(vocabulary, held_words)
    suffix_counts = vocabulary.groupBy("ending", "class").count()
    suffixes = (
        suffix_counts.groupBy("ending")
        .agg(F.max(F.struct("count", "class"))["class"].alias("class"))
        .toArrow()
    )
    word_fields = (
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        top_words["class"].to_numpy(),
    )
    return Lexicon(
        *word_fields,
        suffixes["ending"].combine_chunks(),
        np.append(suffixes["class"].to_numpy(), largest_class)
    )


def _places(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is missing."""
    encoded = values.cast(value_set.type).dictionary_encode()
    return lookup_distinct_indices(encoded.dictionary, value_set)[
        encoded.indices.to_numpy()
    ]


def _extract_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = byte_buffers(words)
    suffixes = np.zeros(len(words), np.int64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | np.where(
            np.diff(offsets) >= i, data.take(offsets[1:] - i, mode="clip"), 0
        )
    return suffixes


def _collect_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent words, using a histogram of counts to find a frequency cutoff before sorting."""
    short_words = vocabulary.where(F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    min_bucket, num_candidates = 0, 0
    for bucket, num_words in sorted(
        short_words.groupBy(F.floor(F.log2("count"))).count().collect(), reverse=True
    ):
        if num_candidates < limit:
            min_bucket = bucket
            num_candidates = num_candidates + num_words
    return (
        short_words.where(F.floor(F.log2("count")) >= min_bucket)
        .sort(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _ngram_indices(tokens: np.ndarray, num_symbols: int, order: int) -> np.ndarray:
    """Return the flat n-gram index of each token, including end tokens. Texts are left-padded with boundary tokens."""
    indices = tokens.astype(np.int64)
    within_text = np.ones(len(tokens), bool)
    for lag in range(1, order):
        lagged = np.roll(tokens, lag)
        within_text &= lagged != BOUNDARY
        indices += (lagged * within_text).astype(np.int64) * num_symbols**lag
    return indices


def _sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.repeat(np.arange(len(sizes)), sizes), values, len(sizes)
    ).astype(np.float64)
