"""Exchange clustering of the full vocabulary, using a distributed table of word pair (bigram) counts.

Word ids start at 1. The pairs stay on the executors, sorted by word, and each task scores moves for its words against
the class pair table. Tasks also hold the class assignments, at one byte per word for up to 128 classes.
"""

from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.batches import sizes_to_offsets, split_tokens, iter_text_slices
from pitlake.llm.exchange import (
    BOUNDARY,
    CONVERGENCE_TOLERANCE,
    find_best_moves,
    log_likelihood,
    build_gain_table,
)
from pitlake.llm.frames import STEP_SETTINGS, count_partitions, settle
from pitlake.session import tuned

_SHARD_TOKENS = 2**19
# Each task merges several shards sequentially, since task startup costs about as much as merging one shard.
_SHARDS_PER_TASK = 4
_PAIRS_PER_MERGE = 2**21
_WORDS_PER_ROW = 2**10
_WORDS_PER_JOIN = 2**17
_CELLS_PER_RECOUNT = 2**16
_ID_BITS = 36
_ID_MASK = 2**_ID_BITS - 1
_SHARDED_COUNTS_SCHEMA = "shard bigint, keys binary, counts binary"
_PAIRS_SCHEMA = "first bigint, after binary, after_counts binary, before binary, before_counts binary"


class IntegerCodec:
    """Compresses integer arrays. Reused within a task, since setup costs more than compressing a short field."""

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(1)
        self._decompressor = zstandard.ZstdDecompressor()

    def packed(self, values: np.ndarray) -> bytes:
        """Compress non-negative integers, grouping their bytes by significance (byte stream split)."""
        width = count_partitions(int(values.max()).bit_length(), 8)
        planes = (
            np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
        )
        return bytes([width]) + self._compressor.compress(
            np.ascontiguousarray(planes).ravel()
        )

    def unpacked(self, data: bytes) -> np.ndarray:
        """Decompress a packed field into an int64 array."""
        planes = np.frombuffer(
            self._decompressor.decompress(data[1:]), np.uint8
        ).reshape(data[0], -1)
        values = planes[-1].astype(np.uint32 if len(planes) <= 4 else np.int64)
        for plane in planes[-2::-1]:
            values <<= 8
            values |= plane
        return values.astype(np.int64, copy=False)


class _ShardLayout(NamedTuple):
    """Round-robin assignment of words to ``shards``. The low ``id_bits`` of a pair key hold the neighbour's id."""

    shards: int
    id_bits: int

    def neighbours(
        self, row: dict, side: str, codec: IntegerCodec
    ) -> tuple[np.ndarray, ...]:
        """Return a row's word ids and, for each pair on ``side``, the index into those ids, neighbour id and count."""
        keys, counts = _unpack_pairs(row[side], row[f"{side}_counts"], codec)
        indices = keys >> self.id_bits
        return (
            row["first"] + np.arange(indices[-1] + 1) * self.shards,
            indices,
            keys & 2**self.id_bits - 1,
            counts,
        )


def assign_word_ids(vocabulary: DataFrame) -> DataFrame:
    """Materialize ``vocabulary`` and add a sequential ``id`` in word order, independent of partitioning."""
    sorted_df = settle(
        settle(vocabulary)
        .sort("word")
        .withColumn("id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("id", 33).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = 1 + sizes_to_offsets(
        np.array(
            [sizes.get(partition, 0) for partition in range(max(sizes, default=0))]
        )
    )
    return sorted_df.withColumn(
        "id", F.get(F.lit(offsets.tolist()), partition_id) + F.col("id") % 2**33
    )


def build_token_blocks(texts: DataFrame) -> DataFrame:
    """Materialize each ``block`` of texts, dictionary-encoded as distinct ``words`` and packed 1-based ``tokens``.

    A boundary token is inserted before, between and after the texts.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = IntegerCodec()
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                words, indices, bounds = split_tokens(text_slice)
                tokens = codec.packed(np.insert(indices + 1, bounds, BOUNDARY))
                yield pa.record_batch(
                    {
                        "words": pa.ListArray.from_arrays([0, len(words)], words),
                        "tokens": [tokens],
                    }
                )

    blocks = texts.mapInArrow(tokenize, "words array<binary>, tokens binary")
    return settle(blocks.withColumn("block", F.monotonically_increasing_id()))


def join_vocabulary(
    rows: DataFrame, vocabulary: DataFrame, vocab_size: int
) -> DataFrame:
    """Shuffle hash join on ``word`` to avoid sorting ``rows``. Each task hashes a bounded part of the vocabulary."""
    tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        count_partitions(vocab_size, _WORDS_PER_JOIN),
    )
    return rows.repartition(tasks, "word").join(
        vocabulary.repartition(tasks, "word").hint("shuffle_hash"), "word"
    )


def build_id_sequences(
    blocks: DataFrame, vocabulary: DataFrame, vocab_size: int
) -> DataFrame:
    """Map ``tokens`` from ``build_token_blocks`` to packed word ids, joining each distinct word once per block."""

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = IntegerCodec()
        for batch in filter(len, batches):
            order = np.argsort(block_ids := batch["block"].to_numpy(), kind="stable")
            starts = np.flatnonzero(np.diff(block_ids[order], prepend=-1))
            groups = np.split(batch["entry"].to_numpy()[order], starts[1:])
            yield pa.record_batch(
                {
                    "block": block_ids[order[starts]],
                    "entries": list(map(codec.packed, groups)),
                }
            )

    def map_to_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = IntegerCodec()
        for row in _rows(batches):
            indices = codec.unpacked(row["tokens"])
            ids = np.full(indices.max() + 1, BOUNDARY)
            for entries in map(codec.unpacked, row["found"] or []):
                ids[1 + (entries >> _ID_BITS)] = entries & _ID_MASK
            yield pa.record_batch({"tokens": [codec.packed(ids[indices])]})

    words = blocks.select("block", F.posexplode("words").alias("place", "word"))
    entry = F.shiftleft(F.col("place").cast("bigint"), _ID_BITS) + F.col("id")
    entries = join_vocabulary(words, vocabulary, vocab_size).select(
        "block", entry.alias("entry")
    )
    packed_entries = entries.mapInArrow(pack_entries, "block bigint, entries binary")
    entries_by_block = packed_entries.groupBy("block").agg(
        F.collect_list("entries").alias("found")
    )
    joined = blocks.select("block", "tokens").join(
        entries_by_block.hint("merge"), "block", "left"
    )
    return settle(joined.mapInArrow(map_to_word_ids, "tokens binary"))


def exchange_all_words(
    sequences: DataFrame, tokens: int, start: np.ndarray, num_classes: int
) -> np.ndarray:
    """Refine the class assignments in ``start`` until a pass over all words yields a negligible gain.

    The moves of a pass are applied simultaneously, so they can conflict. They are accepted only if the recomputed log
    likelihood rises by over a quarter of their expected gain; otherwise a random half is tried. This ensures the loop
    terminates.
    """
    spark = sequences.sparkSession
    layout = _ShardLayout(
        count_partitions(tokens, _SHARD_TOKENS), len(start).bit_length()
    )
    pairs = _build_pair_table(sequences, layout)
    min_gain = CONVERGENCE_TOLERANCE * tokens
    rng = np.random.default_rng(0)
    with tuned(spark, STEP_SETTINGS):
        classes, classes_bc = start, spark.sparkContext.broadcast(start)
        table, gain = _count_class_pairs(pairs, layout, classes_bc, num_classes), np.inf
        while gain > min_gain:
            (words, targets, expected), gain = (
                _find_improving_moves(pairs, layout, classes_bc, table),
                0,
            )
            trials, rngs = _sample_nested_subsets(len(words), rng)
            deltas = _compute_trial_deltas(
                pairs, layout, classes_bc, num_classes, words, targets, trials
            )
            for subset, next_rng, delta in zip(trials, rngs, deltas, strict=True):
                if (
                    actual := log_likelihood(table + delta) - log_likelihood(table)
                ) > expected[subset].sum() / 4:
                    classes, table, gain, rng = (
                        classes.copy(),
                        table + delta,
                        actual,
                        next_rng,
                    )
                    classes[words[subset]] = targets[subset]
                    classes_bc.destroy()
                    classes_bc = spark.sparkContext.broadcast(classes)
                    break
        classes_bc.destroy()
    return classes


def _sample_nested_subsets(
    size: int, rng: np.random.Generator
) -> tuple[list[np.ndarray], list[np.random.Generator]]:
    """Return all ``size`` move indices, a random half of them and so on, with the RNG state after each sample."""
    trials = []
    rngs = []
    subset = np.arange(size, dtype=np.min_scalar_type(size))
    while len(subset):
        trials.append(subset)
        rngs.append(rng)
        rng = deepcopy(rng)
        subset = rng.permutation(subset)[: len(subset) // 2].copy()
    return trials, rngs


def _build_pair_table(sequences: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Count each pair under both words. A row holds all pairs for a range of one shard's words, starting at ``first``.

    The ``after`` and ``before`` neighbours are stored separately, since counting all pairs needs only one side.
    """
    num_shards, id_bits = layout

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = IntegerCodec()
        for row in _rows(batches):
            ids = codec.unpacked(row["tokens"])
            indices = ids // num_shards
            shards = (ids - indices * num_shards).astype(np.min_scalar_type(num_shards))
            high = indices << id_bits + 1
            # Key layout, high to low: word index within its shard, a bit set if the neighbour precedes, neighbour id.
            keys = np.concatenate(
                [high[:-1] | ids[1:], high[1:] | 1 << id_bits | ids[:-1]]
            )
            shards = np.concatenate([shards[:-1], shards[1:]])
            groups = enumerate(
                np.split(
                    keys[np.argsort(shards, kind="stable")],
                    np.cumsum(np.bincount(shards)),
                )
            )
            counts = (
                (shard, np.unique(group, return_counts=True))
                for shard, group in groups
                if len(group)
            )
            yield _to_record_batch(
                ((shard, *_pack_pairs(*agg, codec)) for shard, agg in counts),
                _SHARDED_COUNTS_SCHEMA,
            )

    def pack_row(
        shard: int, keys: np.ndarray, counts: np.ndarray, codec: IntegerCodec
    ) -> tuple:
        indices = keys >> id_bits + 1
        is_before = keys & 1 << id_bits != 0
        keys = indices - indices[0] << id_bits | keys & 2**id_bits - 1
        after, before = (
            _pack_pairs(keys[mask], counts[mask], codec)
            for mask in (~is_before, is_before)
        )
        return int(indices[0]) * num_shards + shard, *after, *before

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = IntegerCodec()
        for shard, rows in groupby(_rows(batches), lambda row: row["shard"]):
            pending, size = [], 0
            for part in (
                _unpack_pairs(row["keys"], row["counts"], codec) for row in rows
            ):
                pending.append(part)
                if (size := size + len(part[0])) > _PAIRS_PER_MERGE:
                    pending, size = [_merge_pair_counts(pending)], 0
            keys, counts = _merge_pair_counts(pending)
            starts = np.flatnonzero(
                np.diff((keys >> id_bits + 1) // _WORDS_PER_ROW, prepend=-1)
            )
            spans = pairwise([*starts, len(keys)])
            yield _to_record_batch(
                (pack_row(shard, keys[a:b], counts[a:b], codec) for a, b in spans),
                _PAIRS_SCHEMA,
            )

    parallelism = sequences.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        min(num_shards, parallelism), count_partitions(num_shards, _SHARDS_PER_TASK)
    )
    partials = (
        sequences.mapInArrow(count_pairs, _SHARDED_COUNTS_SCHEMA)
        .repartition(tasks, "shard")
        .sortWithinPartitions("shard")
    )
    return settle(partials.mapInArrow(merge_counts, _PAIRS_SCHEMA))


def _count_class_pairs(
    pairs: DataFrame, layout: _ShardLayout, classes: Broadcast, num_classes: int
) -> np.ndarray:
    def add_counts(
        left: np.ndarray, right: np.ndarray, counts: np.ndarray, cells: np.ndarray
    ) -> None:
        np.add.at(
            cells,
            classes.value[left].astype(np.int64) * num_classes + classes.value[right],
            counts,
        )

    return _sum_over_pairs(pairs, layout, num_classes**2, add_counts).reshape(
        num_classes, num_classes
    )


def _compute_trial_deltas(
    pairs: DataFrame,
    layout: _ShardLayout,
    classes: Broadcast,
    num_classes: int,
    words: np.ndarray,
    targets: np.ndarray,
    trials: list[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield each trial's delta to the class pair table. Each trial applies a subset of the previous trial's moves."""
    for trial_batch in batched(
        trials, count_partitions(_CELLS_PER_RECOUNT, num_classes**2)
    ):
        new_classes = classes.value.copy()
        depths = np.zeros(len(classes.value), np.uint8)
        new_classes[words] = targets
        for depth, subset in enumerate(trial_batch, 1):
            depths[words[subset]] = depth
        moves_bc = pairs.sparkSession.sparkContext.broadcast((new_classes, depths))
        deltas = _compute_deltas_by_depth(
            pairs, layout, classes, num_classes, moves_bc, len(trial_batch)
        )
        moves_bc.destroy()
        yield from deltas[::-1].cumsum(axis=0)[::-1]


def _compute_deltas_by_depth(
    pairs: DataFrame,
    layout: _ShardLayout,
    classes: Broadcast,
    num_classes: int,
    moves_bc: Broadcast,
    max_depth: int,
) -> np.ndarray:
    """For each depth from 1, return the table delta from moving the words at that depth after all deeper words.

    ``moves_bc`` holds each word's new class and its depth, the number of trials that move it.
    """

    def add_deltas(
        left: np.ndarray, right: np.ndarray, counts: np.ndarray, cells: np.ndarray
    ) -> None:
        old, (new, depths) = classes.value, moves_bc.value
        left_depths = depths.take(left)
        right_depths = depths.take(right)
        # When both words have the same depth, the left one moves first.
        for word, other, depth, other_moved, stride, other_stride in (
            (left, right, left_depths, right_depths > left_depths, num_classes, 1),
            (right, left, right_depths, left_depths >= right_depths, 1, num_classes),
        ):
            moved_idx = np.flatnonzero(depth > 0)
            word = word[moved_idx]
            other = other[moved_idx]
            pair_counts = counts[moved_idx]
            other_class = np.where(
                other_moved[moved_idx], new.take(other), old.take(other)
            ).astype(np.int64)
            base = (
                depth[moved_idx].astype(np.int64) - 1
            ) * num_classes**2 + other_class * other_stride
            np.add.at(
                cells, base + new.take(word).astype(np.int64) * stride, pair_counts
            )
            np.subtract.at(
                cells, base + old.take(word).astype(np.int64) * stride, pair_counts
            )

    return _sum_over_pairs(
        pairs, layout, max_depth * num_classes**2, add_deltas
    ).reshape(max_depth, num_classes, num_classes)


def _sum_over_pairs(
    pairs: DataFrame, layout: _ShardLayout, size: int, count: Callable[..., None]
) -> np.ndarray:
    """Accumulate each pair once into ``size`` cells via ``count(left, right, counts, cells)`` and return the totals."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size, np.int64)
        codec = IntegerCodec()
        for row in _rows(batches):
            words, indices, neighbours, counts = layout.neighbours(row, "after", codec)
            count(words[indices], neighbours, counts, cells)
        yield pa.record_batch(
            {"cell": np.flatnonzero(cells), "count": cells[cells != 0]}
        )

    partials = pairs.select("first", "after", "after_counts").mapInArrow(
        sum_partition, "cell bigint, count bigint"
    )
    totals = partials.groupBy("cell").sum("count").toArrow()
    sums = np.zeros(size)
    sums[totals[0].to_numpy()] = totals[1].to_numpy()
    return sums


def _find_improving_moves(
    pairs: DataFrame, layout: _ShardLayout, classes: Broadcast, table: np.ndarray
) -> list[np.ndarray]:
    """Return the words whose individual move improves the likelihood, with their best target classes and gains."""

    def score_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = IntegerCodec()
        gain_table = build_gain_table(table)

        def find_row_moves(row: dict) -> tuple[np.ndarray, ...]:
            sides = [
                layout.neighbours(row, side, codec) for side in ("after", "before")
            ]
            words, indices, neighbours, counts = sides[0]
            is_self = words[indices] == neighbours
            self_counts = np.zeros(len(words), np.int64)
            old = classes.value[words]
            self_counts[indices[is_self]] = counts[is_self]
            contexts = np.zeros((len(words), 2, len(table)), np.int64)
            for side, (_, indices, neighbours, counts) in enumerate(sides):
                np.add.at(
                    contexts.ravel(),
                    (indices * 2 + side) * len(table) + classes.value.take(neighbours),
                    counts,
                )
            contexts[np.arange(len(words)), :, old] -= self_counts[:, None]
            targets, gains = find_best_moves(
                contexts, self_counts, old, table, gain_table
            )
            should_move = (gains > 0) & (words != BOUNDARY)
            return (
                words[should_move],
                targets[should_move].astype(np.int32),
                gains[should_move],
            )

        for batch in filter(len, batches):
            columns = zip(*map(find_row_moves, batch.to_pylist()), strict=True)
            yield pa.record_batch(
                list(map(np.concatenate, columns)), ["word", "target", "gain"]
            )

    moves = pairs.mapInArrow(
        score_moves, "word bigint, target int, gain double"
    ).toArrow()
    order = np.argsort(moves["word"].to_numpy())
    return [values.to_numpy()[order] for values in moves.columns]


def _merge_pair_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _pack_pairs(
    keys: np.ndarray, counts: np.ndarray, codec: IntegerCodec
) -> tuple[bytes, bytes]:
    deltas = keys.copy()
    deltas[1:] -= keys[:-1]
    return codec.packed(deltas), codec.packed(counts)


def _unpack_pairs(
    keys: bytes, counts: bytes, codec: IntegerCodec
) -> tuple[np.ndarray, np.ndarray]:
    return codec.unpacked(keys).cumsum(), codec.unpacked(counts)


def _to_record_batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*rows, strict=True))), schema.split()[::2]
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
