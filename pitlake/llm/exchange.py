"""Exchange clustering of words into the classes of a Brown model (Kneser and Ney, 1993; Martin et al., 1998)."""

import numpy as np

from pitlake.llm.batches import segment_indices, sizes_to_offsets

# Word 0 marks the start and end of a text. Class 0 is reserved for it.
BOUNDARY = 0
# Stop when an iteration improves the per-token log-likelihood by less than this.
CONVERGENCE_TOLERANCE = 1e-3

_GAIN_TABLE_SIZE = 2**19


def exchange_classes(word_bigrams: np.ndarray, num_classes: int) -> np.ndarray:
    """Cluster words to maximize class bigram likelihood. ``word_bigrams[a, b]`` counts ``b`` following ``a``.

    Each iteration visits the words in descending frequency order and greedily moves each to the class with the highest
    likelihood gain. The likelihood never decreases, so the algorithm converges.
    """
    word_counts = word_bigrams.sum(axis=1)
    words_by_frequency = 1 + np.argsort(-word_counts[1:], kind="stable")
    classes = np.full(len(word_bigrams), BOUNDARY)
    classes[words_by_frequency] = 1 + np.arange(len(words_by_frequency)) % (
        num_classes - 1
    )
    class_bigrams = np.zeros((num_classes, num_classes))
    for word in np.flatnonzero(word_counts):
        class_bigrams[classes[word]] += np.bincount(
            classes, word_bigrams[word], num_classes
        )

    gain = np.inf
    while gain > CONVERGENCE_TOLERANCE * word_counts.sum():
        gain = sum(
            _reassign_word(word, word_bigrams, classes, class_bigrams)
            for word in words_by_frequency
            if word_counts[word]
        )
    return classes


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the log-likelihood of a class bigram model with the given counts, up to a constant."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def build_gain_table(class_bigrams: np.ndarray) -> np.ndarray:
    """Precompute each cell's n log n gain for count increments 0, 1, 2, ..., listing columns first, then rows."""
    count_vectors = np.concatenate([class_bigrams.T, class_bigrams])
    return _n_log_n_delta(
        count_vectors,
        np.arange(max(2, _GAIN_TABLE_SIZE // count_vectors.size))[:, None, None],
    )


def find_best_moves(
    neighbor_counts: np.ndarray,
    self_counts: np.ndarray,
    old_classes: np.ndarray,
    class_bigrams: np.ndarray,
    gain_table: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best class for each word in a batch, and the exact gain from moving only that word to it.

    ``neighbor_counts[word]`` counts the other words that follow and precede it, by class. ``self_counts`` counts its
    bigrams with itself. Calls with the same ``class_bigrams`` can share a ``gain_table`` from ``build_gain_table``.
    """
    gain_table = build_gain_table(class_bigrams) if gain_table is None else gain_table
    num_classes = len(class_bigrams)
    all_words = np.arange(len(old_classes))
    class_totals = class_bigrams.sum(axis=1)
    flat_counts = neighbor_counts.ravel()
    count_vectors = np.concatenate([class_bigrams.T, class_bigrams])
    nonzero_idx = np.flatnonzero(flat_counts > 0)
    word_idx = nonzero_idx // len(count_vectors)
    increments = flat_counts[nonzero_idx]
    vector_idx = nonzero_idx - word_idx * len(count_vectors)
    word_counts = np.bincount(word_idx, increments, len(old_classes)) / 2 + self_counts

    # Moving into a class increments its row and column. Most neighbor counts are 1, and those are summed first.
    partial_gains = _sum_gains_by_group(
        word_idx + len(old_classes) * (increments > 1),
        2 * len(old_classes),
        vector_idx,
        increments,
        count_vectors,
        gain_table,
    )
    gains = partial_gains[: len(old_classes)]
    gains += partial_gains[len(old_classes) :]
    unique_counts, inverse_idx = np.unique(word_counts, return_inverse=True)
    gains -= (2 * _n_log_n_delta(class_totals, unique_counts[:, None]))[inverse_idx]

    # Correct for the four cells that are updated twice, where the rows and columns of both classes intersect.
    next_counts = neighbor_counts[:, 0]
    prev_counts = neighbor_counts[:, 1]
    old_class_next = next_counts[all_words, old_classes]
    old_class_prev = prev_counts[all_words, old_classes]
    old_class_cells = count_vectors[vector_idx, old_classes[word_idx]]
    next_idx = np.flatnonzero(vector_idx < num_classes)
    prev_idx = np.flatnonzero(vector_idx >= num_classes)
    self_loop_words = np.flatnonzero(self_counts)
    overlap_idx = next_idx[
        (flat_counts[nonzero_idx[next_idx] + num_classes] > 0)
        & (self_counts == 0)[word_idx[next_idx]]
    ]
    gains[word_idx[overlap_idx], vector_idx[overlap_idx]] += _interaction_gain(
        class_bigrams.diagonal()[vector_idx[overlap_idx]],
        increments[overlap_idx],
        flat_counts[nonzero_idx[overlap_idx] + num_classes],
    )
    gains[self_loop_words] += _interaction_gain(
        class_bigrams.diagonal(),
        next_counts[self_loop_words],
        prev_counts[self_loop_words],
        self_counts[self_loop_words, None],
    )
    for side_idx, old_class_counts in (next_idx, old_class_prev), (
        prev_idx,
        old_class_next,
    ):
        affected_idx = side_idx[old_class_counts[word_idx[side_idx]] > 0]
        gains[
            word_idx[affected_idx], vector_idx[affected_idx] % num_classes
        ] += _interaction_gain(
            old_class_cells[affected_idx],
            -increments[affected_idx],
            old_class_counts[word_idx[affected_idx]],
        )
    removal_gains = _interaction_gain(
        class_bigrams[old_classes, old_classes],
        -old_class_next,
        -old_class_prev,
        -self_counts,
    ) - 2 * _n_log_n_delta(class_totals[old_classes], -word_counts)
    removal_gains += np.bincount(
        word_idx, _n_log_n_delta(old_class_cells, -increments), len(old_classes)
    )

    gains[:, BOUNDARY] = -np.inf
    gains[all_words, old_classes] = -removal_gains
    best_classes = gains.argmax(axis=1)
    return best_classes, gains[all_words, best_classes] + removal_gains


def _sum_gains_by_group(
    group_ids: np.ndarray,
    num_groups: int,
    vector_idx: np.ndarray,
    increments: np.ndarray,
    count_vectors: np.ndarray,
    gain_table: np.ndarray,
) -> np.ndarray:
    """Sum, by group, the per-cell gains from adding ``increments`` to the count vectors at ``vector_idx``."""
    group_sizes = np.bincount(group_ids, minlength=num_groups)
    groups_by_size = np.argsort(-group_sizes)
    # Layer n holds the nth vector of every group that has one. Those groups sort first, so a layer is added as a slice.
    layer_sizes = num_groups - np.cumsum(np.bincount(group_sizes))[:-1]
    layer_idx, group_rank = segment_indices(layer_sizes)
    entries_by_group = np.argsort(
        group_ids.astype(np.min_scalar_type(num_groups)), kind="stable"
    )
    order = entries_by_group[
        sizes_to_offsets(group_sizes)[groups_by_size][group_rank] + layer_idx
    ]
    vector_idx = vector_idx[order]
    increments = increments[order]
    cell_gains = gain_table.reshape(-1, count_vectors.shape[1]).take(
        increments * len(count_vectors) + vector_idx, axis=0, mode="clip"
    )
    uncached_idx = np.flatnonzero(increments >= len(gain_table))
    cell_gains[uncached_idx] = _n_log_n_delta(
        count_vectors[vector_idx[uncached_idx]], increments[uncached_idx, None]
    )
    sums = np.zeros((num_groups, count_vectors.shape[1]))
    for start, size in zip(
        sizes_to_offsets(layer_sizes)[:-1].tolist(), layer_sizes.tolist(), strict=True
    ):
        sums[:size] += cell_gains[start : start + size]
    return sums.take(np.argsort(groups_by_size), axis=0)


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray | int) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _interaction_gain(
    counts: np.ndarray,
    delta_a: np.ndarray,
    delta_b: np.ndarray,
    extra_delta: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the gain from applying all deltas together, minus the separate gains of ``delta_a`` and ``delta_b``."""
    return _n_log_n_delta(counts + delta_a, delta_b + extra_delta) - _n_log_n_delta(
        counts, delta_b
    )


def _reassign_word(
    word: int, word_bigrams: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> float:
    """Move a word to its best class, update ``classes`` and ``class_bigrams`` in place, and return the gain."""
    next_counts = np.bincount(classes, word_bigrams[word], len(class_bigrams))
    prev_counts = np.bincount(classes, word_bigrams[:, word], len(class_bigrams))
    old_class = classes[word]
    word_count = next_counts.sum()
    self_count = word_bigrams[word, word]
    class_totals = class_bigrams.sum(axis=1)
    next_counts[old_class] -= self_count
    prev_counts[old_class] -= self_count
    class_totals[old_class] -= word_count

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * next_counts
        class_bigrams[:, class_id] += sign * prev_counts
        class_bigrams[class_id, class_id] += sign * self_count

    update_counts(old_class, -1)
    # Up to a constant, the log-likelihood is sum(n log n) over the bigrams, minus twice that sum over the class totals.
    baseline = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    gains = (_n_log_n(class_bigrams + next_counts) - baseline).sum(axis=1) + (
        _n_log_n(class_bigrams + prev_counts[:, None]) - baseline
    ).sum(axis=0)
    gains += (
        _n_log_n(diagonal + next_counts + prev_counts + self_count)
        - _n_log_n(diagonal + next_counts)
        - _n_log_n(diagonal + prev_counts)
    )
    gains += _n_log_n(diagonal) - 2 * (
        _n_log_n(class_totals + word_count) - _n_log_n(class_totals)
    )
    classes[word] = 1 + np.argmax(gains[1:])
    update_counts(classes[word], 1)
    return gains[classes[word]] - gains[old_class]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
