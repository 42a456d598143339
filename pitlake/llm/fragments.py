"""Split texts into fragments so that identical substrings are always partitioned into the same suffix array.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer (Roberts et al., 2004), the minimum
hash of its k-grams, so identical windows share an anchor. A *fragment* is a run of consecutive windows with the same
anchor. Every window belongs to exactly one fragment, and a fragment's bitmask has one bit per window.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from pitlake.llm.batches import segment_indices, sizes_to_offsets, split_ranges_by_size
from pitlake.llm.burrows_wheeler import MAX_TEXT_BYTES, substring_classes

MASK_DTYPE = np.dtype(np.uint32)
_HASH_BATCH_SIZE = 2**15
_INDEX_BATCH_SIZE = 2**17
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class FragmentSpans(NamedTuple):
    """Fragment positions within a buffer of concatenated texts."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


class FragmentSplitter:
    """Splits texts into fragments for a given minimum match length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.max_windows = min(length // 2 + 2, length, 8 * MASK_DTYPE.itemsize - 1)
        self.max_bytes = length + self.max_windows - 1
        # Body layout: window count, bytes, zero padding. Records with the same routing key share a suffix array.
        self.record = np.dtype(
            [
                ("route", np.uint64),
                ("owner", np.int64),
                ("body", np.uint8, 1 + self.max_bytes),
            ]
        )
        self.max_per_route = MAX_TEXT_BYTES // 2 // self.max_bytes

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> FragmentSpans:
        """Find the fragment spans of the texts concatenated in ``data``."""
        change_positions, anchors = self._anchor_changes(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            np.concatenate(
                [
                    change_positions,
                    offsets,
                    np.maximum(offsets[1:] - self.length + 1, offsets[:-1]),
                ]
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(boundaries, offsets))
        )
        in_bounds = boundaries[:-1] + self.length <= offsets[text_idx + 1]
        text_idx = text_idx[in_bounds]
        starts = boundaries[:-1][in_bounds]
        window_counts = np.diff(boundaries)[in_bounds]
        anchors = anchors[np.searchsorted(change_positions, starts, "right") - 1]
        # Split long runs: periodic text can keep the same anchor beyond the maximum fragment length.
        run_idx, split_idx = segment_indices(-(-window_counts // self.max_windows))
        split_offsets = split_idx * self.max_windows
        window_counts = np.minimum(
            window_counts[run_idx] - split_offsets, self.max_windows
        )
        return FragmentSpans(
            text_idx[run_idx],
            starts[run_idx] + split_offsets,
            window_counts,
            anchors[run_idx],
        )

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and anchors of windows whose anchor differs from the previous window's."""
        change_positions = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        last_anchor = None
        for start in range(0, len(data) - self.length + 1, _HASH_BATCH_SIZE):
            batch = data[start : start + _HASH_BATCH_SIZE + self.length - 1].astype(
                np.uint64
            )
            hashes = _reduce_sliding_windows(
                batch, self.length - self.max_windows + 1, _combine_hashes
            ) * np.uint64(_GOLDEN_RATIO)
            min_hashes = _reduce_sliding_windows(
                hashes, self.max_windows, lambda left, right, _: np.minimum(left, right)
            )
            change_idx = np.flatnonzero(
                np.concatenate(
                    [[min_hashes[0] != last_anchor], min_hashes[1:] != min_hashes[:-1]]
                )
            )
            change_positions.append(start + change_idx)
            # Minimum hashes skew low. Multiplying redistributes the anchors uniformly over the full range.
            anchors.append(min_hashes[change_idx] * np.uint64(_GOLDEN_RATIO))
            last_anchor = min_hashes[-1]
        return np.concatenate(change_positions), np.concatenate(anchors)

    def cut(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
        routing_keys: np.ndarray,
        owner_ids: np.ndarray,
    ) -> np.ndarray:
        """Copy fragments from ``data`` into a structured array."""
        padded = np.concatenate([data, np.zeros(self.max_bytes, np.uint8)])
        fragments = np.empty(len(starts), self.record)
        fragments["route"], fragments["owner"] = routing_keys, owner_ids
        fragments["body"][:, 0] = window_counts
        fragments["body"][:, 1:] = sliding_window_view(padded, self.max_bytes)[
            starts
        ] * self._filled(window_counts)
        return fragments

    def _filled(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the non-padding bytes in each fragment."""
        return np.tri(self.max_windows + 1, self.max_bytes, self.length - 2, bool)[
            window_counts
        ]

    def scatter(
        self, fragments: np.ndarray, is_skewed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the fragments flagged by ``is_skewed`` into single windows, each routed by its own hash.

        Returns all fragments in input order, and the number of output fragments per input fragment.
        """
        split_counts = np.where(is_skewed, fragments["body"][:, 0], 1).astype(np.int64)
        parent_idx, window_offsets = segment_indices(split_counts)
        split_fragments = fragments.take(parent_idx)
        is_split = is_skewed[parent_idx]
        bodies = np.zeros((np.count_nonzero(is_split), 1 + self.max_bytes), np.uint8)
        bodies[:, 0] = 1
        windows = sliding_window_view(fragments["body"][:, 1:], self.length, axis=1)
        bodies[:, 1 : 1 + self.length] = windows[
            parent_idx[is_split], window_offsets[is_split]
        ]
        split_fragments["body"][is_split] = bodies
        split_fragments["route"][is_split] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, bodies), np.uint64, len(bodies)
        )
        return split_fragments, split_counts

    def earlier_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Return a bitmask per fragment of the windows that also occur in a fragment with a lower owner id.

        The input must include every fragment for each of its routing keys. Keys are indexed in batches, skipping
        those whose distinct fragments all have the same owner.
        """
        deduplicated = DeduplicatedFragments(fragments)
        distinct = deduplicated.distinct
        masks = np.zeros(len(deduplicated.distinct), MASK_DTYPE)
        route_starts = np.flatnonzero(
            np.concatenate([[True], distinct["route"][1:] != distinct["route"][:-1]])
        )
        route_sizes = np.diff(route_starts, append=len(distinct))
        has_multiple_owners = np.minimum.reduceat(
            distinct["owner"], route_starts
        ) < np.maximum.reduceat(distinct["owner"], route_starts)
        candidate_idx = np.flatnonzero(np.repeat(has_multiple_owners, route_sizes))
        route_offsets = sizes_to_offsets(route_sizes[has_multiple_owners])
        for start, end in split_ranges_by_size(
            route_offsets * self.max_bytes, _INDEX_BATCH_SIZE
        ):
            batch_idx = candidate_idx[route_offsets[start] : route_offsets[end]]
            masks[batch_idx] = self._search(distinct.take(batch_idx))
        return deduplicated.spread(masks)

    def _search(self, fragments: np.ndarray) -> np.ndarray:
        window_counts = fragments["body"][:, 0].astype(np.int64)
        text = fragments["body"][:, 1:][self._filled(window_counts)]
        fragment_idx, window_offsets = segment_indices(window_counts)
        # Windows that cross a fragment boundary are also indexed, but never looked up.
        classes = substring_classes(text, self.length)[
            sizes_to_offsets(window_counts + self.length - 1)[fragment_idx]
            + window_offsets
        ]
        owner_ids = fragments["owner"][fragment_idx]
        return merge_masks(
            owner_ids > _min_by_group(classes, owner_ids, len(text))[classes],
            window_counts,
        )


def merge_masks(masks: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Merge each group of consecutive bitmasks, where each mask starts one window after the previous one."""
    shifted = masks.astype(MASK_DTYPE) << segment_indices(group_sizes)[1].astype(
        MASK_DTYPE
    )
    return np.bitwise_or.reduceat(shifted, sizes_to_offsets(group_sizes)[:-1])


class DeduplicatedFragments:
    """Fragments deduplicated by content, keeping the lowest owner id. ``distinct`` is sorted by routing key."""

    def __init__(self, fragments: np.ndarray) -> None:
        bodies = np.ascontiguousarray(fragments["body"])
        values = pa.Array.from_buffers(
            pa.binary(bodies.shape[1]), len(bodies), [None, pa.py_buffer(bodies)]
        )
        encoded = values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
        first_idx = _min_by_group(codes, np.arange(len(codes)), num_distinct)
        min_owner_ids = _min_by_group(codes, fragments["owner"], num_distinct)
        order = np.argsort(fragments["route"][first_idx], kind="stable")
        self.distinct = fragments.take(first_idx[order])
        self.distinct["owner"] = min_owner_ids[order]
        self._places = _min_by_group(order, np.arange(num_distinct), num_distinct)[
            codes
        ]
        full_masks = (1 << bodies[:, 0].astype(MASK_DTYPE)) - 1
        self._known = np.where(fragments["owner"] > min_owner_ids[codes], full_masks, 0)

    def spread(self, masks: np.ndarray) -> np.ndarray:
        """Map the distinct fragments' bitmasks back to all fragments. Copies with a higher owner id get a full mask."""
        return masks[self._places] | self._known


def _min_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    min_values = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, np.ascontiguousarray(values))
    return min_values


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width per pass. Halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width = current_width + step
    return values


def _combine_hashes(
    left: np.ndarray, right: np.ndarray, right_width: int
) -> np.ndarray:
    return left * np.uint64(pow(_GOLDEN_RATIO, right_width, 2**64)) + right
