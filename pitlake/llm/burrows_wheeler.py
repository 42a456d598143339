"""Suffix array, Burrows-Wheeler transform (BWT) and bounded longest common prefix (LCP) array construction.

The LCP array is computed by threshold-bounded interval expansion, following Beller, Gog, Ohlebusch and Schnattinger
(2013). Suffixes wrap around the end of the text.
"""

import numpy as np

_POSITION_BITS = 21
# Two ranks and a position are packed into one 64-bit sort key.
MAX_TEXT_BYTES = 2**_POSITION_BITS
_BYTES_PER_KEY = 5


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes of each suffix."""
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"One suffix array covers at most {MAX_TEXT_BYTES} bytes.")
    positions = np.arange(len(text))
    keys = np.zeros(len(text), np.int64)
    for shift in range(_BYTES_PER_KEY):
        keys = keys << 8 | np.roll(text, -shift)
    prefix_length = _BYTES_PER_KEY
    ranks = np.zeros_like(keys)
    while True:
        packed = np.sort(keys << _POSITION_BITS | positions)
        keys = packed >> _POSITION_BITS
        order = packed & (MAX_TEXT_BYTES - 1)
        if prefix_length >= depth:
            return order
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        keys = ranks << _POSITION_BITS | np.roll(ranks, -prefix_length)
        prefix_length *= 2


def bounded_common_prefixes(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``max_lcp``.

    Only the BWT is read. Iteration ``length`` takes the active intervals, which represent substrings of that length,
    and extends them backwards by each preceding byte. If an extended interval ends at a boundary that no shorter
    substring has reached, the suffixes on either side share exactly ``length`` bytes. Only those intervals stay active,
    so there are never more intervals than suffixes. Boundaries still unset after ``max_lcp`` iterations lie within
    repeated substrings.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    is_same_byte = np.diff(bwt[byte_order]) == 0
    # For each row: its LF mapping (row of the suffix one byte longer) and the previous and next rows with the same byte.
    lf_mapping = np.empty(size, np.int32)
    prev_row = np.full(size, -1, np.int32)
    next_row = np.full(size, size, np.int32)
    lf_mapping[byte_order] = np.arange(size)
    prev_row[byte_order[1:]] = np.where(is_same_byte, byte_order[:-1], -1)
    next_row[byte_order[:-1]] = np.where(is_same_byte, byte_order[1:], size)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = np.arange(widths.sum()) + np.repeat(ends - np.cumsum(widths), widths)
        # The first and last occurrences of a byte within an interval give the bounds of the extended interval.
        first_rows = rows[prev_row[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_row[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
    return lcp[:size]


def substring_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Assign each position an equivalence class id, shared by positions that start the same ``length``-byte substring."""
    order = suffix_array(text, length)
    class_ids = np.empty(len(text), np.int64)
    class_ids[order] = (
        np.cumsum(bounded_common_prefixes(text[order - 1], length) < length) - 1
    )
    return class_ids
