"""Streaming Viterbi segmentation of text into vocabulary pieces.

Each character boundary stores one backpointer: the last piece of the best path ending there. A boundary is active only
while the text after it is a prefix of some piece, so the window is bounded by the maximum piece length. Once all active
paths converge on one boundary, the pieces before it are final, and are emitted and released from memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# Unigram penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2**17


class Boundary:
    """The last node of the best path over the first ``position`` characters."""

    def __init__(
        self, position: int, piece: str, score: float, previous: "Boundary | None"
    ) -> None:
        self.position = position
        self.piece = piece
        self.score = score
        self.previous = previous


# Active boundaries, oldest first, each with the characters read since it. The newest entry has one character.
Window = list[tuple[Boundary, str]]
# Selects the best path to the end of the window.
BoundarySelector = Callable[[Window, int], Boundary]


def highest_total_score(scores: Mapping[str, float]) -> BoundarySelector:
    """Return a unigram selector that maximizes total log probability. Ties go to the longer last piece."""
    unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def select_boundary(window: Window, position: int) -> Boundary:
        paths = (
            Boundary(
                position, piece, start.score + scores.get(piece, unknown_score), start
            )
            for start, piece in window
            if piece in scores or len(piece) == 1
        )
        return max(paths, key=lambda path: path.score)

    return select_boundary


def merge_order(scores: Mapping[str, float]) -> BoundarySelector:
    """Return a byte-pair encoding (BPE) selector. BPE scores only rank merges, so summing them gives different pieces.

    A path matches the BPE output if and only if re-encoding each pair of adjacent pieces reproduces that pair
    (Berglund and van der Merwe, 2023). This amounts to a transition score of zero or negative infinity, under which
    exactly one path reaches each boundary.
    """

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_valid_transition(previous_piece: str, piece: str) -> bool:
        parts = list(previous_piece + piece)
        ranks = [scores.get(left + right, -math.inf) for left, right in pairwise(parts)]
        while (best_rank := max(ranks, default=-math.inf)) > -math.inf:
            merge_idx = ranks.index(best_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del ranks[merge_idx]
            for pair_idx in range(
                max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))
            ):
                ranks[pair_idx] = scores.get(
                    parts[pair_idx] + parts[pair_idx + 1], -math.inf
                )
        return parts[-1] == piece and len(parts) == 1 + bool(previous_piece)

    def select_boundary(window: Window, position: int) -> Boundary:
        for start, piece in window:
            if len(piece) == 1 or (
                piece in scores and is_valid_transition(start.piece, piece)
            ):
                break
        return Boundary(position, piece, 0.0, start)

    return select_boundary


class Segmenter:
    """Segments character streams into vocabulary pieces. An unknown character becomes its own piece."""

    def __init__(self, pieces: Iterable[str], selector: BoundarySelector) -> None:
        self._prefixes = {
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        }
        self._longest = max(map(len, self._prefixes), default=1)
        self._choose = selector

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path as the input is consumed.

        Convergence is checked once per window length. On periodic text, paths can take long to converge; the check
        interval then grows proportionally, which keeps the running time linear.
        """
        prefixes = self._prefixes
        selector = self._choose
        next_check = self._longest
        current = Boundary(0, "", 0.0, None)
        window: Window = []
        for position, character in enumerate(characters, 1):
            window = [
                (start, extended)
                for start, prefix in window
                if (extended := prefix + character) in prefixes
            ]
            window.append((current, character))
            current = selector(window, position)
            if position == next_check:
                ancestor = _find_common_ancestor(
                    {current, *(start for start, _ in window)}
                )
                next_check += max(self._longest, position - ancestor.position)
                yield from _commit_path(ancestor)
        yield from _commit_path(current)


def _find_common_ancestor(frontier: set[Boundary]) -> Boundary:
    while len(frontier) > 1:
        latest = max(frontier, key=lambda boundary: boundary.position)
        frontier.remove(latest)
        frontier.add(latest.previous)
    return frontier.pop()


def _commit_path(end: Boundary) -> list[str]:
    """Return the pieces leading up to ``end`` and clear its backpointer."""
    pieces, boundary = [], end
    while boundary.previous is not None:
        pieces.append(boundary.piece)
        boundary = boundary.previous
    end.previous = None
    return pieces[::-1]
