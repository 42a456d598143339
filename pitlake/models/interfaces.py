"""Model interfaces used by jobs. Models are sent to the executors, so they must be picklable."""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np


class Reply(NamedTuple):
    answer: str
    prompt_tokens: int
    completion_tokens: int


class Verdicts(NamedTuple):
    """A judge's result per criterion; None if the criterion does not apply or the judge gave no clear answer."""

    correct: bool | None
    relevant: bool | None
    grounded: bool | None


class EmbeddingModel(Protocol):
    """Maps texts to vectors. An index is re-embedded when ``name`` changes."""

    name: str

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return a matrix with one fixed-length embedding per text."""


class ChatModel(Protocol):
    name: str

    def reply(self, instructions: str, prompt: str, max_tokens: int) -> Reply:
        """Answer a prompt. Raise ``OSError``, such as ``TimeoutError``, if the failure affects only this request."""


class Judge(Protocol):
    name: str

    def mark(
        self, question: str, expected: str, answer: str, context: str | None
    ) -> Verdicts:
        """Evaluate an answer; ``context`` is None if the answer was generated without retrieval."""
