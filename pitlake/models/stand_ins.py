"""Deterministic stub models that need no weights or network. They exercise the data flow, not answer quality."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pitlake.functions.text import WHITE_SPACE, WORDS_PER_TOKEN
from pitlake.models.interfaces import Reply, Verdicts

_WORD = re.compile(f"[^{WHITE_SPACE}]+")
_TERM = re.compile(r"[^\W_]+")
_CONTEXT_ENTRY = re.compile(r"^(\[\d+\]) .*\n(.*)$", re.MULTILINE)
_SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s)|$)")


def split_terms(text: str) -> list[str]:
    """Split text into lowercase alphanumeric terms, matching ``functions.text.terms`` in Spark."""
    return _TERM.findall(text.lower())


def _build_reply(prompt: str, answer: str) -> Reply:
    return Reply(
        answer,
        *(
            round(len(_WORD.findall(text)) / WORDS_PER_TOKEN)
            for text in (prompt, answer)
        ),
    )


@dataclass(frozen=True)
class TermCountEmbedder:
    """Embeds term counts by feature hashing, bucketing each term by the leading bytes of its SHA-256 digest."""

    dimensions: int = 256

    @property
    def name(self) -> str:
        return f"stand_in_{self.dimensions}"

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        counts_by_text = [Counter(split_terms(text)) for text in texts]
        buckets = {
            term: int.from_bytes(hashlib.sha256(term.encode()).digest()[:4], "little")
            % self.dimensions
            for term in set().union(*counts_by_text)
        }
        vectors = np.zeros((len(texts), self.dimensions), np.float32)
        for vector, counts in zip(vectors, counts_by_text, strict=True):
            np.add.at(
                vector,
                [buckets[term] for term in counts],
                np.fromiter(counts.values(), np.float32),
            )
        return vectors


@dataclass(frozen=True)
class DigestChat:
    """Replies with the prompt's SHA-256 digest, so callers can verify the exact prompt a model would receive."""

    name: str = "stand_in"

    def reply(self, instructions: str, prompt: str, max_tokens: int) -> Reply:
        return _build_reply(
            prompt, f"Answer {hashlib.sha256(prompt.encode()).hexdigest()}"
        )


@dataclass(frozen=True)
class QuotingChat:
    """Quotes and cites the context sentence sharing the most terms with the question, or refuses if too few match."""

    refusal: str
    min_shared_terms: int = 2
    name: str = "quoting_stand_in"

    def reply(self, instructions: str, prompt: str, max_tokens: int) -> Reply:
        context, _, question = prompt.partition("\n\nQuestion: ")
        question_terms = set(split_terms(question))
        candidates = [
            (
                len(question_terms.intersection(split_terms(sentence))),
                sentence,
                citation,
            )
            for citation, text in _CONTEXT_ENTRY.findall(context)
            for sentence in _SENTENCE.findall(text)
        ]
        overlap, sentence, citation = max(
            candidates, key=lambda candidate: candidate[0], default=(0, "", "")
        )
        if overlap < self.min_shared_terms:
            return _build_reply(prompt, self.refusal)
        max_words = int(max_tokens * WORDS_PER_TOKEN) - 1
        return _build_reply(
            prompt, " ".join([*_WORD.findall(sentence)[:max_words], citation])
        )


@dataclass(frozen=True)
class TermOverlapJudge:
    """Evaluates answers by their term overlap with the expected answer, question and context."""

    min_share: float = 0.5
    name: str = "overlap_stand_in"

    def mark(
        self, question: str, expected: str, answer: str, context: str | None
    ) -> Verdicts:
        answer_terms = set(split_terms(answer))
        return Verdicts(
            correct=self._mostly_in(set(split_terms(expected)), answer_terms),
            relevant=not answer_terms.isdisjoint(split_terms(question)),
            grounded=(
                None
                if context is None
                else self._mostly_in(answer_terms, set(split_terms(context)))
            ),
        )

    def _mostly_in(self, terms: set[str], other_terms: set[str]) -> bool:
        return bool(terms) and len(terms & other_terms) >= self.min_share * len(terms)
