"""Adapters that wrap real models in the interfaces that jobs expect."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np

from pitlake.models.interfaces import ChatModel, Verdicts


@dataclass(frozen=True)
class OnnxEmbedder:
    """A pretrained text encoder exported to ONNX, with its ``tokenizer.json``; needs onnxruntime and tokenizers.

    Both files must be readable on every executor, for example shipped with ``--files``. The model's first output is
    taken for one vector per token. A text longer than the model's ``window`` is read in several windows, and its
    embedding is the mean over all its tokens.
    """

    name: str
    model_file: str
    tokenizer_file: str
    window: int = 512
    windows_per_call: int = 32

    def __reduce__(self) -> tuple:
        """Pickle only the configuration; each task loads its own copy of the model."""
        return type(self), (
            self.name,
            self.model_file,
            self.tokenizer_file,
            self.window,
            self.windows_per_call,
        )

    @cached_property
    def _session(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model_file, options, providers=["CPUExecutionProvider"]
        )

    @cached_property
    def _tokenizer(self) -> Any:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.tokenizer_file)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(
            self.window - self._tokenizer.num_special_tokens_to_add(False)
        )
        processed = self._tokenizer.post_process(encoding)
        return [part.ids for part in (processed, *processed.overflowing) if part.ids]

    def _summed(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = (np.arange(max(lengths.max(), 1)) < lengths[:, None]).astype(np.int64)
        ids = np.zeros_like(mask)
        ids[mask > 0] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(mask),
        }
        outputs = self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )
        return (outputs[0] * mask[:, :, None]).sum(axis=1)

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        indexed_windows = [
            (idx, window)
            for idx, text in enumerate(texts)
            for window in self._windows(text) or [[]]
        ]
        text_indices, windows = map(list, zip(*indexed_windows, strict=True))
        batch_size = self.windows_per_call
        sums = np.vstack(
            [
                self._summed(windows[i : i + batch_size])
                for i in range(0, len(windows), batch_size)
            ]
        )
        vectors = np.zeros((len(texts), sums.shape[1]))
        np.add.at(vectors, text_indices, sums)
        token_counts = np.bincount(text_indices, [len(window) for window in windows])
        return vectors / np.maximum(token_counts, 1)[:, None]


@dataclass(frozen=True)
class ChatJudge:
    """An LLM judge that asks a chat model one yes/no question per evaluation criterion."""

    model: ChatModel

    @property
    def name(self) -> str:
        return self.model.name

    def mark(
        self, question: str, expected: str, answer: str, context: str | None
    ) -> Verdicts:
        qa_prompt = f"Question: {question}\n\nAnswer: {answer}"
        context_prompt = f"Context:\n{context}\n\n{qa_prompt}"
        return Verdicts(
            correct=self._agrees(
                f"{qa_prompt}\n\nExpected: {expected}",
                "the answer states what was expected",
            ),
            relevant=self._agrees(qa_prompt, "the answer addresses the question"),
            grounded=(
                self._agrees(context_prompt, "the context supports the answer")
                if context
                else None
            ),
        )

    def _agrees(self, prompt: str, criterion: str) -> bool | None:
        reply = self.model.reply(
            f"Decide whether {criterion}. Reply with one word: yes or no.", prompt, 5
        )
        match = re.match(r"\W*(yes|no)\b", reply.answer, re.IGNORECASE)
        return match[1].lower() == "yes" if match else None
