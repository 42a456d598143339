"""Calling models from tasks, in Arrow batches. Only the columns that a model reads leave the JVM."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pitlake.functions.vectors import to_list_array
from pitlake.models.interfaces import ChatModel, EmbeddingModel, Judge, Verdicts
from pitlake.session import materialize

# A job fails if more than this share of its calls does. Fewer failures are recorded, each in its row.
MAX_FAILURE_RATE = 0.5
# A model's working memory follows the texts that it is given at once.
TEXTS_PER_CALL = 512

_REPLY_TYPE = pa.struct(
    {
        "answer": pa.string(),
        "prompt_tokens": pa.int32(),
        "completion_tokens": pa.int32(),
        "latency_ms": pa.float64(),
    }
)
_VERDICTS_TYPE = pa.struct(dict.fromkeys(Verdicts._fields, pa.bool_()))


class ModelUnavailableError(RuntimeError):
    """Most calls of a job failed, so its result would be worthless."""


def with_embedding(rows: DataFrame, text: str, model: EmbeddingModel) -> DataFrame:
    """Add the ``embedding`` of a text column; null counts as empty text."""

    @F.arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_CALL):
                texts = batch.slice(start, TEXTS_PER_CALL).fill_null("").to_pylist()
                yield to_list_array(np.asarray(model.embed(texts), np.float32))

    return rows.withColumn("embedding", embed(text))


def _with_model_results(
    rows: DataFrame,
    call: Callable[..., Any],
    inputs: list[str],
    result: pa.StructType,
    calls_per_task: int,
) -> DataFrame:
    """Make the calls now, and add the fields of their results. A failed call leaves them null and gives an ``error``.

    ``call`` returns None where it has nothing to ask.
    """
    outcome = pa.struct({"result": result, "error": pa.string()})

    def attempt(*arguments: str | None) -> tuple[Any, str | None]:
        try:
            return call(*arguments), None
        except OSError as error:
            return None, repr(error)

    @F.arrow_udf(from_arrow_type(outcome))
    def call_all(*columns: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(calls_per_task) as pool:
            return pa.array(
                pool.map(attempt, *(column.to_pylist() for column in columns)), outcome
            )

    # Calls take time whatever their size, so even a small table is spread over all cores.
    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    # The optimizer never repeats a nondeterministic call to serve a filter or a second field.
    called = spread.withColumn("_call", call_all.asNondeterministic()(*inputs))
    counted = Observation()
    measures = {
        "served": F.count("_call.result"),
        "failed": F.count("_call.error"),
        "error": F.max("_call.error"),
    }
    called = materialize(
        called.observe(
            counted, *(measure.alias(name) for name, measure in measures.items())
        )
    )
    served, failed, error = (counted.get.get(name, 0) for name in measures)
    if failed > MAX_FAILURE_RATE * (served + failed):
        raise ModelUnavailableError(
            f"{failed} of {served + failed} model calls failed, such as with {error}"
        )
    return called.select(*rows.columns, "_call.result.*", "_call.error")


def with_replies(
    requests: DataFrame, model: ChatModel, max_tokens: int, calls_per_task: int = 4
) -> DataFrame:
    """Send each row's ``instructions`` and ``prompt`` to the model; a null prompt is not sent.

    Adds ``answer``, ``prompt_tokens``, ``completion_tokens``, ``latency_ms`` and the ``error`` of a failed call. Raises
    ``ModelUnavailableError`` if most calls fail.
    """

    def ask(instructions: str, prompt: str | None) -> tuple | None:
        if prompt is None:
            return None
        started = time.perf_counter()
        reply = model.reply(instructions, prompt, max_tokens)
        return (
            reply.answer,
            reply.prompt_tokens,
            reply.completion_tokens,
            1000 * (time.perf_counter() - started),
        )

    return _with_model_results(
        requests, ask, ["instructions", "prompt"], _REPLY_TYPE, calls_per_task
    )


def with_verdicts(cases: DataFrame, judge: Judge, calls_per_task: int = 4) -> DataFrame:
    """Add the judge's marks for each row's ``question``, ``expected_answer``, ``answer`` and ``context``."""

    def mark(
        question: str, expected: str, answer: str | None, context: str | None
    ) -> Verdicts | None:
        return (
            None if answer is None else judge.mark(question, expected, answer, context)
        )

    return _with_model_results(
        cases,
        mark,
        ["question", "expected_answer", "answer", "context"],
        _VERDICTS_TYPE,
        calls_per_task,
    )
