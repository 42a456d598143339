"""Aggregate a fixed-size array of counters over a DataFrame of any size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pitlake.llm.batches import release_memory
from pitlake.llm.frames import STEP_SETTINGS
from pitlake.session import tuned

_STRIPE_SIZE = 2**13
_STRIPE_SCHEMA = "stripe bigint, counts binary"


def sum_counters(
    df: DataFrame,
    size: int,
    update_counters: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Accumulate each batch of ``df`` into ``size`` counters with ``update_counters``, and sum them across tasks.

    Per-task arrays are split into stripes and merged on the executors, so the driver receives only one array
    regardless of the number of tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            update_counters(batch, counters)
        yield _serialize_stripes(
            {
                start: counters[start : start + _STRIPE_SIZE]
                for start in range(0, size, _STRIPE_SIZE)
            }
        )
        counters = batch = None
        release_memory()

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for start, counts in _deserialize_stripes(batches):
            totals[start] = totals.get(start, 0) + counts
        yield _serialize_stripes(totals)
        totals.clear()
        release_memory()

    stripes = (
        df.mapInArrow(count_partition, _STRIPE_SCHEMA)
        .repartition("stripe")
        .mapInArrow(merge_stripes, _STRIPE_SCHEMA)
    )
    total = np.zeros(size, np.int64)
    with tuned(df.sparkSession, STEP_SETTINGS):
        for start, counts in _deserialize_stripes(stripes.toArrow().to_batches()):
            total[start : start + _STRIPE_SIZE] = counts
    return total


def _serialize_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = {
        start: zstandard.compress(counts.tobytes(), 1)
        for start, counts in stripes.items()
        if counts.any()
    }
    return pa.record_batch(
        {
            "stripe": pa.array(list(compressed), pa.int64()),
            "counts": pa.array(compressed.values(), pa.binary()),
        }
    )


def _deserialize_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, counts in zip(
            batch["stripe"].to_pylist(), batch["counts"], strict=True
        ):
            yield start, np.frombuffer(zstandard.decompress(counts.as_py()), np.int64)
