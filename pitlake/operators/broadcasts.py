"""Broadcast join hints based on measured size.

Adaptive query execution also broadcasts a side that turns out to be small, but only after shuffling both sides. These
helpers measure first, to avoid needlessly shuffling a large side such as a full corpus or message log.
A side above the size limit falls back to a shuffle join.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from pitlake.functions.columns import column
from pitlake.session import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def estimate_size_bytes(schema: StructType) -> Column:
    """Return an aggregate named ``bytes`` that estimates the hash table memory needed for the columns of ``schema``."""
    row_size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.coalesce(F.octet_length(column(field.name)), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += F.coalesce(
                F.octet_length(F.to_json(column(field.name))), F.lit(0)
            )
    return F.coalesce(F.sum(row_size), F.lit(0)).alias("bytes")


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Mark ``rows`` for broadcast if the measured ``size`` in bytes is at most ``MAX_BROADCAST_BYTES``."""
    return F.broadcast(rows) if size <= MAX_BROADCAST_BYTES else rows


def hint_hash_join(keys: DataFrame, size: int) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a shuffle hash join to avoid sorting the other side."""
    return (
        F.broadcast(keys) if size <= MAX_BROADCAST_BYTES else keys.hint("shuffle_hash")
    )


def materialize_join_side(rows: DataFrame) -> DataFrame:
    """Materialize the smaller join side, measuring its size in the same pass, and mark it for broadcast if small."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, estimate_size_bytes(rows.schema))
    )
    return broadcast_if_small(materialized_df, observation.get.get("bytes", 0))
