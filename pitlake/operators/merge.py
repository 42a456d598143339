"""Merges as DataFrame transformations: each compares source rows with a target and returns the result or changes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.columns import column, is_true, quoted, struct_of
from pitlake.functions.json import row_hash
from pitlake.operators.broadcasts import broadcast_if_small, estimate_size_bytes
from pitlake.operators.joins import join_lookup, filter_by_keys
from pitlake.operators.ranking import latest_per_key

ACTIONS = ("inserted", "updated", "unchanged", "stale")
WRITING_ACTIONS = ("inserted", "updated")


def action_counts() -> list[Column]:
    """Return aggregate expressions that count the rows for each ``action``."""
    return [F.count_if(F.col("action") == action).alias(action) for action in ACTIONS]


class AmbiguousMergeError(ValueError):
    """Raised when a merge source contains duplicate keys."""


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target with matched rows replaced and new rows inserted. Keys containing a null never match.

    The source is read several times. Raises ``AmbiguousMergeError`` if it contains duplicate keys.
    """
    source_keys = source.select(*map(quoted, keys)).dropna()
    key_counts = source_keys.groupBy(*map(quoted, keys)).agg(
        F.count("*").alias("_copies")
    )
    duplicate_key_expr = F.max(F.when(F.col("_copies") > 1, F.to_json(struct_of(keys))))
    [[size_bytes, duplicate_key]] = key_counts.select(
        estimate_size_bytes(source_keys.schema), duplicate_key_expr
    ).collect()
    if duplicate_key:
        raise AmbiguousMergeError(f"The source has several rows for {duplicate_key}")
    unmatched = target.join(
        broadcast_if_small(source_keys, size_bytes), list(keys), "left_anti"
    )
    return unmatched.select(*map(quoted, target.columns)).unionByName(source)


def sync_scope(
    target: DataFrame,
    source: DataFrame,
    scope: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Replace all target rows within a scope with the ``source`` rows, leaving rows outside the scope unchanged.

    A row is in scope if it matches a ``scope`` row on ``keys`` (null-safe) and the pair satisfies ``condition``.
    An in-scope parent with no source rows therefore has all its child rows deleted.
    """
    return join_lookup(target, scope, keys, "left_anti", condition).unionByName(source)


@dataclass(frozen=True)
class UpsertRule:
    """Upsert rule for at-least-once delivery: update a row only if the incoming one is strictly newer and has changed.

    By default, a redelivery with unchanged content does not update the stored ``sequence``, which avoids a write. With
    ``advance_sequence`` it counts as an update, making the result independent of arrival order.
    """

    keys: Sequence[str]
    sequence: str
    content: Sequence[str]
    advance_sequence: bool = False

    def candidates(self, batch: DataFrame) -> DataFrame:
        """Deduplicate a batch to the latest row per key and add the ``row_hash`` of its content."""
        latest = latest_per_key(
            batch.select(*self.keys, *self.content, self.sequence),
            self.keys,
            [self.sequence],
        )
        return latest.select(
            *self.keys,
            *self.content,
            row_hash(self.content).alias("row_hash"),
            self.sequence,
        )

    def actions(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        """Label each candidate with its merge ``action``. Only the target's key, sequence and hash columns are read."""
        version = self._version(F.col("row_hash"))
        stored = filter_by_keys(target, batch, self.keys).select(
            *self.keys, version.alias("_stored")
        )
        joined = self.candidates(batch).join(stored, list(self.keys), "left")
        return joined.withColumn(
            "action", self._action(F.col("_stored"), version)
        ).drop("_stored")

    def replay(self, df: DataFrame, batch_col: str) -> DataFrame:
        """Simulate merging ``df`` into an empty table, one batch at a time in ``batch_col`` order.

        Returns one row per key and batch, with its ``action`` and number of ``copies``. Rows are deduplicated before
        the shuffle. One sorted pass then classifies all batches, tracking only the current key's stored version.
        """
        latest_version = F.max(self._version(struct_of(self.content))).alias("version")
        deduplicated = df.groupBy(*self.keys, batch_col).agg(
            F.count("*").alias("copies"), latest_version
        )
        output_cols = [*self.keys, batch_col, "copies"]
        sorted_df = deduplicated.select(
            *output_cols,
            (
                F.row_number().over(Window.partitionBy(*self.keys).orderBy(batch_col))
                == 1
            ).alias("_is_new"),
            F.col("version.sequence").alias("_sequence"),
            F.unhex(F.sha2(F.to_json("version.content"), 256)).alias("_content"),
        )

        def assign_actions(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stored_sequence = stored_hash = None
            for record_batch in record_batches:
                actions, sequences = [], record_batch["_sequence"]
                sequences = (
                    sequences.cast(pa.int64())
                    if pa.types.is_timestamp(sequences.type)
                    else sequences
                )
                columns = (
                    values.to_pylist()
                    for values in (
                        record_batch["_is_new"],
                        sequences,
                        record_batch["_content"],
                    )
                )
                for is_new, sequence, content_hash in zip(*columns, strict=True):
                    if is_new:
                        actions.append("inserted")
                    elif (
                        None in (sequence, stored_sequence)
                        or sequence <= stored_sequence
                    ):
                        actions.append("stale")
                    else:
                        actions.append(
                            "updated"
                            if self.advance_sequence or content_hash != stored_hash
                            else "unchanged"
                        )
                    if actions[-1] in WRITING_ACTIONS:
                        stored_sequence = sequence
                        stored_hash = content_hash
                yield record_batch.select(output_cols).append_column(
                    "action", pa.array(actions, pa.string())
                )

        return sorted_df.mapInArrow(
            assign_actions,
            sorted_df.select(*output_cols).schema.add("action", "string"),
        )

    def _version(self, content: Column) -> Column:
        return F.struct(
            column(self.sequence).alias("sequence"), content.alias("content")
        )

    def _action(self, stored: Column, incoming: Column) -> Column:
        action = F.when(stored.isNull(), "inserted").when(
            ~is_true(incoming["sequence"] > stored["sequence"]), "stale"
        )
        if not self.advance_sequence:
            action = action.when(incoming["content"] == stored["content"], "unchanged")
        return action.otherwise("updated")
