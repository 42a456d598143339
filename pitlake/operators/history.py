"""Slowly changing dimensions (SCD Type 2). A version spans ``valid_from`` to ``valid_to``, which is null while open."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.columns import (
    Expression,
    all_of,
    as_column,
    column,
    is_true,
    typed_null,
    struct_of,
)
from pitlake.operators.joins import join_lookup, filter_by_keys
from pitlake.operators.ranking import latest_per_key

IS_OPEN = "valid_to IS NULL"


@dataclass(frozen=True)
class Scd2Config:
    """Configuration for deriving an entity's SCD2 versions from its observations.

    ``sequence`` is a non-null integer or timestamp column that orders a key's observations, and ``valid_at`` is their
    effective time column. Ties on sequence are resolved by the greatest ``tie_break`` values, then the greatest
    ``tracked`` values. ``deleted`` is a SQL condition that identifies deletes.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    sequence: str
    valid_at: str
    deleted: str | None = None
    tie_break: Sequence[str] = ()
    segment_width: int = 256

    @property
    def opened_at(self) -> str:
        """The history column that holds the sequence value at which a version was opened."""
        return "valid_from" if self.sequence == self.valid_at else self.sequence


def _to_tracked_states(observations_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Project each observation to its ``_state``: a struct of the tracked values, or null for a delete."""
    state = F.when(
        ~is_true(F.expr(config.deleted or "false")), struct_of(config.tracked)
    )
    return observations_df.select(
        *config.keys,
        config.sequence,
        *config.tie_break,
        state.alias("_state"),
        column(config.valid_at).alias("valid_from"),
    )


def current_values(observations_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Return the keys and tracked values of the open versions in one aggregation, without building the history."""
    latest_df = latest_per_key(
        _to_tracked_states(observations_df, config),
        config.keys,
        [config.sequence, *config.tie_break, "_state"],
    )
    return latest_df.where("_state IS NOT NULL").select(*config.keys, "_state.*")


def build_history(observations_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Build the full SCD2 history from unordered observations. Each version ends at the next change.

    A key's observations are partitioned into segments of ``segment_width`` versions or seconds, which are collapsed
    independently. Only the first and last change of each segment are then combined to merge the boundaries, so a
    task's input for one key is bounded by elapsed time rather than by the key's row count.
    """
    states_df = latest_per_key(
        _to_tracked_states(observations_df, config),
        [*config.keys, config.sequence],
        [*config.tie_break, "_state"],
    )
    versions_df = _merge_segment_boundaries(
        _collapse_segments(states_df, config), config
    ).where("_state IS NOT NULL")
    sequence_cols = [] if config.sequence == config.valid_at else [config.sequence]
    return versions_df.select(
        *config.keys, "_state.*", *sequence_cols, "valid_from", "valid_to"
    )


def find_replay_points(
    history_df: DataFrame, batch_df: DataFrame, config: Scd2Config
) -> DataFrame:
    """Return the earliest sequence value (``_since``) and replay point (``_restart``) of each key in a new batch.

    The replay point is the start of the last version before the batch, whose end time the batch may change. Earlier
    versions are unaffected.
    """
    earliest_df = batch_df.groupBy(*config.keys).agg(
        F.min(config.sequence).alias("_since")
    )
    version_starts_df = history_df.select(
        *config.keys, column(config.opened_at).alias("_opened")
    )
    prior_versions_df = join_lookup(
        earliest_df,
        version_starts_df,
        config.keys,
        "left",
        F.col("_opened") < F.col("_since"),
    )
    return prior_versions_df.groupBy(*config.keys, "_since").agg(
        F.coalesce(F.max("_opened"), "_since").alias("_restart")
    )


def observations_to_replay(
    observations_df: DataFrame, replay_points_df: DataFrame, config: Scd2Config
) -> DataFrame:
    """Return the stored observations needed to rebuild the history from the points given by ``find_replay_points``.

    No version was opened between a replay point and the new observations, so only deletes are needed in that range.
    """
    sequence = column(config.sequence)
    replay_point = F.col("_restart")
    needs_replay = (
        (sequence >= F.col("_since"))
        | (sequence == replay_point)
        | (sequence > replay_point) & F.expr(config.deleted or "false")
    )
    return join_lookup(
        observations_df, replay_points_df, config.keys, "left_semi", needs_replay
    )


def _collapse_segments(states_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Keep each segment's ``_first`` row and its state changes, adding the time of the ``_next`` change."""
    segment_window = Window.partitionBy(*config.keys, "_segment").orderBy(
        config.sequence
    )
    return (
        states_df.withColumn(
            "_segment",
            F.floor(column(config.sequence).cast("bigint") / config.segment_width),
        )
        .withColumns(
            {
                "_first": F.row_number().over(segment_window) == 1,
                "_before": F.lag("_state").over(segment_window),
            }
        )
        .where("_first OR NOT (_state <=> _before)")
        .withColumn("_next", F.lead("valid_from").over(segment_window))
    )


def _merge_segment_boundaries(changes_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Drop a segment's first row if its state is unchanged, and close its last row at the next state change."""
    # A key's boundary rows share one window partition; interior rows are final and stay partitioned by segment.
    group = F.expr("IF(_first OR _next IS NULL, NULL, _segment)")
    # Sort descending so that finding the next state change is a running aggregate instead of a forward scan.
    boundary_window = Window.partitionBy(*config.keys, "_group").orderBy(
        F.desc(config.sequence)
    )
    is_unchanged = F.col("_first") & F.equal_null(
        "_state", F.lead("_state").over(boundary_window)
    )
    change_at = F.expr("IF(_repeats, _next, valid_from)")
    next_change = F.last(change_at, ignorenulls=True).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        changes_df.withColumn("_group", group)
        .withColumn("_repeats", is_unchanged)
        .withColumn("valid_to", F.coalesce("_next", next_change))
        .where("NOT _repeats")
    )


def changed_versions(
    history_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    *,
    at: Column,
    deleted: Expression = "false",
    gap: timedelta = timedelta(0),
) -> DataFrame:
    """Return the versions closed or opened by ``changes_df`` (one row per key), with the columns of ``history_df``.

    A delete closes the open version at time ``at``. A change in a tracked column (using null-safe equality) closes it
    and opens a new one ``gap`` later. A key without an open version gets a new one. All other rows are ignored.
    """
    value_cols = [
        name for name in history_df.columns if name not in ("valid_from", "valid_to")
    ]
    open_versions_df = filter_by_keys(
        history_df.where(IS_OPEN), changes_df, keys
    ).select(*keys, struct_of([*value_cols, "valid_from", "valid_to"]).alias("_open"))
    is_open = F.isnotnull("_open")
    is_deleted = is_true(as_column(deleted))
    is_unchanged = is_open & all_of(
        F.equal_null(column("_open", name), column(name)) for name in tracked_cols
    )
    valid_from = at + F.make_dt_interval(secs=F.lit(gap.total_seconds()))
    closed_version = F.col("_open").withField("valid_to", at)
    new_version = F.struct(
        *value_cols,
        valid_from.alias("valid_from"),
        typed_null("timestamp").alias("valid_to"),
    )
    return (
        changes_df.join(open_versions_df, list(keys), "left")
        .where(is_deleted | ~is_unchanged)
        .select(
            F.explode(
                F.array(
                    F.when(is_open, closed_version), F.when(~is_deleted, new_version)
                )
            ).alias("version")
        )
        .where("version IS NOT NULL")
        .select("version.*")
    )


def find_current_version_violations(
    history_df: DataFrame,
    keys: Sequence[str],
    *,
    current: Expression = IS_OPEN,
    allow_deleted: bool = False,
) -> DataFrame:
    """Return keys with multiple ``current_versions``, and keys with none unless ``allow_deleted`` is set."""
    counts_df = history_df.groupBy(*keys).agg(
        F.count_if(as_column(current)).alias("current_versions")
    )
    return counts_df.where(
        "current_versions > 1" if allow_deleted else "current_versions != 1"
    )
