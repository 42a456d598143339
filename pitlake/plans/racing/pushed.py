"""Upserts, running totals and event serialization for results pushed with at-least-once delivery."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.casts import NULL_MARKER, nullify_markers
from pitlake.functions.json import json_object
from pitlake.functions.times import format_iso_timestamp
from pitlake.lakehouse import Lakehouse
from pitlake.operators.fields import Field
from pitlake.operators.frames import create_local_dataframe
from pitlake.operators.merge import UpsertRule, action_counts
from pitlake.operators.ranking import latest_per_key
from pitlake.operators.tally import MetricAggregator
from pitlake.plans.racing.gold import IS_PODIUM, IS_WIN
from pitlake.plans.racing.schemas import RESULT_COLUMNS, RESULT_FIELDS
from pitlake.session import run_concurrently
from pitlake.streaming.merges import (
    TotalsRule,
    merge_if_newer,
    stream_totals,
    stream_upsert,
)

MERGED_RESULTS = "silver.pushed_results"
MERGE_LOG = "monitoring.merge_log"
RESULT_MERGE = UpsertRule(["result_id"], "produced_at", RESULT_COLUMNS[1:])
TEAM_TOTALS = TotalsRule(
    ["result_id"],
    "produced_at",
    groups=["constructor_id"],
    measures={
        "wins": f"int({IS_WIN})",
        "podiums": f"int({IS_PODIUM})",
        "points_sum": "CAST(points AS decimal(38, 12))",
    },
)


def latest_results(pushed_df: DataFrame) -> DataFrame:
    """Return the latest record for each result."""
    return latest_per_key(pushed_df, RESULT_MERGE.keys, [RESULT_MERGE.sequence])


def update_results(
    stream_df: DataFrame, lake: Lakehouse, now: datetime
) -> list[dict[str, int]]:
    """Incrementally upsert a stream of pushed results into ``MERGED_RESULTS`` and return each batch's counts."""
    return stream_upsert(stream_df, lake.table(MERGED_RESULTS), RESULT_MERGE, now)


def update_team_totals(stream_df: DataFrame, lake: Lakehouse) -> DataFrame:
    """Update the running team totals from a stream of pushed results and return them."""
    totals_table = lake.table("gold.team_totals")
    stream_totals(
        stream_df, totals_table, lake.table("silver.newest_results"), TEAM_TOTALS
    )
    columns = (
        "constructor_id",
        "members AS results",
        "wins",
        "podiums",
        "double(points_sum) AS points_sum",
    )
    return totals_table.read().selectExpr(*columns)


def merge_metrics(pushed_df: DataFrame) -> DataFrame:
    """Compute merge metrics for each source file, assuming the files are merged in name order."""
    by_source_file = RESULT_MERGE.replay(pushed_df, "source_file").groupBy(
        "source_file"
    )
    return by_source_file.agg(
        F.sum("copies").alias("source_rows"),
        F.count("*").alias("source_keys"),
        *action_counts(),
    )


def verify_idempotency(
    pushed_df: DataFrame, lake: Lakehouse, now: datetime
) -> DataFrame:
    """Ingest the same results twice into an empty lakehouse and report the counts.

    Bronze should double while silver stays unchanged. Each merge's key counts per action are logged to ``MERGE_LOG``.
    """
    bronze = lake.table("bronze.pushed_results")
    silver = lake.table(MERGED_RESULTS)

    def ingest_batch(merge_number: int) -> dict[str, int]:
        jobs = (
            lambda: merge_if_newer(pushed_df, silver, RESULT_MERGE, now),
            lambda: bronze.append(pushed_df),
        )
        merge_counts = run_concurrently(lake.spark, *jobs)[0]
        schema = ", ".join(f"{name} bigint" for name in ("merge", *merge_counts))
        lake.table(MERGE_LOG).append(
            create_local_dataframe(
                lake.spark, [(merge_number, *merge_counts.values())], schema
            )
        )
        return merge_counts

    ingest_batch(1)
    replay_counts = ingest_batch(2)
    aggregator = MetricAggregator()
    bronze_counts_df, silver_counts_df = (
        table.read().groupBy(*RESULT_MERGE.keys).count() for table in (bronze, silver)
    )
    metrics = {
        "bronze_rows": aggregator.sum(bronze_counts_df, "count"),
        "bronze_keys": aggregator.count(bronze_counts_df),
        "surplus_rows": aggregator.sum(bronze_counts_df, "count - 1"),
        "silver_rows": aggregator.sum(silver_counts_df, "count"),
        "silver_repeated_keys": aggregator.count(silver_counts_df, "count > 1"),
        "replay_inserted": F.lit(replay_counts["inserted"]),
        "replay_updated": F.lit(replay_counts["updated"]),
    }
    passed = F.expr(
        "silver_repeated_keys + replay_inserted + replay_updated = 0 AND silver_rows = bronze_keys"
    )
    return aggregator.report(
        list(metrics), [[metric.cast("bigint") for metric in metrics.values()]]
    ).withColumn("passed", passed)


def encode_events(
    results_df: DataFrame, timestamp_column: str = "produced_at"
) -> DataFrame:
    """Add a JSON ``payload`` column with every result field as a string or null, followed by the event timestamp."""

    def cast_to_string(field: Field) -> Column:
        value = F.col(field.column)
        return (
            nullify_markers(value, ("", NULL_MARKER))
            if field.type == "string"
            else value.cast("string")
        )

    payload_fields = {field.source: cast_to_string(field) for field in RESULT_FIELDS}
    payload_fields["event_timestamp"] = format_iso_timestamp(F.col(timestamp_column))
    return results_df.withColumn(
        "payload", json_object(payload_fields, keep_nulls=True)
    )
