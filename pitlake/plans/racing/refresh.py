"""Lakehouse refresh: ingest landing files and result messages, build silver and gold, and run the quality gate."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from pitlake.lakehouse import Lakehouse
from pitlake.operators.tally import MetricAggregator
from pitlake.plans.maintenance.volumes import log_volume
from pitlake.plans.racing.gold import AGGREGATE_KEYS, DIMENSION_ENTITIES, GOLD_TABLES
from pitlake.plans.racing.named import publish_to_catalog
from pitlake.plans.racing.quality import (
    GOLD_CONSTRAINTS,
    failed_checks,
    run_quality_gate,
)
from pitlake.plans.racing.schemas import ENTITIES, ENTITY_COLUMNS
from pitlake.plans.racing.silver import (
    DRIVER_HISTORY,
    get_default_rules,
    prepare_drivers,
    parse_results,
)
from pitlake.plans.racing.tables import RacingTables
from pitlake.session import run_concurrently
from pitlake.sources.messages import MessageSource
from pitlake.sources.tables import CommitMarker
from pitlake.streaming.ingest import ingest_messages, ingest_raw_csv, ingest_stamped_csv
from pitlake.streaming.merges import stream_history

VOLUME_LOG = "monitoring.volume_log"
GATE_REPORT = "monitoring.gate_report"
LAYERS = {
    **dict.fromkeys(("bronze", "silver", "quarantine"), (*ENTITIES, "results")),
    "gold": GOLD_TABLES,
}


@dataclass(frozen=True)
class RefreshResult:
    """The stored quality gate report and its failed checks. Tables are refreshed even if the gate fails."""

    report: DataFrame
    failed_checks: list[str]


def update_driver_history(bronze_stream: DataFrame, lake: Lakehouse) -> None:
    """Update the SCD2 history in ``silver.drivers`` from a bronze stream, handling out-of-order rows."""
    history_table = lake.table("silver.drivers")
    observations_table = lake.table("kept.drivers")
    stream_history(
        prepare_drivers(bronze_stream),
        history_table,
        observations_table,
        DRIVER_HISTORY,
    )


def refresh_lakehouse(
    landing: str,
    messages: MessageSource,
    lake: Lakehouse,
    now: datetime,
    *,
    stamped_files: bool = False,
    enforce_constraints: bool = False,
    publish: bool = False,
    rebuild: bool = False,
) -> RefreshResult:
    """Ingest new CSV files from ``<landing>/<entity>`` and new result messages, then rebuild silver and gold.

    Bronze, parsed messages and driver history are updated incrementally from checkpoints, so each payload is parsed
    only once. The other tables are fully overwritten, because a late-arriving race can release any earlier result from
    quarantine. Tables with no new input are skipped unless ``rebuild`` is set. An interrupted refresh is safe to rerun.

    Driver versions are effective from their ingestion time. This is ``now``, unless ``stamped_files`` indicates that
    the files have trailing ``source_file`` and ``ingested_at`` columns. With ``enforce_constraints``, a gold table that
    violates its constraints is left unchanged and the refresh raises ``QualityError``. With ``publish``, the tables and
    the standings view are registered in the Spark catalog.
    """
    spark = lake.spark
    ingest_csv = ingest_stamped_csv if stamped_files else ingest_raw_csv
    constraints = (
        {f"gold.{name}": rules for name, rules in GOLD_CONSTRAINTS.items()}
        if enforce_constraints
        else {}
    )
    tables = RacingTables(
        spark,
        lambda entity: lake.read(f"bronze.{entity}"),
        get_default_rules(now),
        constraints,
    )

    def get_commit_marker(*input_tables: str) -> CommitMarker | None:
        """Return a marker identifying the input batches and the year-dependent rules, or None to force a rebuild."""
        batch_count = sum(lake.stream_table(name).batches() for name in input_tables)
        return None if rebuild else CommitMarker(f"rules of {now.year}", batch_count)

    def refresh_dimension(dimension: str) -> None:
        entity = DIMENSION_ENTITIES[dimension]
        bronze_table = lake.stream_table(f"bronze.{entity}")
        ingest_csv(
            f"{landing}/{entity}", bronze_table, now, list(ENTITY_COLUMNS[entity])
        )
        store_tables = partial(
            tables.store, lake, mark=get_commit_marker(f"bronze.{entity}")
        )
        if entity == "drivers":
            update_driver_history(bronze_table.follow(), lake)
            for name in ("kept.drivers", "silver.drivers"):
                tables.provide(name, lake.table(name).read())
        else:
            store_tables(f"silver.{entity}")
        store_tables(f"quarantine.{entity}", f"gold.{dimension}")

    def ingest_results() -> None:
        bronze_table = lake.stream_table("bronze.results")
        typed_table = lake.stream_table("typed.results")
        ingest_messages(
            messages.stream(spark).where("topic = 'results'"), bronze_table, now
        )
        typed_table.fill(parse_results(bronze_table.follow()))
        tables.provide("typed.results", typed_table.read())

    def refresh_facts() -> None:
        run_concurrently(spark, ingest_results, partial(refresh_dimension, "dim_race"))
        marker = get_commit_marker("typed.results", "bronze.races")

        def store_downstream(upstream_table: str, *names: str) -> None:
            if not all(lake.table(name).has(marker) for name in names):
                tables.pin(upstream_table)
            tables.store(lake, *names, mark=marker)

        store_downstream("checked.results", "silver.results", "quarantine.results")
        fact = tables.store(lake, "gold.fact_results", mark=marker).read(
            "gold.fact_results"
        )
        store_aggs = partial(
            store_downstream,
            "gold.season_results",
            *(f"gold.{name}" for name in AGGREGATE_KEYS),
        )
        run_concurrently(
            spark,
            store_aggs,
            partial(log_volume, lake.table(VOLUME_LOG), "fact_results", fact, now),
        )

    dimension_jobs = (
        partial(refresh_dimension, name)
        for name in DIMENSION_ENTITIES
        if name != "dim_race"
    )
    run_concurrently(spark, refresh_facts, *dimension_jobs)
    if publish:
        publish_to_catalog(
            lake,
            [f"{layer}.{name}" for layer, names in LAYERS.items() for name in names],
        )
    report = run_quality_gate(tables.read, lake.table(GATE_REPORT), now)
    return RefreshResult(report, failed_checks(report))


def count_table_rows(lake: Lakehouse) -> DataFrame:
    """Return the row count of each bronze, silver, quarantine and gold table written by a refresh."""
    metrics = MetricAggregator()
    rows = [
        (layer, name, metrics.count(lake.read(f"{layer}.{name}")))
        for layer in LAYERS
        for name in LAYERS[layer]
    ]
    return metrics.report(["layer", "table_name", "row_count"], rows)
