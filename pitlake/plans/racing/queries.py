"""Racing jobs and reports that run over a directory of Parquet tables.

Functions with an ``output`` parameter write their tables under that root, which defaults to a new shared directory.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.columns import column
from pitlake.functions.times import in_time_range
from pitlake.lakehouse import Lakehouse
from pitlake.operators.checks import flag_rows
from pitlake.operators.frames import create_local_dataframe, union_by_name
from pitlake.operators.monitoring import duplicate_stats, summarize_quality_gate
from pitlake.operators.policies import (
    audit_visibility,
    apply_date_mask,
    apply_row_filter,
)
from pitlake.operators.rules import Rules
from pitlake.plans import AS_OF
from pitlake.plans.maintenance.publishing import validate_and_publish
from pitlake.plans.maintenance.volumes import log_volume
from pitlake.plans.racing import (
    inputs,
    named,
    pushed,
    quality,
    reports,
    silver,
    weather,
)
from pitlake.plans.racing.gold import DIMENSION_ENTITIES, GOLD_TABLES, fact_without_grid
from pitlake.plans.racing.governance import TEAM_ACCESS, publish_secured_views
from pitlake.plans.racing.refresh import GATE_REPORT, VOLUME_LOG
from pitlake.plans.racing.schemas import (
    ENTITIES,
    ENTITY_IDS,
    ENTITY_LABELS,
    MESSAGE_KEY,
    RESULT_COLUMNS,
)
from pitlake.plans.racing.tables import RacingTables
from pitlake.session import materialize, run_concurrently
from pitlake.sources.tables import CommitMarker, StoredTable

log = logging.getLogger(__name__)

LOAD_CUTOFFS = (datetime(2025, 7, 1, tzinfo=UTC),)
SNAPSHOT_TIMES = (datetime(2025, 5, 1, tzinfo=UTC), datetime(2025, 9, 1, tzinfo=UTC))
ROW_POLICY_USERS = (
    "analyst01@example.org",
    "viewer01@example.org",
    "guest01@example.org",
    "nobody@example.org",
)
MASK_USERS = ("admin02@example.org", "analyst01@example.org", "nobody@example.org")
TEAM_VIEWER = "viewer01@example.org"


def _stored(tables: RacingTables, lake: Lakehouse, name: str) -> DataFrame:
    return tables.store(lake, name).read(name)


def _star_schema(spark: SparkSession, data_dir: str, now: datetime) -> RacingTables:
    """Return the tables with silver results materialized, because the fact table reads them twice."""
    return RacingTables.from_folder(spark, data_dir, now).pin("silver.results")


def _star_schema_without_grid(
    spark: SparkSession, data_dir: str, now: datetime
) -> RacingTables:
    """Return the tables without grid position correction, so a report scans the messages only once."""
    tables = RacingTables.from_folder(spark, data_dir, now)
    tables.provide(
        "gold.fact_results",
        fact_without_grid(tables.read("silver.results"), tables.read("silver.races")),
    )
    return tables


def _report(name: str, tables: RacingTables, **options: int) -> DataFrame:
    """Build the named report. Skips the driver history, since reports only show current driver records."""
    tables.provide(
        "gold.dim_driver", tables.current_drivers().withColumn("is_current", F.lit(1))
    )
    return reports.dataset(name, tables.read, **options)


def _star_schema_for_checks(
    spark: SparkSession, data_dir: str, now: datetime
) -> RacingTables:
    """Return the tables with the fact table and drivers materialized, because checks read them repeatedly."""
    tables = RacingTables.from_folder(spark, data_dir, now)
    jobs = (
        lambda: tables.pin("silver.results").pin("gold.fact_results"),
        lambda: tables.pin("silver.drivers"),
    )
    run_concurrently(spark, *jobs)
    return tables


def _all_layers(spark: SparkSession, data_dir: str, now: datetime) -> RacingTables:
    """Prepare the tables for reconciliation, which also counts typed and rejected results but needs no payloads."""
    tables = RacingTables.from_folder(spark, data_dir, now)
    run_concurrently(
        spark,
        lambda: tables.pin("typed.results", "silver.races")
        .pin("checked.results")
        .pin("gold.fact_results"),
        lambda: tables.pin("checked.drivers").pin("silver.drivers"),
    )
    tables.provide("quarantine.results", tables.read("rejected.results"))
    return tables


def silver_circuits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return typed circuits with a non-null ID, flagging out-of-range coordinates."""
    return _stored(
        RacingTables.from_folder(spark, data_dir, AS_OF),
        Lakehouse(spark, output),
        "silver.circuits",
    )


def silver_constructors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return typed constructors with a non-null ID and name."""
    return _stored(
        RacingTables.from_folder(spark, data_dir, AS_OF),
        Lakehouse(spark, output),
        "silver.constructors",
    )


def silver_races(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write and return typed races with non-null IDs and a valid date, season and round."""
    return _stored(
        RacingTables.from_folder(spark, data_dir, now),
        Lakehouse(spark, output),
        "silver.races",
    )


def silver_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = silver.RESULT_RULES,
    now: datetime = AS_OF,
) -> DataFrame:
    """Write and return the latest parsed message per result, if it passes the rules and references a known race."""
    tables = RacingTables.from_folder(spark, data_dir, now, results=rules)
    return _stored(tables, Lakehouse(spark, output), "silver.results")


def quarantine_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = silver.RESULT_RULES,
    now: datetime = AS_OF,
) -> DataFrame:
    """Quarantine result messages that fail silver validation and return them with their payloads and failed rules."""
    tables = RacingTables.from_folder(spark, data_dir, now, results=rules)
    quarantined_df = _stored(tables, Lakehouse(spark, output), "quarantine.results")
    return quarantined_df.select(
        *MESSAGE_KEY, "result_id", "race_id", "raw_json", "failed_rules"
    )


def quarantine_reference_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Quarantine invalid circuit, constructor, driver and race rows and return them with their failed rules."""
    tables = RacingTables.from_folder(spark, data_dir, now)
    tables.store(
        Lakehouse(spark, output), *(f"quarantine.{entity}" for entity in ENTITIES)
    )
    return union_by_name(
        tables.read(f"quarantine.{entity}").select(
            F.lit(entity).alias("entity"),
            column("delivered", ENTITY_IDS[entity]).alias("raw_id"),
            column(ENTITY_LABELS[entity]).alias("label"),
            "source_file",
            "failed_rules",
        )
        for entity in ENTITIES
    )


def expectation_metrics(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return checked and failed row counts for each silver validation rule."""
    tables = RacingTables.from_folder(spark, data_dir, now)
    return quality.silver_rule_metrics(tables.read, tables.rules)


def _merge_in_loads(
    merge_fn: Callable[[DataFrame, StoredTable, StoredTable], None],
    messages: DataFrame,
    cutoffs: Sequence[datetime],
    lake: Lakehouse,
    name: str,
) -> DataFrame:
    target_table = lake.table(f"silver.{name}")
    quarantine_table = lake.table(f"quarantine.{name}")
    for start, end in pairwise([None, *cutoffs, None]):
        merge_fn(
            messages.where(in_time_range(F.col("sent_at"), start, end)),
            target_table,
            quarantine_table,
        )
    return target_table.read()


def latest_pushed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each pushed result."""
    return pushed.latest_results(inputs.pushed_results(spark, data_dir).read())


def pushed_duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total rows, distinct keys and duplicate rows in the pushed results."""
    return duplicate_stats(
        inputs.pushed_results(spark, data_dir).read(), pushed.RESULT_MERGE.keys
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge's inserted, updated and unchanged counts for each batch of pushed results."""
    return pushed.merge_metrics(inputs.pushed_results(spark, data_dir).read())


def idempotency_checks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Verify on temporary tables that replaying all results doubles bronze and leaves silver unchanged."""
    return pushed.verify_idempotency(
        inputs.pushed_results(spark, data_dir).read(), Lakehouse(spark), now
    )


def encode_result_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize each pushed result as a JSON message and append it to the ``outgoing`` directory."""
    events = pushed.encode_events(inputs.pushed_results(spark, data_dir).read())
    events.select("payload").write.mode("append").text(
        f"{Lakehouse(spark, output).root}/outgoing"
    )
    return events.select("result_id", "produced_at", "payload")


def gold_fact_results(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write and return the race results fact table, recording its row count in the volume log."""
    lake = Lakehouse(spark, output)
    fact = _stored(_star_schema(spark, data_dir, now), lake, "gold.fact_results")
    log_volume(lake.table(VOLUME_LOG), "fact_results", fact, now)
    return fact


def gold_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write the four dimension tables and return their members."""
    tables = RacingTables.from_folder(spark, data_dir, now)
    tables.store(
        Lakehouse(spark, output), *(f"gold.{name}" for name in DIMENSION_ENTITIES)
    )
    return union_by_name(
        tables.read(f"gold.{name}").select(
            F.lit(name).alias("table_name"),
            column(ENTITY_IDS[entity]).alias("member_id"),
            column(ENTITY_LABELS[entity]).alias("label"),
            *(("valid_from", "valid_to", "is_current") if entity == "drivers" else ()),
        )
        for name, entity in DIMENSION_ENTITIES.items()
    )


def agg_constructor_season(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate races, wins, podiums and points by constructor and season."""
    return _stored(
        _star_schema_without_grid(spark, data_dir, now),
        Lakehouse(spark, output),
        "gold.agg_constructor_season",
    )


def agg_driver_season(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate races, wins, podiums, points and position sums by driver and season."""
    return _stored(
        _star_schema(spark, data_dir, now),
        Lakehouse(spark, output),
        "gold.agg_driver_season",
    )


def agg_driver_circuit(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate races, wins, podiums, points and position sums by driver and circuit."""
    return _stored(
        _star_schema(spark, data_dir, now),
        Lakehouse(spark, output),
        "gold.agg_driver_circuit",
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Publish season tables in loads split at ``cutoffs``, summarizing the catalog from a new session after each."""
    lake, summaries = Lakehouse(spark, output), []
    for load_number, (start, end) in enumerate(pairwise([None, *cutoffs, None]), 1):
        messages = inputs.messages(spark, data_dir).where(
            in_time_range(F.col("sent_at"), start, end)
        )
        races, drivers = (
            inputs.raw_entity(spark, data_dir, entity)
            .read()
            .where(in_time_range(F.col("ingested_at"), start, end))
            for entity in ("races", "drivers")
        )
        named.publish_load(
            lake, messages, races, drivers, CommitMarker("loads", load_number), now
        )
        summaries += [
            (load_number, *row)
            for row in named.summarize_catalog_objects(spark.newSession()).collect()
        ]
    return create_local_dataframe(
        spark, summaries, f"refresh_round int, {named.SUMMARY_SCHEMA}"
    )


def driver_standings(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Each season's drivers ranked by points, then wins."""
    return _report("driver_standings", _star_schema_without_grid(spark, data_dir, now))


def constructor_standings(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each constructor's season totals and share of the season's points."""
    return _report(
        "constructor_standings", _star_schema_without_grid(spark, data_dir, now)
    )


def top_constructors_by_wins(
    spark: SparkSession, data_dir: str, n: int = 10, now: datetime = AS_OF
) -> DataFrame:
    """Return the top ``n`` constructors by wins across all seasons."""
    return _report(
        "top_constructors", _star_schema_without_grid(spark, data_dir, now), n=n
    )


def circuit_driver_stats(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return totals per driver and circuit, with names and coordinates for plotting on a map."""
    return _report("circuit_driver_stats", _star_schema(spark, data_dir, now))


def race_results_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each result with its race, driver, constructor and circuit, and the driver's cumulative season points."""
    return _report("race_results", _star_schema(spark, data_dir, now))


def start_vs_finish(
    spark: SparkSession, data_dir: str, min_races: int = 5, now: datetime = AS_OF
) -> DataFrame:
    """Return average grid and finishing positions for driver-circuit pairs with at least ``min_races`` races."""
    return _report(
        "start_vs_finish", _star_schema(spark, data_dir, now), min_races=min_races
    )


def weather_request_list(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the date and coordinates of each recent race for querying the weather service."""
    tables = RacingTables.from_folder(spark, data_dir, now)
    return weather.weather_requests(
        tables.read("silver.races"), tables.read("silver.circuits")
    )


def race_day_rain(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write the weather requests and compute each requested race's average daytime rainfall from the responses."""
    requests_table = Lakehouse(spark, output).table("silver.weather_requests")
    requests_table.replace(weather_request_list(spark, data_dir, now))
    return weather.compute_race_rainfall(
        inputs.weather_replies(spark, data_dir).read(), requests_table.read()
    )


def wet_dry_driver_stats(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write and return each driver's positions gained and finish rate in wet and dry races."""
    responses = inputs.weather_replies(spark, data_dir).read()
    rainfall = weather.compute_race_rainfall(
        responses, weather_request_list(spark, data_dir, now)
    )
    drivers = RacingTables.from_folder(spark, data_dir, now).current_drivers()
    stats = weather.compute_wet_dry_stats(
        latest_pushed_results(spark, data_dir), rainfall, drivers
    )
    return (
        Lakehouse(spark, output)
        .table("gold.wet_dry_driver_stats")
        .replace(stats)
        .read()
    )


def wet_weather_driver_groups(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Classify drivers into four groups by wet-weather gain and safety, and register a temp view of the same name."""
    groups = weather.classify_wet_weather_drivers(
        wet_dry_driver_stats(spark, data_dir, output, now)
    )
    groups.createOrReplaceTempView("wet_weather_driver_groups")
    return spark.table("wet_weather_driver_groups")


def check_gold_tables(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report failures for each completeness, uniqueness and range check defined on the gold tables."""
    return quality.table_report(_star_schema_for_checks(spark, data_dir, now).read)


def explain_check_failures(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List each data quality check failure with its row, column and a message describing what to fix."""
    tables = RacingTables.from_folder(spark, data_dir, now)
    run_concurrently(
        spark,
        lambda: tables.pin("checked.results").pin("gold.fact_results"),
        lambda: tables.pin("silver.drivers"),
    )
    tables.provide("quarantine.results", tables.read("rejected.results"))
    return quality.list_check_failures(tables.read)


def check_gold_consistency(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Check referential integrity, input freshness and that each driver has exactly one current version."""
    return quality.consistency_report(
        _star_schema_without_grid(spark, data_dir, now).pin("silver.drivers").read, now
    )


def orphan_fact_keys(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return fact table foreign keys that have no matching dimension row."""
    tables = _star_schema_without_grid(spark, data_dir, now)
    # Skip building the SCD2 history: only IDs are needed, and every valid driver row has a version in it.
    tables.provide("gold.dim_driver", tables.read("kept.drivers"))
    return quality.find_fact_orphans(tables.read)


def reconcile_layer_totals(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Reconcile row counts, points and wins across bronze, silver and gold."""
    return quality.reconciliation_report(_all_layers(spark, data_dir, now).read)


def gold_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Run all checks, write the report, and return the status per suite and overall."""
    report_table = Lakehouse(spark, output).table(GATE_REPORT)
    return summarize_quality_gate(
        quality.run_quality_gate(
            _all_layers(spark, data_dir, now).read, report_table, now
        )
    )


def validate_fact_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write valid and invalid fact rows to separate tables and return each row's failed checks."""
    fact = (
        _star_schema(spark, data_dir, now)
        .pin("gold.fact_results")
        .read("gold.fact_results")
    )
    flagged_df = materialize(flag_rows(fact, quality.gold_checks()["fact_results"]))
    lake = Lakehouse(spark, output)
    output_dfs = run_concurrently(
        spark,
        lambda: lake.table("gold.valid_results")
        .replace(flagged_df.where("is_valid"))
        .read(),
        lambda: lake.table("quarantine.invalid_results")
        .replace(flagged_df.where("NOT is_valid"))
        .read(),
    )
    return union_by_name(output_dfs).select(
        "result_id", "race_id", "driver_id", "errors", "is_valid"
    )


def enforce_gold_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Publish each gold table whose rows all satisfy its constraints, and report the rejected tables."""
    tables = _star_schema_for_checks(spark, data_dir, now)
    candidates = {name: tables.read(f"gold.{name}") for name in GOLD_TABLES}
    return validate_and_publish(
        candidates, quality.GOLD_CONSTRAINTS, Lakehouse(spark, output), "gold"
    ).drop("broken")


def secured_fact_rows(
    spark: SparkSession,
    data_dir: str,
    users: Sequence[str] = ROW_POLICY_USERS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return the fact rows visible to each user under row-level security."""
    fact = _star_schema_without_grid(spark, data_dir, now).read("gold.fact_results")
    results = fact.select(
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "position_order",
        "points",
    )
    return apply_row_filter(
        results, inputs.access_roles(spark, data_dir).read(), users, TEAM_ACCESS
    )


def masked_driver_birthdates(
    spark: SparkSession, data_dir: str, users: Sequence[str] = MASK_USERS
) -> DataFrame:
    """Return every driver version for each user, with the date of birth masked to the year for non-admins."""
    history = RacingTables.from_folder(spark, data_dir, AS_OF).read("silver.drivers")
    versions = history.select(
        "driver_id", "valid_from", "forename", "surname", "date_of_birth"
    )
    return apply_date_mask(
        versions,
        "date_of_birth",
        inputs.access_roles(spark, data_dir).read(),
        users,
        TEAM_ACCESS,
    )


def secured_constructor_standings(
    spark: SparkSession, data_dir: str, user: str = TEAM_VIEWER, now: datetime = AS_OF
) -> DataFrame:
    """Compute constructor standings from the user's secured views, so restricted rows cannot affect any value."""
    tables = _star_schema(spark, data_dir, now)
    publish_secured_views(
        tables.read, inputs.access_roles(spark, data_dir).read(), user
    )
    seasons = spark.table("secured_agg_constructor_season")
    return reports.constructor_standings(seasons, tables.read("gold.dim_constructor"))


def visibility_audit(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report each listed user's visible row and constructor counts, and whether birth dates are unmasked."""
    tables = _star_schema_without_grid(spark, data_dir, now).pin("gold.fact_results")
    secured_tables = {
        "fact": tables.read("gold.fact_results"),
        "season": tables.read("gold.agg_constructor_season"),
    }
    return audit_visibility(
        secured_tables, inputs.access_roles(spark, data_dir).read(), TEAM_ACCESS
    ).selectExpr(
        "user_email",
        "fact_rows",
        "fact_scopes AS constructors",
        "season_rows",
        "unmasked AS sees_birthdates",
    )
