"""Data quality gate for the racing lakehouse. Each check suite takes a function that reads a table by name."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.casts import parsed
from pitlake.functions.columns import is_true
from pitlake.functions.times import age_in_days, timestamp_literal
from pitlake.operators.checks import (
    Check,
    check_tables,
    list_failures,
    parse_checks,
    repeated_keys,
)
from pitlake.operators.frames import union_by_name
from pitlake.operators.history import find_current_version_violations
from pitlake.operators.joins import find_orphan_keys
from pitlake.operators.monitoring import ReconciliationCheck, Total, reconcile
from pitlake.operators.rules import QualityError, Rules, constraints, rule_metrics
from pitlake.operators.tally import MetricAggregator
from pitlake.plans.racing import silver
from pitlake.plans.racing.gold import (
    AGGREGATE_KEYS,
    DIMENSION_ENTITIES,
    IS_CURRENT,
    IS_WIN,
)
from pitlake.plans.racing.schemas import ENTITIES, ENTITY_IDS, RESULT_IDS
from pitlake.plans.racing.tables import Reader
from pitlake.session import materialize, map_concurrently, run_concurrently
from pitlake.sources.tables import StoredTable

MAX_INPUT_AGE_DAYS = 14
_RESENT_RESULTS = "resent.results"

_TOTALS_CONSTRAINTS = {
    "wins_within_races": "wins <= races_count",
    "wins_are_podiums": "podiums >= wins",
}
_SEASON_TOTALS_CONSTRAINTS = {**_TOTALS_CONSTRAINTS, "points_min": "points_sum >= 0"}
# Constraints that every row of a gold table must satisfy before the table is published.
GOLD_CONSTRAINTS = {
    "fact_results": constraints(
        [*RESULT_IDS, "circuit_id", "points"],
        grid_min="grid >= 1",
        finish_position_min="finish_position >= 1",
        points_min="points >= 0",
        laps_min="laps >= 0",
    ),
    "dim_race": constraints(
        ["race_id", "season_year", "season_round"],
        season_year_min=f"season_year >= {silver.FIRST_SEASON}",
        season_round_min="season_round >= 1",
    ),
    "dim_circuit": constraints(
        ["circuit_id"], latitude="abs(lat) <= 90", longitude="abs(lng) <= 180"
    ),
    "dim_constructor": constraints(["constructor_id", "constructor_name"]),
    "dim_driver": constraints(
        ["driver_id", "valid_from"], current_flag="is_current IN (0, 1)"
    ),
    "agg_driver_season": constraints(
        AGGREGATE_KEYS["agg_driver_season"],
        **_SEASON_TOTALS_CONSTRAINTS,
        podiums_within_races="podiums <= races_count",
    ),
    "agg_constructor_season": constraints(
        AGGREGATE_KEYS["agg_constructor_season"], **_SEASON_TOTALS_CONSTRAINTS
    ),
    "agg_driver_circuit": constraints(
        AGGREGATE_KEYS["agg_driver_circuit"], **_TOTALS_CONSTRAINTS
    ),
}


def gold_checks() -> dict[str, list[Check]]:
    """Load the checks configured for each gold table in ``gold_checks.toml``."""
    return parse_checks(
        files(__package__).joinpath("gold_checks.toml").read_text(encoding="utf-8")
    )


def silver_rule_metrics(read_table: Reader, rules: Mapping[str, Rules]) -> DataFrame:
    """Return checked and failed row counts for each entity's silver drop and warning rules."""

    def compute_entity_metrics(entity: str) -> DataFrame:
        rules_by_action = {
            "drop": rules[entity],
            "warn": silver.WARNING_RULES.get(entity, {}),
        }
        return rule_metrics(read_table(f"checked.{entity}"), rules_by_action).select(
            F.lit(entity).alias("entity"), "*"
        )

    return union_by_name(map(compute_entity_metrics, rules))


def table_report(read_table: Reader) -> DataFrame:
    """Run the configured completeness, uniqueness and range checks on the gold tables."""
    return check_tables(lambda table: read_table(f"gold.{table}"), gold_checks())


def list_check_failures(read_table: Reader) -> DataFrame:
    """List failure details for the configured gold checks, also applying the fact checks to quarantined results."""
    checks_by_table = gold_checks()
    id_columns = {"fact_results": "result_id"} | {
        name: ENTITY_IDS[entity] for name, entity in DIMENSION_ENTITIES.items()
    }
    id_columns |= {name: keys[0] for name, keys in AGGREGATE_KEYS.items()}
    check_inputs = {
        table: (read_table(f"gold.{table}"), checks, id_columns[table])
        for table, checks in checks_by_table.items()
    }
    # circuit_id comes from the join to races, so quarantined results do not have it.
    quarantine_checks = [
        replace(check, columns=[name for name in check.columns if name != "circuit_id"])
        for check in checks_by_table["fact_results"]
    ]
    quarantined_df = read_table("quarantine.results")
    check_inputs["quarantine_results"] = (
        quarantined_df,
        quarantine_checks,
        "result_id",
    )

    def list_table_failures(table: str) -> DataFrame:
        return list_failures(*check_inputs[table]).select(
            F.lit(table).alias("table_name"), "*"
        )

    return union_by_name(
        map_concurrently(
            quarantined_df.sparkSession, list_table_failures, check_inputs
        ).values()
    )


def find_fact_orphans(read_table: Reader) -> DataFrame:
    """Return foreign key values in the fact table that have no matching dimension row."""
    dimensions = {
        ENTITY_IDS[entity]: read_table(f"gold.{name}")
        for name, entity in DIMENSION_ENTITIES.items()
    }
    return find_orphan_keys(read_table("gold.fact_results"), dimensions)


def consistency_report(read_table: Reader, now: datetime) -> DataFrame:
    """Check referential integrity, bronze result freshness, and that each driver has exactly one current version."""
    aggregator = MetricAggregator()
    orphans_df = find_fact_orphans(read_table)
    version_violations_df = find_current_version_violations(
        read_table("gold.dim_driver"), ["driver_id"], current=IS_CURRENT
    )
    counts = {
        f"orphan_{key}": aggregator.sum(orphans_df, F.col("key_column") == key)
        for key in ENTITY_IDS.values()
    }
    counts["one_current_version"] = aggregator.sum(version_violations_df, "1")
    counts_df = aggregator.report(
        ["check_name", "observed", "allowed"],
        [(name, count, 0.0) for name, count in counts.items()],
    )
    age_days = age_in_days(F.max("sent_at"), now)
    freshness_df = read_table("bronze.results").select(
        F.lit("bronze_freshness"), age_days, F.lit(MAX_INPUT_AGE_DAYS)
    )
    return counts_df.union(freshness_df).withColumn(
        "passed", is_true(F.col("observed") <= F.col("allowed"))
    )


def _row_count_checks() -> list[ReconciliationCheck]:
    """Build checks that each bronze row is retained, quarantined or superseded, and gold row counts match silver."""
    checks = []
    for entity in ("results", *ENTITIES):
        retained_count = Total(
            "kept.drivers" if entity == "drivers" else f"silver.{entity}"
        )
        bronze_count = Total(f"bronze.{entity}")
        dedup_adjustments = (
            [Total(_RESENT_RESULTS, "1 - copies")] if entity == "results" else []
        )
        checks.append(
            ReconciliationCheck(
                "split",
                entity,
                [retained_count, Total(f"quarantine.{entity}")],
                [bronze_count, *dedup_adjustments],
            )
        )
        if entity not in ("results", "drivers"):
            valid_key_count = Total(
                bronze_count.table,
                parsed(F.col(ENTITY_IDS[entity]), "bigint").isNotNull(),
            )
            checks.append(
                ReconciliationCheck(
                    "valid_keys",
                    entity,
                    [retained_count],
                    [valid_key_count],
                    at_most=True,
                )
            )
    for table, entity in {"fact_results": "results", **DIMENSION_ENTITIES}.items():
        checks.append(
            ReconciliationCheck(
                "gold_rows",
                table,
                [Total(f"gold.{table}")],
                [Total(f"silver.{entity}")],
            )
        )
    return checks


def _measure_checks() -> list[ReconciliationCheck]:
    """Build checks that each aggregate's total points and wins match the fact table."""
    return [
        ReconciliationCheck(
            name,
            table,
            [Total(f"gold.{table}", aggregate_expr)],
            [Total("gold.fact_results", fact_expr)],
        )
        for table in AGGREGATE_KEYS
        for name, aggregate_expr, fact_expr in (
            ("points", "points_sum", "points"),
            ("wins", "wins", IS_WIN),
        )
    ]


def reconciliation_report(read_table: Reader) -> DataFrame:
    """Reconcile row counts, points and wins across layers to detect data loss or duplication.

    Superseded messages are counted independently, so the check does not rely on the deduplication it validates.
    """
    duplicate_keys_df = repeated_keys(read_table("typed.results"), ["result_id"])
    checks = [*_row_count_checks(), *_measure_checks()]
    return reconcile(
        lambda name: duplicate_keys_df if name == _RESENT_RESULTS else read_table(name),
        checks,
    )


def run_quality_gate(
    read_table: Reader, report_table: StoredTable, now: datetime
) -> DataFrame:
    """Run all check suites concurrently, then write and return the combined report."""

    def run_table_checks() -> DataFrame:
        report_df = table_report(read_table).withColumns(
            {"observed": F.col("failures").cast("double"), "expected": F.lit(0.0)}
        )
        return materialize(report_df.drop("failures"))

    def run_consistency_checks() -> DataFrame:
        return materialize(
            consistency_report(read_table, now).withColumnRenamed("allowed", "expected")
        )

    def run_reconciliation_checks() -> DataFrame:
        return materialize(reconciliation_report(read_table))

    suites = {
        "tables": run_table_checks,
        "consistency": run_consistency_checks,
        "reconciliation": run_reconciliation_checks,
    }
    reports = zip(
        suites, run_concurrently(report_table.spark, *suites.values()), strict=True
    )
    combined_df = union_by_name(
        report_df.select(F.lit(suite).alias("suite"), "*")
        for suite, report_df in reports
    )
    timestamped_df = combined_df.fillna({"severity": "error"}).withColumn(
        "checked_at", timestamp_literal(now)
    )
    return report_table.replace(timestamped_df.coalesce(1)).read()


def failed_checks(report_df: DataFrame) -> list[str]:
    """Return the sorted names of failed checks with ``error`` severity in a quality gate report."""
    failed_df = report_df.where("NOT passed AND severity = 'error'")
    return sorted(
        name
        for [name] in failed_df.select(
            F.concat_ws(".", "suite", "table_name", "check_name")
        ).collect()
    )


def enforce_quality_gate(report_df: DataFrame) -> None:
    """Raise ``QualityError`` listing the failed checks if the quality gate did not pass."""
    if failed_names := failed_checks(report_df):
        raise QualityError(f"The quality gate failed: {', '.join(failed_names)}")
