"""Reconciliation, quality gate summaries, duplicate statistics and volume alerts."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import Expression
from pitlake.operators.ranking import top_per_group
from pitlake.operators.tally import MetricAggregator

TOLERANCE = 0.000001
VOLUME_ALERT_PERCENT = -20


@dataclass(frozen=True)
class Total:
    """The sum of ``amount`` over a named table. Defaults to the row count."""

    table: str
    amount: Expression = "1"


@dataclass(frozen=True)
class ReconciliationCheck:
    """A check that the sum of ``observed`` equals the sum of ``expected``, or does not exceed it if ``at_most``."""

    check_name: str
    table_name: str
    observed: Sequence[Total]
    expected: Sequence[Total]
    at_most: bool = False


def reconcile(
    read_table: Callable[[str], DataFrame], checks: Sequence[ReconciliationCheck]
) -> DataFrame:
    """Return one result row per check. Each table is scanned once, however many checks reference it."""
    aggregator, read_table = MetricAggregator(), cache(read_table)

    def sum_totals(*totals: Total) -> Column:
        return reduce(
            operator.add,
            (aggregator.sum(read_table(total.table), total.amount) for total in totals),
        )

    report_rows = [
        (
            c.check_name,
            c.table_name,
            sum_totals(*c.observed),
            sum_totals(*c.expected),
            c.at_most,
        )
        for c in checks
    ]
    report = aggregator.report(
        ["check_name", "table_name", "observed", "expected", "at_most"], report_rows
    )
    difference = F.col("observed") - F.col("expected")
    passed = F.when(F.col("at_most"), difference <= 0).otherwise(
        F.abs(difference) <= TOLERANCE
    )
    return report.withColumn("passed", passed).drop("at_most")


def summarize_quality_gate(report: DataFrame) -> DataFrame:
    """Summarize ``(suite, severity, passed)`` rows per suite and overall (``all``). Warnings do not fail the gate."""
    with_overall = report.withColumn("suite", F.explode(F.array("suite", F.lit("all"))))
    summary = with_overall.groupBy("suite").agg(
        F.count("*").alias("checks"),
        F.count_if(F.expr("NOT passed AND severity = 'error'")).alias("failed_errors"),
        F.count_if(F.expr("NOT passed AND severity = 'warn'")).alias("failed_warnings"),
    )
    return summary.withColumn("passed", F.col("failed_errors") == 0)


def duplicate_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total rows, distinct keys, surplus duplicate rows and duplicated keys."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("copies"))
    return key_counts.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS key_count",
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
        "count_if(copies > 1) AS repeated_keys",
    )


def volume_change(
    log: DataFrame, alert_threshold_pct: float = VOLUME_ALERT_PERCENT
) -> DataFrame:
    """Compare each table's last two entries in a log of ``(table_name, row_count, logged_at, append_number)``.

    Entries are ordered by ``append_number``, then by ``logged_at``.
    """
    last_two = top_per_group(
        log,
        ["table_name"],
        [*map(F.desc, ("append_number", "logged_at", "row_count"))],
        2,
    )
    counts = last_two.groupBy("table_name").agg(
        F.max(F.when(F.col("place") == 1, F.col("row_count"))).alias("curr_rows"),
        F.max(F.when(F.col("place") == 2, F.col("row_count"))).alias("prev_rows"),
    )
    change_pct = F.coalesce(
        F.try_divide(100.0 * (F.col("curr_rows") - F.col("prev_rows")), "prev_rows"),
        F.lit(0.0),
    )
    return counts.withColumns(
        {"volume_change_pct": change_pct, "alert": change_pct < alert_threshold_pct}
    )
