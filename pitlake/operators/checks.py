"""Declarative data quality checks, configured in TOML.

Each TOML table is named after a data table and lists its checks by name::

    [orders]
    unique_id = { kind = "unique", columns = ["order_id"] }
    price_min = { kind = "at_least", columns = ["price"], limit = 0, severity = "warn", message = "free goods" }

A check with multiple ``columns`` applies to each one, except for ``unique``, where they form a composite key, and
``expression``, where they only label the result. Nulls and partially null keys pass every kind except ``not_null``.
"""

import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import all_of, column
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import join_lookup
from pitlake.operators.rules import broken, failed_rule_names, passes_rules
from pitlake.operators.tally import MetricAggregator

SEVERITIES = ("error", "warn")
# Supported check kinds and their required settings.
KINDS = {
    "not_null": ("columns",),
    "at_least": ("columns", "limit"),
    "in_list": ("columns", "allowed"),
    "latitude": ("columns",),
    "longitude": ("columns",),
    "expression": ("expression",),
    "unique": ("columns",),
    "not_empty": (),
    "row_count": ("limit",),
}
_TABLE_LEVEL_KINDS = ("not_empty", "row_count")


@dataclass(frozen=True)
class Check:
    """A check definition. Errors invalidate a row and fail a quality gate; warnings are only reported."""

    name: str
    kind: str
    columns: Sequence[str] = ()
    severity: str = "error"
    limit: float | None = None
    allowed: Sequence[object] = ()
    expression: str | None = None
    message: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"Check {self.name} has the unknown kind {self.kind}")
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"Check {self.name} has the unknown severity {self.severity}"
            )
        if missing := [
            name for name in KINDS[self.kind] if getattr(self, name) in (None, (), [])
        ]:
            raise ValueError(f"Check {self.name} lacks {' and '.join(missing)}")


def parse_checks(toml_text: str) -> dict[str, list[Check]]:
    """Parse a TOML specification into a list of checks per table."""
    return {
        table: [Check(name, **settings) for name, settings in checks.items()]
        for table, checks in tomllib.loads(toml_text).items()
    }


def _column_predicates(check: Check) -> dict[str, Column]:
    """Return the pass predicates of a single-row check, keyed by the column or columns tested."""
    predicate_builders = {
        "not_null": lambda value: value.isNotNull(),
        "at_least": lambda value: value >= check.limit,
        "in_list": lambda value: value.isin(*check.allowed),
        "latitude": lambda value: value.between(-90, 90),
        "longitude": lambda value: value.between(-180, 180),
    }
    if check.kind == "expression":
        predicates = {", ".join(check.columns): F.expr(check.expression)}
    else:
        predicates = {
            name: predicate_builders[check.kind](column(name)) for name in check.columns
        }
    return {
        name: F.coalesce(predicate, F.lit(True))
        for name, predicate in predicates.items()
    }


def _row_predicate(check: Check) -> Column:
    return all_of(_column_predicates(check).values())


def _format_failure_message(check: Check, column_name: str) -> str:
    default_messages = {
        "not_null": "is null",
        "unique": "is not unique",
        "at_least": f"is below {check.limit}",
        "expression": f"fails {check.expression}",
    }
    return (
        check.message
        or f"{column_name} {default_messages.get(check.kind, 'is out of range')}".lstrip()
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``, ignoring keys that contain a null."""
    non_null_df = df.where(all_of(column(key).isNotNull() for key in keys))
    return (
        non_null_df.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1")
    )


def _prepare_row_checks(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, list[tuple[Check, dict[str, Column]]]]:
    """Return ``df`` with duplicate counts for uniqueness checks, and each row-level check with its predicates."""
    prepared_df, row_checks = df, []
    for i, check in enumerate(checks):
        if check.kind == "unique":
            duplicates_df = repeated_keys(df, check.columns).withColumnRenamed(
                "copies", f"_copies_{i}"
            )
            prepared_df = join_lookup(
                prepared_df, materialize_join_side(duplicates_df), check.columns, "left"
            )
            row_checks.append(
                (check, {", ".join(check.columns): F.isnull(f"_copies_{i}")})
            )
        elif check.kind not in _TABLE_LEVEL_KINDS:
            row_checks.append((check, _column_predicates(check)))
    return prepared_df, row_checks


def flag_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add each row's failed check names as ``errors`` and ``warnings``, plus an ``is_valid`` flag.

    All rows that share a duplicate key fail the uniqueness check. Table-level checks are skipped.
    """
    prepared_df, row_checks = _prepare_row_checks(df, checks)
    rules = {
        severity: {
            check.name: all_of(predicates.values())
            for check, predicates in row_checks
            if check.severity == severity
        }
        for severity in SEVERITIES
    }
    return prepared_df.select(
        *df.columns,
        failed_rule_names(rules["error"]).alias("errors"),
        failed_rule_names(rules["warn"]).alias("warnings"),
        passes_rules(rules["error"]).alias("is_valid"),
    )


def list_failures(df: DataFrame, checks: Sequence[Check], row_id_col: str) -> DataFrame:
    """Return ``(row_id, check_name, severity, column_name, message)`` for each failing row, check and column."""
    prepared_df, row_checks = _prepare_row_checks(df, checks)
    field_names = ("check_name", "severity", "column_name", "message")

    def build_failure(*values: str) -> Column:
        return F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(field_names, values, strict=True)
            )
        )

    failures = [
        F.when(
            ~predicate,
            build_failure(
                check.name,
                check.severity,
                column_name,
                _format_failure_message(check, column_name),
            ),
        )
        for check, predicates in row_checks
        for column_name, predicate in predicates.items()
    ]
    failure_array = F.array(*failures).cast(
        f"array<struct<{', '.join(f'{name}: string' for name in field_names)}>>"
    )
    return prepared_df.select(
        column(row_id_col).alias("row_id"), F.inline(F.array_compact(failure_array))
    )


def _count_failures(
    check: Check, df: DataFrame, aggregator: MetricAggregator
) -> Column:
    match check.kind:
        case "unique":
            return aggregator.sum(repeated_keys(df, check.columns), "copies")
        case "not_empty":
            return aggregator.count(df) == 0
        case "row_count":
            return F.abs(aggregator.count(df) - check.limit)
    return aggregator.count(df, broken(_row_predicate(check)))


def check_tables(
    read_table: Callable[[str], DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per check with its ``failures`` count. Each table is scanned once, plus once per unique key."""
    aggregator = MetricAggregator()
    tables = {table: read_table(table) for table in checks}
    report_rows = [
        (
            table,
            check.name,
            check.severity,
            _count_failures(check, df, aggregator).cast("bigint"),
        )
        for table, df in tables.items()
        for check in checks[table]
    ]
    report_df = aggregator.report(
        ["table_name", "check_name", "severity", "failures"], report_rows
    )
    return report_df.withColumn("passed", F.col("failures") == 0)
