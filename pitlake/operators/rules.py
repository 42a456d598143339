"""Named row-level validation rules and table constraints, defined as SQL conditions or Column expressions.

A *rule* passes only if it is true, so null is a violation. A *constraint* follows SQL CHECK semantics: null passes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import Expression, all_of, as_column, is_true, quoted
from pitlake.operators.frames import inline_rows

type Rules = Mapping[str, Expression]


class QualityError(RuntimeError):
    """Raised when data fails a quality check that must stop the job."""


def constraints(not_null: Sequence[str] = (), **checks: str) -> Rules:
    """Express NOT NULL and CHECK constraints as rules."""
    not_null_rules = {
        f"{name}_not_null": f"{quoted(name)} IS NOT NULL" for name in not_null
    }
    return not_null_rules | {
        name: f"({condition}) IS NOT FALSE" for name, condition in checks.items()
    }


def passes_rules(rules: Rules) -> Column:
    """Return a condition that is true if a row passes every rule, and false or null otherwise."""
    return all_of(map(as_column, rules.values()))


def broken(rule: Expression) -> Column:
    """Return a condition that is true if the rule evaluates to false or null."""
    return ~is_true(as_column(rule))


def failed_rule_names(rules: Rules) -> Column:
    """Return an array of the names of the rules that a row violates, in declaration order."""
    names = F.array(*(F.when(broken(rule), name) for name, rule in rules.items()))
    return F.array_compact(names.cast("array<string>"))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.where(passes_rules(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return exactly the rows that ``filter_valid_rows`` drops, with their ``failed_rules``."""
    return df.where(broken(passes_rules(rules))).withColumn(
        "failed_rules", failed_rule_names(rules)
    )


def rule_metrics(df: DataFrame, rules_by_action: Mapping[str, Rules]) -> DataFrame:
    """Count the checked and failed rows for each rule in a single pass."""
    metric_rows = [
        (name, action, F.count("*"), F.count_if(broken(rule)))
        for action, rules in rules_by_action.items()
        for name, rule in rules.items()
    ]
    return df.select(
        inline_rows(["rule_name", "action", "checked_rows", "failed_rows"], metric_rows)
    )


@dataclass(frozen=True)
class Violations:
    """Counts of rows checked, rows that violate any rule, and violations per failed rule."""

    row_count: int
    violating_rows: int
    by_rule: Mapping[str, int]


def count_violations(df: DataFrame, rules: Rules) -> Violations:
    """Count the violations of all rules in a single pass."""
    violation_counts = (
        F.count_if(broken(rule)) for rule in (passes_rules(rules), *rules.values())
    )
    [[row_count, violating_rows, *per_rule]] = df.select(
        F.count("*"), *violation_counts
    ).collect()
    return Violations(
        row_count,
        violating_rows,
        {name: n for name, n in zip(rules, per_rule, strict=True) if n},
    )


def enforce_rules(df: DataFrame, rules: Rules, table_name: str) -> None:
    """Raise ``QualityError`` listing the violated rules if any row fails validation."""
    if by_rule := count_violations(df, rules).by_rule:
        raise QualityError(
            f"Refused {table_name}; rows per broken constraint: {by_rule}"
        )
