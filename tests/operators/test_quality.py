import pytest

from pitlake.operators.checks import (
    check_tables,
    flag_rows,
    list_failures,
    parse_checks,
)
from pitlake.operators.monitoring import (
    ReconciliationCheck,
    Total,
    duplicate_stats,
    summarize_quality_gate,
    reconcile,
    volume_change,
)
from pitlake.operators.rules import (
    QualityError,
    Violations,
    constraints,
    count_violations,
    filter_invalid_rows,
    filter_valid_rows,
    enforce_rules,
    rule_metrics,
)
from tests.support import assert_rows, at, create_df

RULES = {"has_id": "id IS NOT NULL", "on_grid": "grid >= 1"}
VOLUME_LOG_SCHEMA = (
    "table_name string, row_count bigint, logged_at timestamp, append_number bigint"
)
CHECKS = """
[results]
complete = { kind = "not_null", columns = ["id", "grid"] }
unique_id = { kind = "unique", columns = ["id"] }
grid_min = { kind = "at_least", columns = ["grid"], limit = 1 }
front_row = { kind = "in_list", columns = ["grid"], allowed = [1, 2], severity = "warn" }
plausible = { kind = "expression", expression = "grid < 10 * id" }
on_earth = { kind = "latitude", columns = ["grid"], severity = "warn" }
not_empty = { kind = "not_empty" }
all_there = { kind = "row_count", limit = 7 }
"""


@pytest.fixture
def results(spark):
    return create_df(
        spark, [(1, 1), (1, None), (None, 0), (2, 3), (3, 95)], "id int, grid int"
    )


def test_null_fails_rule_and_quarantine_lists_failed_rules(results):
    assert_rows(filter_valid_rows(results, RULES), [(1, 1), (2, 3), (3, 95)])
    assert_rows(
        filter_invalid_rows(results, RULES),
        [(1, None, ["on_grid"]), (None, 0, ["has_id", "on_grid"])],
    )


def test_metrics_count_failures_per_rule(results):
    metrics_df = rule_metrics(results, {"drop": RULES, "warn": {"anything": "true"}})
    assert_rows(
        metrics_df,
        [
            ("has_id", "drop", 5, 1),
            ("on_grid", "drop", 5, 2),
            ("anything", "warn", 5, 0),
        ],
    )


def test_null_passes_check_constraint(results):
    rules = constraints(["id"], on_grid="grid >= 1")
    assert count_violations(results, rules) == Violations(
        5, 1, {"id_not_null": 1, "on_grid": 1}
    )
    enforce_rules(results.where("id > 0"), rules, "results")
    with pytest.raises(QualityError, match="on_grid"):
        enforce_rules(results, rules, "results")


def test_configured_checks_report_failure_counts(results):
    expected_failures = {
        "complete": 2,
        "unique_id": 2,
        "grid_min": 1,
        "front_row": 3,
        "plausible": 1,
        "on_earth": 1,
    }
    expected_failures |= {"not_empty": 0, "all_there": 2}
    report_df = check_tables(lambda name: results, parse_checks(CHECKS))
    assert_rows(
        report_df.select("check_name", "failures", "passed"),
        [(name, n, n == 0) for name, n in expected_failures.items()],
    )


def test_all_duplicates_are_flagged_and_warnings_do_not_invalidate_rows(results):
    assert_rows(
        flag_rows(results, parse_checks(CHECKS)["results"]),
        [
            (1, 1, ["unique_id"], [], False),
            (1, None, ["complete", "unique_id"], [], False),
            (None, 0, ["complete", "grid_min"], ["front_row"], False),
            (2, 3, [], ["front_row"], True),
            (3, 95, ["plausible"], ["front_row", "on_earth"], False),
        ],
    )


def test_failures_include_row_id_column_and_message(spark):
    df = create_df(
        spark, [(None, None), (None, 0), (3, 95), (3, 1)], "id int, grid int"
    )
    checks = parse_checks(
        CHECKS.replace("[1, 2],", '[1, 2], message = "starts behind",')
    )["results"]
    assert_rows(
        list_failures(df, checks, "id"),
        [
            *[(None, "complete", "error", "id", "id is null")] * 2,
            (None, "complete", "error", "grid", "grid is null"),
            (None, "grid_min", "error", "grid", "grid is below 1"),
            *[
                (row_id, "front_row", "warn", "grid", "starts behind")
                for row_id in (None, 3)
            ],
            *[(3, "unique_id", "error", "id", "id is not unique")] * 2,
            (3, "plausible", "error", "", "fails grid < 10 * id"),
            (3, "on_earth", "warn", "grid", "grid is out of range"),
        ],
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ('kind = "sorted"', "unknown kind"),
        ('kind = "at_least", columns = ["grid"]', "lacks limit"),
        ('kind = "not_empty", severity = "fatal"', "unknown severity"),
    ],
)
def test_invalid_check_config_is_rejected(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_checks(f"[results]\ncheck = {{ {settings} }}")


def test_reconciliation_detects_missing_rows(results):
    tables = {
        "all": results,
        "kept": filter_valid_rows(results, RULES),
        "rejected": filter_invalid_rows(results, RULES),
    }
    checks = [
        ReconciliationCheck(
            "split", "results", [Total("kept"), Total("rejected")], [Total("all")]
        ),
        ReconciliationCheck(
            "grids", "results", [Total("kept", "grid")], [Total("all", "grid")]
        ),
        ReconciliationCheck(
            "subset", "results", [Total("kept")], [Total("all")], at_most=True
        ),
    ]
    expected = [
        ("split", 5.0, 5.0, True),
        ("grids", 99.0, 99.0, True),
        ("subset", 3.0, 5.0, True),
    ]
    assert_rows(reconcile(tables.get, checks).drop("table_name"), expected)
    tables["rejected"] = tables["rejected"].limit(1)
    assert_rows(
        reconcile(tables.get, checks).where("NOT passed"),
        [("split", "results", 4.0, 5.0, False)],
    )


def test_warnings_do_not_fail_quality_gate(spark):
    check_results = [("a", "warn", False), ("a", "error", True), ("b", "error", False)]
    summary_df = summarize_quality_gate(
        create_df(spark, check_results, "suite string, severity string, passed boolean")
    )
    assert_rows(
        summary_df,
        [("a", 2, 0, 1, True), ("b", 1, 1, 0, False), ("all", 3, 1, 1, False)],
    )


def test_duplicate_statistics(results):
    assert_rows(duplicate_stats(results, ["id"]), [(5, 4, 1, 1)])


def test_volume_alerts_only_on_drop_over_20_percent(spark):
    row_counts = {
        "fifth": [5, 100, 80],
        "more": [100, 79],
        "new": [7],
        "was_empty": [0, 9],
    }
    log_entries = [
        (name, count, at(n // 2), n)
        for name, series in row_counts.items()
        for n, count in enumerate(series)
    ]
    assert_rows(
        volume_change(create_df(spark, log_entries, VOLUME_LOG_SCHEMA)),
        [
            ("fifth", 80, 100, -20.0, False),
            ("more", 79, 100, -21.0, True),
            ("new", 7, None, 0.0, False),
            ("was_empty", 9, 0, 0.0, False),
        ],
    )
