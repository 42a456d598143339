"""Test the queries that read a data directory against their SQL specs, on edge-case and empty inputs."""

import re

import pytest

from pitlake.plans.catalog import discover_queries
from pitlake.plans.specs import find_spec_files
from pitlake.session import tuned
from tests.support import recorded_plans, rows_of

QUERIES = discover_queries()
QUERIES_WITH_SPEC = [name for name in QUERIES if name in find_spec_files()]
# These queries' results are only partly specified; their domain tests check invariants instead.
QUERIES_WITHOUT_SPEC = [name for name in QUERIES if name not in QUERIES_WITH_SPEC]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def test_quality_gate_prunes_unused_fact_columns(spark, awkward_dir):
    with tuned(
        spark, {"spark.sql.maxMetadataStringLength": 1_000}
    ), recorded_plans() as plans:
        QUERIES["gold_quality_gate"](spark, awkward_dir)
    scans = {
        scan
        for plan in plans
        if "check_name" in plan
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }
    assert {"result_id:bigint", "race_id:bigint,driver_id:bigint"} <= scans
    assert not [scan for scan in scans if "time_ms" in scan]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES_WITHOUT_SPEC
        if name not in ("profile_tables", "publish_named_tables")
    ],
)
def test_query_without_spec_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert rows_of(QUERIES[name](spark, empty_dir)) == []
