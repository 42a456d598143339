"""Tests for the racing jobs' persisted output and idempotency. test_queries.py checks the rows they return."""

import pytest

from pitlake.operators.rules import QualityError
from pitlake.plans.maintenance.volumes import validate_volume_change
from pitlake.plans.racing import gold, inputs, quality, queries
from pitlake.plans.racing.refresh import GATE_REPORT, VOLUME_LOG
from tests.support import (
    NOW,
    assert_rows,
    at,
    data_dir,
    create_df,
    physical_plan,
    rows_of,
)

MESSAGE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, raw_json string, sent_at timestamp"


def messages(spark, *points):
    """Build a DataFrame of messages for the same result, one per value in `points`."""
    payloads = (
        f'{{"resultId": 1, "raceId": 1, "driverId": 1, "points": {value}}}'
        for value in points
    )
    return create_df(
        spark,
        [("results", 0, n, text, at(n)) for n, text in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_pit_lane_starters_get_max_grid_position_plus_one(spark):
    starts = [
        (1, 1),
        (1, 2),
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, None),
        (4, None),
        (5, 1),
    ]
    other_columns = "result_id driver_id constructor_id finish_position position_order points laps time_ms fastest_lap_speed"
    results = create_df(spark, starts, "race_id int, grid int").selectExpr(
        "*", *(f"1 AS {name}" for name in other_columns.split())
    )
    races = create_df(
        spark,
        [(race_id, 100) for race_id in range(1, 5)],
        "race_id int, circuit_id int",
    )
    expected = [(1, 1), (1, 2), (1, 3), (1, 3), (2, 1), (3, 1), (3, 2), (4, None)]
    assert_rows(gold.fact_results(results, races).select("race_id", "grid"), expected)


def test_aggregates_count_distinct_races_and_podiums_per_car(spark):
    schema = "constructor_id int, driver_id int, race_id int, grid int, position_order int, points double"
    results = create_df(
        spark,
        [(10, 1, 1, 1, 1, 25.0), (10, 1, 2, 2, 3, 15.0), (10, 2, 1, 3, 2, 18.0)],
        schema,
    )
    assert_rows(
        gold.aggregate_results(results, ["constructor_id"]), [(10, 2, 1, 3, 58.0)]
    )
    assert_rows(
        gold.aggregate_results(results, ["driver_id"]),
        [(1, 2, 1, 2, 40.0, 3, 4), (2, 1, 0, 1, 18.0, 3, 2)],
    )


def test_message_scan_pushes_down_topic_filter_and_prunes_columns(spark):
    plan = physical_plan(inputs.messages(spark, data_dir(), "sprint_results"))
    assert "EqualTo(topic,sprint_results)" in plan
    assert "msg_key" not in plan


def test_quality_rules_can_be_overridden(spark):
    winners = queries.silver_results(
        spark, data_dir(), rules={"won": "position_order = 1"}
    )
    assert_rows(winners.select("position_order").distinct(), [(1,)])


@pytest.mark.parametrize("query", [queries.silver_races])
def test_job_is_idempotent(spark, lake, query):
    first_run_rows = rows_of(query(spark, data_dir(), lake.root))
    assert first_run_rows
    assert_rows(query(spark, data_dir(), lake.root), first_run_rows)


def test_events_are_appended_to_outgoing_folder(spark, lake):
    events = queries.encode_result_events(spark, data_dir(), lake.root)
    assert_rows(
        spark.read.text(f"{lake.root}/outgoing"), rows_of(events.select("payload"))
    )


def test_fact_volume_drop_raises_with_identical_build_timestamps(spark, lake):
    counts = [
        queries.gold_fact_results(spark, data_dir(scale), lake.root).count()
        for scale in ("sf0.01", "sf0.001")
    ]
    assert_rows(
        lake.read(VOLUME_LOG),
        [("fact_results", count, NOW, n) for n, count in enumerate(counts, 1)],
    )
    with pytest.raises(QualityError, match="fact_results fell"):
        validate_volume_change(lake.table(VOLUME_LOG))


def test_quality_gate_writes_report_and_lists_failed_checks(spark, lake, awkward_dir):
    [summary] = (
        queries.gold_quality_gate(spark, awkward_dir, lake.root)
        .where("suite = 'all'")
        .collect()
    )
    assert lake.read(GATE_REPORT).count() == summary.checks == 45
    with pytest.raises(QualityError, match="tables.dim_race.unique_id"):
        quality.enforce_quality_gate(lake.read(GATE_REPORT))


def test_secured_views_filter_rows_and_mask_columns(spark):
    queries.secured_constructor_standings(spark, data_dir())
    visible_df = queries.secured_fact_rows(spark, data_dir(), [queries.TEAM_VIEWER])
    assert spark.table("secured_fact_results").count() == visible_df.count() > 0
    assert_rows(
        spark.sql("SELECT max(dayofyear(date_of_birth)) FROM secured_dim_driver"),
        [(1,)],
    )
