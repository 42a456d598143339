from datetime import timedelta

import pytest

from pitlake.operators.rules import QualityError
from pitlake.plans.racing import reports
from pitlake.plans.racing.refresh import VOLUME_LOG, refresh_lakehouse, count_table_rows
from pitlake.sources.messages import MessageFolder
from tests.deliveries import land_csv, land_results, land_season
from tests.support import NOW, assert_rows, rows_of, stopping_at

NEXT_DAY = NOW + timedelta(days=1)


@pytest.fixture
def refresh(landing, lake):
    def run_refresh(now=NOW, **options):
        return refresh_lakehouse(
            str(landing), MessageFolder(str(landing / "messages")), lake, now, **options
        )

    return run_refresh


def test_late_arriving_data_is_merged_after_interrupted_refresh(landing, lake, refresh):
    land_season(landing)
    assert refresh(publish=True).failed_checks == []
    assert_rows(
        lake.read("gold.fact_results").select("result_id", "grid"), [(1, 1), (2, 2)]
    )
    quarantined_df = lake.read("quarantine.results").selectExpr(
        "result_id", "failed_rules", "raw_json LIKE '%7.5%'"
    )
    assert_rows(quarantined_df, [(3, ["race_exists"], True)])
    assert_rows(
        lake.read("quarantine.constructors").select("delivered.constructor_id"),
        [("x",)],
    )

    land_csv(landing, "races", "2,2020,2,100,Second,2020-03-15,13:00:00")
    land_csv(landing, "drivers", "1,ann,99,ANN,Ann,Alder,1985-01-07,Landish,")
    land_results(landing, 10, (2, 1, 2, 0, 2, 19))
    with stopping_at("gold.fact_results"):
        refresh(NEXT_DAY)
    assert refresh(NEXT_DAY, publish=True).failed_checks == []

    versions = (
        lake.read("gold.dim_driver")
        .where("driver_id = 1")
        .select("driver_number", "valid_to", "is_current")
    )
    assert_rows(versions, [(44, NEXT_DAY, 0), (99, None, 1)])
    assert_rows(lake.read("gold.agg_constructor_season"), [(10, 2020, 2, 1, 3, 51.5)])
    standings = reports.dataset("driver_standings", lake.read).select(
        "standing", "driver_name", "points"
    )
    assert_rows(standings, [(1, "Ann Alder", 32.5), (2, "Bo Birch", 19.0)])
    assert_rows(
        lake.spark.read.table("gold.driver_standings").select(*standings.columns),
        rows_of(standings),
    )
    assert_rows(
        lake.read(VOLUME_LOG),
        [("fact_results", 2, NOW, 1), ("fact_results", 3, NEXT_DAY, 2)],
    )
    counts = count_table_rows(lake).where("table_name = 'results'").drop("table_name")
    assert_rows(counts, [("bronze", 4), ("silver", 3), ("quarantine", 0)])


def test_incremental_refresh_rewrites_only_tables_with_new_input(
    landing, lake, refresh
):
    def get_table_versions():
        return [
            lake.table(f"gold.{name}").pointer.number
            for name in ("dim_circuit", "dim_race", "agg_driver_season")
        ]

    land_season(landing)
    refresh()
    land_csv(landing, "circuits", "101,park,The Park,Town,Land,5,0,0")
    assert (refresh().failed_checks, get_table_versions()) == ([], [2, 1, 1])
    refresh(rebuild=True)
    assert get_table_versions() == [3, 2, 2]


def test_duplicate_race_fails_quality_gate_but_not_refresh(landing, lake, refresh):
    land_season(landing)
    land_csv(landing, "races", "1,2020,1,100,Opener,2020-03-01,06:00:00")
    failed_checks = refresh().failed_checks
    assert {
        "tables.dim_race.unique_id",
        "reconciliation.fact_results.gold_rows",
    } <= set(failed_checks)
    assert lake.read("gold.fact_results").count() == 4


def test_enforced_constraint_violation_keeps_existing_rows(landing, lake, refresh):
    land_season(landing)
    refresh(enforce_constraints=True)
    land_csv(landing, "circuits", "101,pole,Past the Pole,Town,Land,95,0,0")
    with pytest.raises(QualityError, match="gold.dim_circuit.*latitude"):
        refresh(enforce_constraints=True)
    assert_rows(lake.read("gold.dim_circuit").select("circuit_id"), [(100,)])


def test_refresh_without_input_creates_empty_tables_and_fails_quality_gate(
    lake, refresh
):
    assert {"consistency.bronze_freshness", "tables.fact_results.not_empty"} <= set(
        refresh().failed_checks
    )
    assert [count for *_, count in rows_of(count_table_rows(lake))] == [0] * 23
