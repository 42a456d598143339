"""Report tests using a season small enough to verify by hand. Drivers, teams and weather are synthetic test data."""

import json

import pytest

from pitlake.plans.racing import gold, reports, weather
from tests.support import assert_rows, create_df

# Drivers 1 and 4 have the same name, driver 3 has a null forename, and driver 9 and team 99 have no dimension rows.
DRIVERS = [
    (1, "ANN", "Ann", "Maiden", 0),
    (1, "ANN", "Ann", "Ash", 1),
    (2, "BOB", "Bo", "Birch", 1),
    (3, None, None, "Cedar", 1),
    (4, "ANN", "Ann", "Ash", 1),
]
# Columns: result, race, driver, team, circuit, grid, finishing order, points. Races 2 and 3 have the same season round.
RESULTS = [
    (1, 1, 1, 10, 100, 2, 1, 25.0),
    (2, 1, 2, 20, 100, 1, 2, 18.0),
    (3, 1, 3, 20, 100, 3, 4, 12.0),
    (4, 2, 1, 10, 100, 5, 4, 12.0),
    (5, 2, 2, 20, 100, 2, 1, 25.0),
    (6, 2, 4, 10, 100, 8, 4, 12.0),
    (7, 3, 1, 10, 200, 1, 3, 6.0),
    (8, 3, 9, 99, 200, 2, 1, 25.0),
]


@pytest.fixture(scope="module")
def report(spark):
    id_fields = (
        "result_id int, race_id int, driver_id int, constructor_id int, circuit_id int"
    )
    fact = create_df(
        spark, RESULTS, f"{id_fields}, grid int, position_order int, points double"
    )
    races = create_df(
        spark,
        [(1, 2024, 1), (2, 2024, 2), (3, 2024, 2)],
        "race_id int, season_year int, season_round int",
    )
    circuits = create_df(
        spark, [(100, "Ring"), (200, "Park")], "circuit_id int, circuit_name string"
    )
    null_columns = [
        f"NULL AS {name}"
        for name in ("circuit_ref", "country", "locality", "lat", "lng", "alt")
    ]
    name_fields = "driver_code string, forename string, surname string"
    tables = {
        "fact_results": fact,
        "dim_race": races.selectExpr(
            "*", "'Race' AS race_name", "date(NULL) AS race_date"
        ),
        "dim_circuit": circuits.selectExpr("*", *null_columns),
        "dim_constructor": create_df(
            spark,
            [(10, "Blue"), (20, "Red")],
            "constructor_id int, constructor_name string",
        ),
        "dim_driver": create_df(
            spark, DRIVERS, f"driver_id int, {name_fields}, is_current int"
        ),
        **{
            name: gold.aggregate_results(gold.season_results(fact, races), keys)
            for name, keys in gold.AGGREGATE_KEYS.items()
        },
    }
    return lambda name, **options: reports.dataset(
        name, lambda table: tables[table.removeprefix("gold.")], **options
    )


def test_tied_drivers_share_rank_and_leave_gap(report):
    expected = [
        (1, "Ann Ash", 43.0, 1),
        (2, "Bo Birch", 43.0, 1),
        (3, None, 12.0, 3),
        (4, "Ann Ash", 12.0, 3),
    ]
    assert_rows(
        report("driver_standings").select(
            "driver_id", "driver_name", "points", "standing"
        ),
        expected,
    )


def test_points_share_excludes_unknown_constructors(report):
    expected = [
        (10, 2024, "Blue", 3, 1, 2, 55.0, 0.5),
        (20, 2024, "Red", 2, 1, 2, 55.0, 0.5),
    ]
    assert_rows(report("constructor_standings"), expected)
    assert_rows(
        report("top_constructors", n=1).select("place", "constructor_name", "wins"),
        [(1, "Blue", 1)],
    )


def test_races_in_same_round_share_cumulative_points(report):
    driver_results = report("race_results").where("driver_id IN (1, 9)")
    expected = [(1, 1, 1, 1, 25.0), (4, 0, 0, 1, 43.0), (7, 0, 1, -2, 43.0)]
    assert_rows(
        driver_results.select(
            "result_id", "is_win", "is_podium", "positions_gained", "cumulative_points"
        ),
        expected,
    )


def test_circuit_stats_use_current_driver_name(report):
    stats = report("circuit_driver_stats").where("driver_id IN (1, 3, 9)")
    expected = [
        ("Ann Ash", "Ring", 2, 7, 5),
        ("Ann Ash", "Park", 1, 1, 3),
        ("Cedar", "Ring", 1, 3, 4),
    ]
    metric_columns = ("races_count", "grid_position_sum", "position_order_sum")
    assert_rows(stats.select("driver_name", "circuit_name", *metric_columns), expected)


def test_average_positions_group_drivers_with_same_name(report):
    expected = [
        ("ANN", "Ann Ash", None, "Ring", 3, 5.0, 3.0),
        ("BOB", "Bo Birch", None, "Ring", 2, 1.5, 1.5),
    ]
    assert_rows(report("start_vs_finish", min_races=2), expected)


def test_rainfall_averages_race_hours_from_latest_response(spark):
    def build_response(*hourly_precipitation):
        return json.dumps(
            {"hourly": {"precipitation": [None] * 12 + list(hourly_precipitation)}}
        )

    responses = [
        (1, 1, 200, build_response(9)),
        (2, 1, 200, build_response(1, 0, 0, 0, 0, 0, 1, 50)),
        (3, 2, 200, build_response(0.25, 0.5)),
        (4, 3, 200, build_response(1, None)),
        (5, 4, None, build_response(1)),
        (6, 5, 200, build_response(1)),
        (7, 5, 500, None),
        (8, 7, 200, build_response(1)),
    ]
    responses_df = create_df(
        spark,
        responses,
        "reply_id int, race_id int, http_status int, reply_json string",
    )
    rainfall = weather.compute_race_rainfall(
        responses_df,
        create_df(spark, [[race_id] for race_id in range(1, 7)], "race_id int"),
    )
    assert_rows(
        rainfall,
        [(1, 0.285714, False), (2, 0.375, False), (3, 0.0, True), (4, 0.0, True)],
    )


def test_wet_dry_stats_ignore_pit_lane_starts_and_exclude_retirements_from_gains(spark):
    starts = [
        (1, 1, 5, 1),
        (2, 1, 4, 5),
        (3, 1, 2, None),
        (3, 1, 0, 1),
        (4, 1, 1, None),
    ]
    results = create_df(
        spark, starts, "race_id int, driver_id int, grid int, finish_position int"
    )
    rainfall = create_df(
        spark,
        [(1, 0.1), (2, 3.0), (3, 0.5), (4, 0.099)],
        "race_id int, precipitation_mm double",
    )
    drivers = create_df(
        spark,
        [DRIVERS[1][:4]],
        "driver_id int, driver_code string, forename string, surname string",
    )
    stats = weather.compute_wet_dry_stats(results, rainfall, drivers, min_races=1)
    assert_rows(
        stats,
        [
            ("ANN", "Ann", "Ash", "Wet", 1.5, 66.67, 3),
            ("ANN", "Ann", "Ash", "Dry", None, 0.0, 1),
        ],
    )
    assert_rows(
        weather.classify_wet_weather_drivers(stats).select("driver_category"),
        [(weather.GAMBLER,)],
    )
