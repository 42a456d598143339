import random
from dataclasses import replace
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from pitlake.operators.history import (
    Scd2Config,
    build_history,
    changed_versions,
    current_values,
    find_current_version_violations,
)
from pitlake.session import tuned
from tests.support import assert_rows, at, create_df, rows_of

RULE = Scd2Config(
    ["id"], ["value"], sequence="step", valid_at="time", deleted="value = 'gone'"
)
OBSERVATION_SCHEMA = "id int, step bigint, value string, time timestamp"
VERSION_SCHEMA = "id int, value string, valid_from timestamp, valid_to timestamp"


def random_observations(seed):
    rng = random.Random(seed)
    key_steps = [
        (key, step)
        for key in range(12)
        for step in rng.sample(range(-10, 40), rng.randrange(1, 35))
    ]
    return [
        (key, step, rng.choice(["A", "A", "A", "B", None, "gone"]), at(step))
        for key, step in key_steps
    ]


def reference_history(observations):
    """Build the expected SCD2 history: one version per run of equal values for a key, excluding deletes."""
    run_starts = [
        next(run)
        for _, run in groupby(
            sorted(observations, key=lambda row: row[:2]), lambda row: (row[0], row[2])
        )
    ]
    return [
        (
            key,
            value,
            step,
            valid_from,
            next_start[3] if next_start and next_start[0] == key else None,
        )
        for (key, step, value, valid_from), next_start in pairwise([*run_starts, None])
        if value != "gone"
    ]


@pytest.mark.parametrize("segment_width", [1, 2, 7, 256])
def test_history_is_independent_of_segment_width(spark, segment_width):
    observations = random_observations(segment_width)
    history_df = build_history(
        create_df(spark, observations * 2, OBSERVATION_SCHEMA),
        replace(RULE, segment_width=segment_width),
    )
    assert_rows(history_df, reference_history(observations))


def test_skewed_key_is_spread_across_partitions(spark):
    observations_df = spark.range(30_000).selectExpr(
        "1 AS id", "id AS step", "string(id % 2) AS value", "timestamp(id) AS time"
    )
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = [
            n
            for _, n in rows_of(
                build_history(observations_df, RULE)
                .groupBy(F.spark_partition_id())
                .count()
            )
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 12_000


def test_current_values_match_open_versions(spark):
    observations = random_observations(0)
    expected = [
        version[:2]
        for version in reference_history(observations)
        if version[-1] is None
    ]
    assert_rows(
        current_values(create_df(spark, observations, OBSERVATION_SCHEMA), RULE),
        expected,
    )


def test_sequence_ties_resolve_to_greatest_value(spark):
    df = create_df(
        spark, [(1, 1, value, at(1)) for value in ("A", None, "B")], OBSERVATION_SCHEMA
    )
    assert_rows(build_history(df, RULE), [(1, "B", 1, at(1), None)])


def test_changes_close_and_open_versions(spark):
    history_df = create_df(
        spark,
        [*((key, "A", at(0), None) for key in range(5)), (7, "A", at(0), at(1))],
        VERSION_SCHEMA,
    )
    new_values = {0: "B", 1: None, 2: "A", 3: "gone", 5: "new", 6: "gone", 7: "A"}
    changes_df = create_df(spark, new_values.items(), "id int, value string")
    versions_df = changed_versions(
        history_df,
        changes_df,
        ["id"],
        ["value"],
        at=F.lit(at(9)),
        deleted="value = 'gone'",
        gap=timedelta(seconds=1),
    )
    closed = [(key, "A", at(0), at(9)) for key in (0, 1, 3)]
    opened = [(key, new_values[key], at(10), None) for key in (0, 1, 5, 7)]
    assert_rows(versions_df, closed + opened)


def test_finds_keys_without_exactly_one_current_version(spark):
    end_times = [(1, None), (2, None), (2, None), (3, at(1))]
    history_df = create_df(
        spark,
        [(key, "A", at(0), valid_to) for key, valid_to in end_times],
        VERSION_SCHEMA,
    )
    assert_rows(find_current_version_violations(history_df, ["id"]), [(2, 2), (3, 0)])
    assert_rows(
        find_current_version_violations(history_df, ["id"], allow_deleted=True),
        [(2, 2)],
    )
