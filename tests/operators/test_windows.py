"""Test that the operators match Spark's built-in window functions, including for null keys and ties."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlake.operators.windows import (
    STEPS_PER_BLOCK,
    with_overall_running_total,
    with_rank,
    with_running_total,
    with_share,
)
from tests.support import assert_rows, create_df, rows_of


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 2, None]), rng.randrange(4), rng.randrange(6) / 2)
        for _ in range(80)
    ]
    return create_df(spark, [*rows, (3, 1, 0.0)], "season int, step int, points double")


def test_rank(scores):
    rank = F.rank().over(
        Window.partitionBy("season").orderBy(F.desc("points"), F.desc("step"))
    )
    assert_rows(
        with_rank(scores, ["season"], ["points", "step"], "rank"),
        rows_of(scores.select("*", rank)),
    )


def test_share(scores):
    share = F.try_divide("points", F.sum("points").over(Window.partitionBy("season")))
    assert_rows(
        with_share(scores, ["season"], "points", "share"),
        rows_of(scores.select("*", share)),
    )


def test_running_total(scores):
    total = F.sum("points").over(Window.partitionBy("season").orderBy("step"))
    assert_rows(
        with_running_total(scores, ["season"], "step", "points", "total"),
        rows_of(scores.select("*", total)),
    )


def test_overall_running_total_across_block_boundaries(spark):
    steps = [-1, 0, STEPS_PER_BLOCK - 1, STEPS_PER_BLOCK, 9 * STEPS_PER_BLOCK]
    input_df = create_df(
        spark, [(step, 2) for step in steps], "step bigint, amount bigint"
    )
    totals_df = with_overall_running_total(input_df, "step", F.col("amount"), "total")
    assert_rows(totals_df, [(step, 2, 2 * n) for n, step in enumerate(steps, 1)])
