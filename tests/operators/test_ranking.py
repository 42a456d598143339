from pyspark.sql import functions as F

from pitlake.operators.ranking import (
    latest_keeping_null_keys,
    latest_per_key,
    top_n,
    top_per_group,
)
from tests.support import assert_rows, create_df, physical_plan

SCHEMA = "id int, points int, sent int"


def test_deduplication_keeps_entire_latest_row(spark):
    df = create_df(
        spark, [(1, 10, 1), (1, None, 2), (2, 8, None), (2, 8, None)], SCHEMA
    )
    assert_rows(latest_per_key(df, ["id"], ["sent"]), [(1, None, 2), (2, 8, None)])


def test_ties_resolve_to_greatest_row_regardless_of_input_order(spark):
    tied_rows = [(1, None, 5), (1, 3, 5), (1, 2, 5)]
    for rows in (tied_rows, tied_rows[::-1]):
        assert_rows(
            latest_per_key(
                create_df(spark, rows, SCHEMA).repartition(3), ["id"], ["sent"]
            ),
            [(1, 3, 5)],
        )


def test_null_key_rows_are_not_deduplicated(spark):
    df = create_df(spark, [(1, 10, 1), (1, 25, 2), (None, 1, 3), (None, 1, 4)], SCHEMA)
    assert_rows(
        latest_keeping_null_keys(df, "id", ["sent"]),
        [(1, 25, 2), (None, 1, 3), (None, 1, 4)],
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(10).selectExpr("id % 2 AS odd", "id"), ["odd"], [F.desc("id")], 2
    )
    assert_rows(top_df, [(0, 8, 1), (0, 6, 2), (1, 9, 1), (1, 7, 2)])
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_top_n_avoids_full_sort(spark):
    top_df = top_n(spark.range(10), [F.desc("id")], 2)
    assert_rows(top_df, [(1, 9), (2, 8)])
    assert "TakeOrderedAndProject" in physical_plan(top_df)
