import pytest
from pyspark.sql import functions as F

from pitlake.operators import broadcasts
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import (
    join_lookup,
    flag_parent_exists,
    find_orphan_keys,
    filter_by_keys,
)
from pitlake.operators.windows import with_group_aggregates
from pitlake.session import tuned
from tests.support import assert_rows, create_df, physical_plan


def test_joins_are_null_safe(spark):
    df = create_df(spark, [(1,), (2,), (None,)], "id int")
    lookup_df = create_df(spark, [(1, "a"), (None, "b")], "id int, name string")
    assert_rows(
        join_lookup(df, lookup_df, ["id"], "left"), [(1, "a"), (2, None), (None, "b")]
    )
    assert_rows(filter_by_keys(df, lookup_df.union(lookup_df), ["id"]), [(1,), (None,)])


def test_parent_check_ignores_duplicate_and_null_parent_keys(spark):
    child_df = create_df(spark, [(1,), (2,), (None,)], "id int")
    parent_df = create_df(spark, [(1,), (1,), (None,)], "id int")
    assert_rows(
        flag_parent_exists(child_df, parent_df, "id", "known"),
        [(1, True), (2, False), (None, False)],
    )


def test_orphans_are_counted_per_key_column(spark):
    fact_df = create_df(spark, [(1, 2), (2, 2), (2, None)], "race int, team int")
    dimensions = {
        "race": create_df(spark, [(1,), (1,)], "race int"),
        "team": create_df(spark, [(2,)], "team int"),
    }
    assert_rows(
        find_orphan_keys(fact_df, dimensions), [("race", 2, 2), ("team", None, 1)]
    )


def test_skewed_key_triggers_aqe_skew_join(spark, large_tables, monkeypatch):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    ids_df = spark.range(0, 60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "hash(id) AS value"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with tuned(spark, skew_conf):
        joined_df = with_group_aggregates(
            skewed_df, ["key"], F.max("value").alias("top")
        )
        assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    ("text_length", "strategy"), [(1, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_size_limit(
    spark, large_tables, monkeypatch, text_length, strategy
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 1_000)
    right_df = create_df(
        spark, [(1, ["x" * text_length]), (2, None)], "id bigint, notes array<string>"
    )
    joined_df = spark.range(100).join(materialize_join_side(right_df), "id")
    assert strategy in physical_plan(joined_df)
    assert joined_df.count() == 2
