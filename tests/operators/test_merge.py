import random
import time
from dataclasses import replace

import pytest

from pitlake.operators.merge import UpsertRule, sync_scope, upsert
from tests.support import assert_rows, create_df

RULE = UpsertRule(["id"], "sent", ["value"])
SCHEMA = "id int, value string, sent int"


def test_upsert_replaces_matched_rows_and_never_matches_null_keys(spark):
    target_df = create_df(
        spark, [(1, "old", 1), (2, "kept", 1), (None, "kept", 1)], SCHEMA
    )
    source_df = create_df(
        spark, [(1, None, 2), (3, "new", 2), (None, "new", 2)], SCHEMA
    )
    expected = [
        (1, None, 2),
        (2, "kept", 1),
        (3, "new", 2),
        (None, "kept", 1),
        (None, "new", 2),
    ]
    assert_rows(upsert(target_df, source_df, ["id"]), expected)


def test_sync_scope_deletes_in_scope_rows_missing_from_source(spark):
    target_df = create_df(
        spark, [(1, "a", 1), (1, "b", 1), (2, "emptied", 1), (3, "outside", 1)], SCHEMA
    )
    source_df = create_df(spark, [(1, "a", 2), (4, "new", 2)], SCHEMA)
    scope_df = create_df(spark, [(1,), (2,), (4,)], "id int")
    assert_rows(
        sync_scope(target_df, source_df, scope_df, ["id"]),
        [(1, "a", 2), (3, "outside", 1), (4, "new", 2)],
    )


def test_updates_only_when_row_is_newer_and_changed(spark):
    target_df = RULE.candidates(
        create_df(spark, [(n, "A", 5) for n in range(4)], SCHEMA)
    )
    batch_df = create_df(
        spark,
        [(0, "B", 6), (0, "A", 1), (1, "A", 6), (2, "B", 5), (3, None, 6), (4, "A", 1)],
        SCHEMA,
    )
    expected = ["updated", "unchanged", "stale", "updated", "inserted"]
    assert_rows(
        RULE.actions(target_df, batch_df).select("id", "action"), enumerate(expected)
    )


def test_replay_scales_linearly_with_batches_per_key(spark):
    def time_replay(num_batches):
        df = spark.range(num_batches).selectExpr(
            "1 AS id", "string(id div 2) AS value", "id AS sent", "id AS batch"
        )
        start_time = time.perf_counter()
        expected_counts = {
            "inserted": 1,
            "updated": num_batches // 2 - 1,
            "unchanged": num_batches // 2,
        }
        assert_rows(
            RULE.replay(df, "batch").groupBy("action").count(), expected_counts.items()
        )
        return time.perf_counter() - start_time

    assert time_replay(40_000) * 10 > time_replay(200_000)
