"""Tests for search and question answering over a persisted knowledge base. All chat messages are synthetic."""

import hashlib
import shutil

import pyarrow.parquet as pq

from pitlake.plans.knowledge import queries
from pitlake.plans.knowledge.conversations import last_requests
from pitlake.plans.knowledge.inputs import CHAT_SCHEMA
from pitlake.plans.specs import build_spec_sql
from tests.support import assert_rows, create_df, run_sql


def write_filtered_fetches(source_dir, output_dir, last_run):
    kept_ids_sql = f"SELECT fetch_id FROM ({build_spec_sql('curate_fetched_pages')}) WHERE outcome = 'kept'"
    fetches = run_sql(
        source_dir,
        f"FROM article_fetches WHERE fetch_run <= {last_run} AND fetch_id IN ({kept_ids_sql})",
    )
    pq.write_table(fetches, output_dir / "article_fetches.parquet")


def fused_hits(data_dir, top_k):
    """Return each accepted question's hits at both chunk sizes, joined to their chunks and ordered by rank."""
    fused_sql = build_spec_sql("fused_rankings").replace(
        "QUALIFY place <= 5\n", f"QUALIFY place <= {top_k}\n"
    )
    accepted_ids_sql = (
        f"SELECT question_id FROM ({build_spec_sql('accepted_questions')})"
    )
    joined_sql = f"FROM ({fused_sql}) JOIN ({build_spec_sql('chunk_articles')}) USING (chunk_id, chunk_size)"
    return run_sql(
        str(data_dir),
        f"{joined_sql} WHERE filtered AND question_id IN ({accepted_ids_sql}) ORDER BY place",
    ).to_pylist()


def test_request_uses_only_last_user_message(spark):
    def create_text_part(text):
        return {"part_type": "text", "text": text}

    messages = [
        (1, 1, "user", "Earlier?", None, "team", 200, 3),
        (
            3,
            1,
            "user",
            None,
            [
                create_text_part(" Who"),
                None,
                create_text_part(None),
                create_text_part("won?\N{IDEOGRAPHIC SPACE}"),
            ],
            None,
            None,
            None,
        ),
        (4, 1, "user", " \n", [create_text_part("unused")], "bad", 1, 1),
        (5, 1, "User", "Wrong case?", None, None, None, None),
        (6, 2, "assistant", "Hello.", None, None, None, None),
        (7, 2, "user", None, None, None, None, None),
        (8, 3, "user", "None?", None, "team", 200, 0),
        (9, 4, "user", "Which?", [], "Team", None, 60),
    ]
    expected = [
        (1, "answered", "Who  won?", None, 400, 5),
        (2, "no_question", None, None, None, None),
        (3, "rejected", "None?", "team", 200, 0),
        (4, "rejected", "Which?", "Team", 400, 60),
    ]
    assert_rows(last_requests(create_df(spark, messages, CHAT_SCHEMA)), expected)
