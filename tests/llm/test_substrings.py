import hashlib
import os
import random
import re

import numpy as np
import pytest

from pitlake.llm import fragments, queries
from pitlake.llm.burrows_wheeler import bounded_common_prefixes, suffix_array
from pitlake.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    perturb_text,
    create_text_df,
    with_colliding_columns,
)
from tests.support import assert_rows, data_dir, rows_of


def brute_force_deduplicate(rows, length):
    """Compute ``(doc_id, n_bytes, n_removed, removed, kept)`` for each row by indexing every ``length``-byte window."""
    ranked = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    result = []
    for (doc_id, _), (rank, data) in zip(rows, ranked, strict=True):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result.append(
            (doc_id, len(data), len(data) - len(kept_bytes), spans, kept_bytes)
        )
    return result


@pytest.mark.parametrize(
    "text",
    [
        b"a",
        b"aaaaa",
        b"ababab",
        b"mississippi",
        bytes(range(256)),
        generate_text(1).encode() * 2,
    ],
)
@pytest.mark.parametrize("limit", [1, 3, 12, 50])
def test_bounded_common_prefixes_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, limit)
    suffixes = [(text * (limit + 1))[start : start + limit] for start in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(text)))
    expected = [
        0,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(suffixes, suffixes[1:], strict=False)
        ),
    ]
    assert bounded_common_prefixes(data[order - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, "abcdefghijklmnopqrstuvwxyzé"), (5, "abc\x00é"), (13, "ab")],
)
def test_random_texts_match_brute_force(spark, length, alphabet):
    rng = random.Random(length)
    rows = [
        (
            rng.randrange(60),
            "".join(rng.choices(alphabet, k=rng.randrange(10 * length))),
        )
        for _ in range(80)
    ]
    deduplicated_df = remove_repeated_substrings(
        create_text_df(spark, rows), length, block_bytes=700
    )
    assert_rows(deduplicated_df.drop("text"), brute_force_deduplicate(rows, length))


@pytest.mark.parametrize(
    "suffix_array_bytes", [fragments.MAX_TEXT_BYTES, 1_000], ids=["roomy", "crowded"]
)
def test_duplicates_and_shared_passages_match_brute_force(
    spark, monkeypatch, suffix_array_bytes
):
    monkeypatch.setattr(fragments, "MAX_TEXT_BYTES", suffix_array_bytes)
    rng = random.Random(14)
    source = generate_text("source", 120)
    excerpts = (
        source[rng.randrange(200) :][: rng.randrange(40, 130)] for _ in range(70)
    )
    texts = [
        f"{generate_text(n, 9)}{excerpt}{generate_text(-n, 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [perturb_text(generate_text("page", 90), n, n % 3) for n in range(30)] + [
        "na " * n for n in range(14, 60, 5)
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts, strict=True))
    assert_rows(
        remove_repeated_substrings(create_text_df(spark, rows), 50, 4_000).drop("text"),
        brute_force_deduplicate(rows, 50),
    )


def test_min_length_is_exact_and_matches_do_not_cross_documents(spark):
    letters = "".join(random.Random(15).choices("abcdefghijklmnop", k=200))
    rows = [(1, letters[:100]), (2, letters[100:]), (3, letters[75:125])]
    rows += [(4, f"[{letters[:49]}]"), (5, f"<{letters[:50]}>")]
    deduplicated_df = remove_repeated_substrings(
        create_text_df(spark, rows).coalesce(1)
    )
    assert_rows(
        deduplicated_df.where("n_removed > 0").select("doc_id", "text"), [(5, "<>")]
    )


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (10, "ha" * 300_000)]
    deduplicated_df = remove_repeated_substrings(
        with_colliding_columns(create_text_df(spark, rows))
    )
    assert_rows(deduplicated_df.drop("text"), brute_force_deduplicate(rows, 50))
    assert_rows(remove_repeated_substrings(create_text_df(spark, [])), [])


def test_query_matches_brute_force(spark):
    rows = rows_of(
        queries.read_table(spark, data_dir(), "documents").select("doc_id", "text")
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in brute_force_deduplicate(rows, 50)
    ]
    assert_rows(queries.repeated_substring_removals(spark, data_dir()), expected)
