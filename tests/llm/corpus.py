"""Helpers for building small test corpora of synthetic text generated from random syllables."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table, create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STOP_WORDS = ["the", "of", "and", "to", "a", "in", "is"]
SYLLABLES = ["ka", "lo", "mi", "ten", "ré", "su", "ñor", "bi", "dat", "Or", "ve", "xa"]
# Every temporary column name used by an operator, plus names that need escaping.
COLLIDING_COLUMNS = (
    "_key _spans _source _law _draw _row _held _joined _place _encoded KEY spans span hash count word label root node "
    "block shard data size rate weight bucket features a.b `"
).split()


def generate_text(seed: object, num_words: int = 60) -> str:
    rng = random.Random(str(seed))

    def generate_word() -> str:
        return (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        )

    return " ".join(generate_word() for _ in range(num_words))


def lines(seed: object, num_lines: int, words_per_line: int = 8) -> list[str]:
    return [generate_text((seed, i), words_per_line) for i in range(num_lines)]


def perturb_text(text: str, seed: object, num_changes: int = 1) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null or extreme IDs; null, empty, blank, periodic or long texts; and duplicate IDs, texts and rows."""
    page = "\n".join(lines("page", 12))
    return [
        (1, page),
        (1, page),
        (1, generate_text("same id")),
        (2, page),
        (-(2**63), generate_text("lowest")),
        (2**63 - 2, generate_text("lowest")),
        (None, page),
        (None, generate_text("no id")),
        (None, None),
        (3, None),
        (4, ""),
        (5, " \t\r\n\v\f\n"),
        (6, "x"),
        (7, "ÉCOLE École \N{CHEQUERED FLAG}\x00 İ\N{NO-BREAK SPACE}ǅ 語"),
        (8, "ha" * 20_000),
        (9, "\n".join(lines("long", 2_000, 25))),
    ]


def create_text_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert {name: set(table[name].to_pylist()) for name in COLLIDING_COLUMNS} == {
        name: {name} for name in COLLIDING_COLUMNS
    }


def write_table(folder: Path, name: str, rows: list[tuple], schema: str) -> str:
    pq.write_table(arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_documents(folder: Path, rows: list[tuple]) -> str:
    """Write ``(doc_id, text)`` rows to the documents table, with null metadata columns in every third row."""
    metadata = [("en", "web", 1), ("en", "books", 1), (None, None, None)]
    return write_table(
        folder,
        "documents",
        [(*row, *metadata[n % 3]) for n, row in enumerate(rows)],
        DOCUMENT_SCHEMA,
    )


def components(num_nodes: int, has_edge) -> list[set[int]]:
    """Return each node's connected component, computed by brute force over all pairs."""
    groups = [{node} for node in range(num_nodes)]
    for u in range(num_nodes):
        for v in range(u):
            if groups[u] is not groups[v] and has_edge(u, v):
                merged = groups[u] | groups[v]
                for member in merged:
                    groups[member] = merged
    return groups


def smallest_id(rows: list[tuple], members: set[int]) -> int | None:
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )
