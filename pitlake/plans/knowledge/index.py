"""Keep the embedding index and the keyword postings in sync with the chunk table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import is_true, struct_of
from pitlake.models.interfaces import EmbeddingModel
from pitlake.operators.broadcasts import (
    broadcast_if_small,
    hint_hash_join,
    estimate_size_bytes,
)
from pitlake.operators.inference import with_embedding
from pitlake.operators.keyword_search import ALL_DOCUMENTS_TERM, build_postings
from pitlake.operators.rules import QualityError
from pitlake.plans.knowledge.articles import page_layout
from pitlake.session import materialize, run_concurrently
from pitlake.sources.tables import CommitMarker, StoredTable

# Chunk columns denormalized into the index, so searches can filter without joining the chunk table.
INDEXED_COLUMNS = ("page_id", "chunk_size", "category", "revision_id")
_ENTRY_COLUMNS = (*INDEXED_COLUMNS, "text_hash", "model_name")
_CHUNK_KEYS = ["page_id", "chunk_id"]
# About a million postings per task, which take roughly 200 MB to sort.
_CHUNKS_PER_TASK = 20_000


@dataclass(frozen=True)
class IndexSyncResult:
    """Row counts for one sync. Rows embedded by the sync have its ``number`` in the ``embedded_in`` column."""

    number: int
    inserted: int
    updated: int
    deleted: int
    embedded: int


class Backlog(NamedTuple):
    """The ``pages`` changed since the last index sync, and a subset of ``chunks`` that fully covers those pages."""

    pages: DataFrame
    chunks: DataFrame


def _filter_to_backlog(
    chunks: DataFrame, index: StoredTable, backlog: Backlog | None
) -> list[DataFrame]:
    """Return the chunks and index rows to compare, restricted to the backlog's pages if one is given."""
    if backlog is None:
        return [chunks, index.read()]
    dfs = (backlog.chunks, index.read_near(backlog.pages))
    return [df.join(backlog.pages, "page_id", "left_semi") for df in dfs]


def _diff_chunks(
    chunks: DataFrame, existing: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the chunks whose source values (``wanted``) differ from their indexed values (``held``)."""
    entry = struct_of(name for name in compare_columns if name not in _CHUNK_KEYS)
    source = chunks.select(*_CHUNK_KEYS, entry.alias("wanted"))
    target = existing.select(*_CHUNK_KEYS, entry.alias("held"))
    return source.join(target, _CHUNK_KEYS, "full").where("NOT (wanted <=> held)")


def _entry_changes(
    chunks: DataFrame, existing: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Flag changed entries as ``inserted``, ``updated`` or ``deleted``, and ``embedded`` if they need a new vector."""
    in_source = F.isnotnull("wanted")
    in_target = F.isnotnull("held")
    can_reuse_embedding = is_true(
        F.expr(
            "wanted.text_hash = held.text_hash AND wanted.model_name = held.model_name"
        )
    )
    return _diff_chunks(
        chunks.withColumn("model_name", F.lit(model.name)), existing, _ENTRY_COLUMNS
    ).select(
        *_CHUNK_KEYS,
        "wanted.*",
        (~in_target).alias("inserted"),
        (in_target & in_source).alias("updated"),
        (~in_source).alias("deleted"),
        (in_source & ~can_reuse_embedding).alias("embedded"),
    )


def index_model(index: StoredTable) -> str | None:
    """Return the index's embedding model name. All rows share one model after a sync, so one row is enough."""
    return next((name for [name] in index.read().select("model_name").take(1)), None)


def _embed_entries(
    entries: DataFrame, model: EmbeddingModel, sync_number: int
) -> DataFrame:
    embedded_in = F.lit(sync_number).cast("bigint").alias("embedded_in")
    embedded = with_embedding(entries, "chunk_text", model).withColumn(
        "model_name", F.lit(model.name)
    )
    return embedded.select("chunk_id", *_ENTRY_COLUMNS, "embedding", embedded_in)


def _build_index(
    chunks: DataFrame,
    index: StoredTable,
    model: EmbeddingModel,
    mark: CommitMarker | None,
) -> IndexSyncResult:
    """Build the initial index. There is nothing to diff against, so every chunk is embedded in its input partition."""
    row_count = (
        index.replace(_embed_entries(chunks, model, 1), mark, layout=page_layout())
        .read()
        .count()
    )
    return IndexSyncResult(
        number=1, inserted=row_count, updated=0, deleted=0, embedded=row_count
    )


def _update_index(
    chunks: DataFrame,
    index: StoredTable,
    model: EmbeddingModel,
    backlog: Backlog | None,
    mark: CommitMarker | None,
) -> IndexSyncResult:
    """Update the index by diffing ids, hashes and filter columns. Only changed rows have text or vectors fetched."""
    chunks, existing = _filter_to_backlog(
        chunks, index, backlog if backlog and index_model(index) == model.name else None
    )
    changes = materialize(_entry_changes(chunks, existing, model))
    count_exprs = map(F.count_if, ("inserted", "updated", "deleted", "embedded"))
    [[size_bytes, *counts]] = changes.select(
        estimate_size_bytes(changes.schema), *count_exprs
    ).collect()
    result = IndexSyncResult(index.pointer.number + 1, *counts)

    def filter_changes(condition: str) -> DataFrame:
        return broadcast_if_small(
            changes.where(condition).select("chunk_id", *_ENTRY_COLUMNS), size_bytes
        )

    if any(counts):
        to_embed = filter_changes("embedded").join(
            chunks.select("chunk_id", "chunk_text"), "chunk_id"
        )
        # The changed chunks may be concentrated in a few files, so rebalance them before inference.
        upserts = _embed_entries(to_embed.hint("rebalance"), model, result.number)
        if result.inserted + result.updated > result.embedded:
            existing_vectors = existing.select("chunk_id", "embedding", "embedded_in")
            upserts = upserts.unionByName(
                filter_changes("updated AND NOT embedded").join(
                    existing_vectors, "chunk_id"
                )
            )
        index.sync_scope(
            upserts, filter_changes("true").select(*_CHUNK_KEYS), _CHUNK_KEYS, mark
        )
    return result


def sync_index(
    chunks: DataFrame,
    index: StoredTable,
    model: EmbeddingModel,
    backlog: Backlog | None = None,
    mark: CommitMarker | None = None,
) -> IndexSyncResult:
    """Sync the index to match ``chunks``, calling the model only for chunks without an up-to-date embedding.

    With a ``backlog``, only its pages are compared, unless the model changed. The chunks are read more than once, so
    pass a stored or materialized DataFrame.
    """
    result = (
        _update_index(chunks, index, model, backlog, mark)
        if index.exists()
        else _build_index(chunks, index, model, mark)
    )
    index_count, chunk_count = run_concurrently(
        index.spark, index.read().count, chunks.count
    )
    if index_count != chunk_count:
        raise QualityError(
            f"The index has {index_count} rows, but there are {chunk_count} chunks"
        )
    return result


def sync_postings(
    chunks: DataFrame,
    table: StoredTable,
    backlog: Backlog | None = None,
    mark: CommitMarker | None = None,
) -> int:
    """Sync the postings table to match ``chunks``, as ``sync_index`` does for embeddings.

    Tokenize only new and changed chunks, and return their count.
    """

    def to_postings(df: DataFrame) -> DataFrame:
        postings = build_postings(
            df.select(*_CHUNK_KEYS, *compare_columns, F.col("chunk_text").alias("text"))
        )
        return postings.withColumn(
            "text_hash", F.when(F.col("term") == ALL_DOCUMENTS_TERM, F.col("text_hash"))
        )

    compare_columns = ["chunk_size", "category", "text_hash"]
    table.create(to_postings(chunks).schema, page_layout("term", "chunk_size"))
    task_loads = chunks.select(*_CHUNK_KEYS, F.lit(1 / _CHUNKS_PER_TASK).alias("load"))
    chunks, existing = _filter_to_backlog(chunks, table, backlog)
    changes = _diff_chunks(
        chunks, existing.where(F.col("term") == ALL_DOCUMENTS_TERM), compare_columns
    )
    changes = materialize(
        changes.select(*_CHUNK_KEYS, F.isnotnull("wanted").alias("is_wanted"))
    )
    [[size_bytes, upsert_count]] = changes.select(
        estimate_size_bytes(changes.schema), F.count_if("is_wanted")
    ).collect()
    if size_bytes:
        changes = hint_hash_join(changes, size_bytes)
        num_partitions = max(
            table.spark.sparkContext.defaultParallelism,
            upsert_count // _CHUNKS_PER_TASK,
        )
        changed_chunks = chunks.join(changes, _CHUNK_KEYS, "left_semi").repartition(
            num_partitions, "chunk_id"
        )
        table.sync_scope(
            to_postings(changed_chunks), changes, _CHUNK_KEYS, mark, loads=task_loads
        )
    return upsert_count
