"""Deduplicate and chunk fetched articles, and incrementally maintain the chunk table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake.functions.columns import is_true
from pitlake.lakehouse import Lakehouse
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.chunking import split_chunks
from pitlake.operators.joins import join_lookup
from pitlake.operators.ranking import latest_per_key
from pitlake.sources.layouts import Layout, id_range_layout
from pitlake.sources.tables import CommitMarker, StoredTable
from pitlake.streaming.drain import for_each_batch

# Chunk sizes to build, mapped to their overlaps. Both are in tokens.
CHUNK_SIZES = {200: 30, 400: 60}
DEFAULT_CHUNK_SIZE = 400
CHUNKS = "silver.chunks"
PAGE_REVISIONS = "silver.page_revisions"
PAGE_IDS_PER_RANGE = 2**16

IS_FOUND = "page_id IS NOT NULL AND title IS NOT NULL AND url IS NOT NULL AND revision_id IS NOT NULL AND page_text != ''"
_REVISION_COLUMNS = ("page_id", "revision_id", "fetch_id")
_CHUNK_SCHEMA = (
    "chunk_id string, chunk_size int, page_id bigint, title string, category string, section string, chunk_index int,"
    " chunk_text string, token_count int, url string, revision_id bigint, text_hash string"
)


def _fetch_priority() -> Column:
    """Return a sort key for a page's fetches. Its maximum is the earliest fetch of the highest revision."""
    return F.struct("revision_id", F.bitwise_not("fetch_id").alias("earliness"))


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Add each fetch's ``outcome``: ``missing``, ``kept`` for a page's first fetch in a run, or ``duplicate``."""
    dedup_keys = ["fetch_run", "page_id"]
    first_fetches = (
        fetches.where(IS_FOUND)
        .groupBy(*dedup_keys)
        .agg(F.min("fetch_id").alias("_first"))
    )
    joined = join_lookup(
        fetches.withColumn("_found", is_true(F.expr(IS_FOUND))),
        first_fetches,
        dedup_keys,
        "left",
    )
    is_found = F.col("_found")
    first_id = F.col("_first")
    outcome = (
        F.when(~is_found, "missing")
        .when(F.col("fetch_id") == first_id, "kept")
        .otherwise("duplicate")
    )
    return joined.select(
        *fetches.columns,
        outcome.alias("outcome"),
        F.when(is_found, first_id).alias("kept_fetch_id")
    )


def accepted_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches to ingest into the knowledge base, dropping missing pages and duplicates."""
    return classify_fetches(fetches).where("outcome = 'kept'").select(*fetches.columns)


def latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the earliest fetch of each page's latest revision."""
    valid_fetches = fetches.where(IS_FOUND).select(
        *_REVISION_COLUMNS, "title", "category", "url", "page_text"
    )
    return latest_per_key(valid_fetches, ["page_id"], [_fetch_priority()])


def chunk_pages(
    pages: DataFrame, chunk_sizes: Mapping[int, int] = CHUNK_SIZES
) -> DataFrame:
    """Split pages into chunks whose ids are stable across revisions. ``text_hash`` supports change detection."""
    index = F.col("chunk_index").cast("string")
    padded_index = F.lpad(index, F.greatest(F.length(index), F.lit(4)), "0")
    return split_chunks(pages, "page_text", "title", chunk_sizes).select(
        F.concat_ws("_", "page_id", "chunk_size", padded_index).alias("chunk_id"),
        "chunk_size",
        "page_id",
        "title",
        "category",
        "section",
        "chunk_index",
        "chunk_text",
        "token_count",
        "url",
        "revision_id",
        F.sha2("chunk_text", 256).alias("text_hash"),
    )


def page_layout(*sort_by: str) -> Layout:
    """Return the layout shared by all page-derived tables, so that a page update touches one partition of each."""
    return id_range_layout("page_id", sort_by, PAGE_IDS_PER_RANGE)


def _chunk_tables(
    fetches: DataFrame, lake: Lakehouse
) -> tuple[StoredTable, StoredTable]:
    chunks = lake.table(CHUNKS)
    revisions = lake.table(PAGE_REVISIONS)
    chunks.create(StructType.fromDDL(_CHUNK_SCHEMA), page_layout())
    revisions.create(
        fetches.select(*_REVISION_COLUMNS).schema.add("chunked_in", "long"),
        page_layout(),
    )
    return chunks, revisions


def merge_fetches(
    fetches: DataFrame,
    lake: Lakehouse,
    mark: CommitMarker | None = None,
    chunk_sizes: Mapping[int, int] = CHUNK_SIZES,
) -> None:
    """Merge fetched pages into the chunk table. New and updated pages are detected by ids, and only they are chunked.

    Each page's highest-priority fetch is tracked in a separate table, because a blank revision produces no chunks to
    compare a stale revision against. Its ``chunked_in`` column records the chunk table version that wrote the page.
    """
    chunks, revisions = _chunk_tables(fetches, lake)
    incoming = fetches.where(IS_FOUND).select(*_REVISION_COLUMNS)
    existing = revisions.read_near(incoming).select(
        "page_id", _fetch_priority().alias("_known")
    )
    joined = latest_per_key(incoming, ["page_id"], [_fetch_priority()]).join(
        existing, "page_id", "left"
    )
    updates = materialize_join_side(
        joined.where(F.isnull("_known") | (_fetch_priority() > F.col("_known"))).drop(
            "_known"
        )
    )
    if updates.isEmpty():
        return
    pages = latest_pages(fetches.join(updates, list(_REVISION_COLUMNS), "left_semi"))
    # Write chunks first: if the job fails between the two writes, the replay still detects these pages as updated.
    chunks.sync_scope(
        chunk_pages(pages, chunk_sizes), updates.select("page_id"), ["page_id"], mark
    )
    revisions.upsert(
        updates.withColumn("chunked_in", F.lit(chunks.pointer.number)),
        ["page_id"],
        mark,
    )


def update_chunks(
    fetches: DataFrame, lake: Lakehouse, chunk_sizes: Mapping[int, int] = CHUNK_SIZES
) -> None:
    """Update the chunk table from a stream of ``fetches`` by applying ``merge_fetches`` to each micro-batch."""
    chunks, _ = _chunk_tables(fetches, lake)
    for_each_batch(
        fetches,
        chunks.checkpoint,
        lambda batch, mark: merge_fetches(batch, lake, mark, chunk_sizes),
    )
