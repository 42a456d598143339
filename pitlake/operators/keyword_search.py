"""Exact BM25 search (Robertson and Zaragoza, 2009) for a table of queries. No term is dropped or capped.

Common terms match almost every query to almost every document, so query-document pairs are never materialized. Each
task scores a block of documents against a block of queries and emits only the top k per query, which Spark then merges.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import let
from pitlake.functions.text import terms
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import join_lookup
from pitlake.operators.search import SearchConfig
from pitlake.operators.tiles import (
    BlockInput,
    top_k_indices,
    group_by_filters,
    kth_score_lower_bound,
    search_tiles,
)
from pitlake.session import materialize, materialize_parquet

# BM25 parameters for term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
B = 0.75
# Sentinel term added once to every document, so its posting list provides the document count and lengths.
ALL_DOCUMENTS_TERM = ""
# Maximum number of query terms to push down to the scan, which then skips the stored postings of all other terms.
_PUSHED_TERMS = 10_000
# Maximum tile dimensions: about 50 MB of postings, and the terms of roughly ten thousand queries.
_BLOCK_POSTINGS = 2**19
_BLOCK_TERMS = 2**17
# A worker retains the memory of its largest tile. Large tiles save work per query, so they grow only with query volume.
_MIN_BLOCK_POSTINGS = 2**17
_POSTINGS_PER_TERM = 32
# A task buffers all the postings it shuffles to tiles, and they compress too well for split size to bound memory use.
# Spark also adds a 4 MB open cost per file, so a 128 MB split holds at most 32 of these files: two million postings.
_POSTINGS_PER_FILE = 2**16


def build_postings(documents: DataFrame) -> DataFrame:
    """Explode each document's ``text`` into one row per ``term``, with its ``frequency`` and the document ``length``.

    The other columns must uniquely identify a document. Stored sorted by ``term``, the result is the inverted index.
    """
    sorted_terms = F.sort_array(
        F.array_append(F.coalesce(terms(F.col("text")), F.array()), ALL_DOCUMENTS_TERM)
    )
    return documents.select(
        *documents.drop("text").columns, F.inline(let(sorted_terms, _term_frequencies))
    )


def _term_frequencies(in_order: Column) -> Column:
    """Count term frequencies within a row's sorted term array. An aggregation would buffer all of a task's postings."""
    size = F.size(in_order)

    def to_postings(boundaries: Column) -> Column:
        def build_posting(run_start: Column, run_index: Column) -> Column:
            frequency = (boundaries[run_index + 1] - run_start).cast("bigint")
            return F.struct(
                (size - 1).alias("length"),
                in_order[run_start].alias("term"),
                frequency.alias("frequency"),
            )

        return F.transform(
            F.slice(boundaries, 1, F.size(boundaries) - 1), build_posting
        )

    def is_run_boundary(index: Column) -> Column:
        return ~F.equal_null(F.get(in_order, index - 1), F.get(in_order, index))

    return let(F.filter(F.sequence(F.lit(0), size), is_run_boundary), to_postings)


def bm25_search(
    queries: DataFrame, postings: DataFrame, config: SearchConfig, collection_col: str
) -> DataFrame:
    """Rank the documents that share a term with each query's ``text``, using postings from ``build_postings``.

    A query searches the documents with the same ``collection_col`` value. Term statistics are computed over that
    whole collection, regardless of other filters. Only the postings of query terms are used.
    """
    filters = [name for name in config.filters if name != collection_col]
    query_terms = queries.select(
        *dict.fromkeys([*config.query_keys, collection_col, *filters]),
        F.explode(
            F.array_union(terms(F.col("text")), F.lit([ALL_DOCUMENTS_TERM]))
        ).alias("term"),
    )
    postings = postings.select(
        config.item_id, collection_col, *filters, "length", "term", "frequency"
    )
    postings = materialize_parquet(
        _filter_by_terms(postings, query_terms.select("term").distinct()),
        _POSTINGS_PER_FILE,
    )
    weights = materialize(
        join_lookup(
            query_terms,
            _term_statistics(postings, collection_col),
            [collection_col, "term"],
        )
    )
    postings_per_block = min(
        _BLOCK_POSTINGS, max(_MIN_BLOCK_POSTINGS, _POSTINGS_PER_TERM * weights.count())
    )
    weights, postings, group_cols = group_by_filters(
        weights, postings.where(F.col("term") != ALL_DOCUMENTS_TERM), filters
    )

    def score_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return _top_k_in_block(query_block, item_block, config)

    query_input = BlockInput(weights, config.query_keys, _BLOCK_TERMS)
    item_input = BlockInput(
        postings.drop(*filters), [config.item_id], postings_per_block
    )
    return search_tiles(
        query_input, item_input, [collection_col, *group_cols], score_tile, config
    )


def _top_k_in_block(
    weights: pa.Table, postings: pa.Table, config: SearchConfig
) -> pa.Table:
    """Return each query's top-k hits, given all its term ``weights`` and all ``postings`` of a block of documents."""
    weights, doc_ids = (
        weights.sort_by("term"),
        pc.unique(postings[config.item_id]).sort(),
    )
    vocabulary = pc.unique(weights["term"])
    query_term_ids = pc.index_in(weights["term"], vocabulary).to_numpy()
    queries = weights.append_column("_term", [query_term_ids]).group_by(
        list(config.query_keys), use_threads=False
    )
    queries = queries.aggregate([("_term", "list")])

    posting_term_ids = (
        pc.index_in(postings["term"], vocabulary).fill_null(-1).to_numpy()
    )
    term_order = np.argsort(posting_term_ids, kind="stable")
    posting_term_ids, doc_indices = posting_term_ids[term_order], pc.index_in(
        postings[config.item_id], doc_ids
    ).to_numpy()[term_order].astype(np.intp)
    frequency, length = (
        postings[name].to_numpy()[term_order] for name in ("frequency", "length")
    )
    idf, mean_length = (
        weights[name].to_numpy()[np.searchsorted(query_term_ids, posting_term_ids)]
        for name in ("rarity", "mean_length")
    )
    term_scores = (
        idf
        * (BM25_K1 + 1)
        * frequency
        / (frequency + BM25_K1 * (1 - B + B * length / mean_length))
    )
    term_slices = [
        slice(*bounds)
        for bounds in pairwise(
            np.searchsorted(posting_term_ids, np.arange(len(vocabulary) + 1)).tolist()
        )
    ]

    hit_queries = [np.empty(0, int)]
    hit_docs = [np.empty(0, int)]
    hit_scores = [np.empty(0)]
    for query_index, term_ids in enumerate(queries["_term_list"].to_pylist()):
        doc_scores = np.zeros(len(doc_ids))
        for term_id in term_ids:
            np.add.at(
                doc_scores,
                doc_indices[term_slices[term_id]],
                term_scores[term_slices[term_id]],
            )
        # Any matching term gives a positive score. A slightly lower score may still round to a tie and win on item id.
        candidates = np.flatnonzero(
            doc_scores
            > max(
                0,
                kth_score_lower_bound(doc_scores[None], config.k)[0]
                - 2 * 10.0**-config.decimals,
            )
        )
        top_docs = candidates[
            top_k_indices(np.zeros_like(candidates), doc_scores[candidates], config)
        ]
        hit_queries.append(np.full(len(top_docs), query_index))
        hit_docs.append(top_docs)
        hit_scores.append(doc_scores[top_docs])
    hits = {
        key: queries[key].take(np.concatenate(hit_queries)) for key in config.query_keys
    }
    return pa.table(
        {
            **hits,
            config.item_id: doc_ids.take(np.concatenate(hit_docs)),
            "score": np.concatenate(hit_scores),
        }
    )


def _filter_by_terms(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Filter postings to the given terms. Postings computed on the fly are filtered in the task that produces them."""
    term_list = vocabulary.limit(_PUSHED_TERMS + 1).toArrow()["term"].to_pylist()
    if len(term_list) > _PUSHED_TERMS:
        return join_lookup(
            postings, materialize_join_side(vocabulary), ["term"], "left_semi"
        )
    # Terms are alphanumeric, so they need no escaping.
    return postings.where(f"term IN ('{"', '".join(term_list)}')")


def _term_statistics(postings: DataFrame, collection_col: str) -> DataFrame:
    """Compute each term's IDF (``rarity``) and the average document length (``mean_length``) per collection."""
    is_text_term = F.col("term") != ALL_DOCUMENTS_TERM
    docs_by_collection = postings.where(~is_text_term).groupBy(collection_col)
    stats = join_lookup(
        postings.where(is_text_term)
        .groupBy(collection_col, "term")
        .agg(F.count("*").alias("holders")),
        docs_by_collection.agg(
            F.count("*").alias("documents"), F.avg("length").alias("mean_length")
        ),
        [collection_col],
    )
    idf = F.log(
        1 + (F.col("documents") - F.col("holders") + 0.5) / (F.col("holders") + 0.5)
    )
    return stats.select(collection_col, "term", "mean_length", idf.alias("rarity"))
