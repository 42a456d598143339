"""Fingerprint documents with spot signatures (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

Stopwords are frequent in prose but rare in menus and lists. A signature combines a stopword anchor with the chain of
content words that follows it, so a document's signature set captures its prose and ignores boilerplate.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.columns import let
from pitlake.llm.components import find_connected_components, with_component_root
from pitlake.llm.frames import settle
from pitlake.operators.joins import join_lookup

# Articles, forms of "to be", and the most common prepositions and conjunctions.
COMMON_WORDS = {
    "en": "a an the this that it is are was were be of to in on at by for from with as and or",
    "de": "der die das den dem des ein eine ist sind war von zu mit im auf für als und nicht sich",
    "fr": "le la les un une du des de est sont au en dans sur par pour avec et que qui pas",
    "es": "el la los las lo un una del al es son de en por para con y que se su no",
}
ANCHORS = frozenset(word for words in COMMON_WORDS.values() for word in words.split())

# Floating-point tolerance, so a bound such as 0.8 * 5 does not round to the wrong side of an integer.
_EPSILON = 1e-9
_BUCKET_KEYS = ["spot", "partition"]


def spot_signatures(
    text: Column, anchors: Collection[str] = ANCHORS, chain: int = 4, distance: int = 1
) -> Column:
    """Return a text's sorted set of 64-bit signatures: each anchor with ``chain`` content words, ``distance`` apart.

    Words are case-insensitive runs of letters and digits, and chains are truncated at the end of the text. A text with
    no anchor, including a null or empty one, gets a single signature of all its words and only matches exact copies.
    """
    if chain < 1 or distance < 1:
        raise ValueError(
            "A chain has at least one word, at a distance of at least one."
        )
    anchors = sorted(anchors)

    def build_signatures(words: Column) -> Column:
        anchor_positions = F.filter(
            F.transform(words, lambda word, pos: F.when(word.isin(anchors), pos)),
            F.isnotnull,
        )

        def hash_chains(content_words: Column) -> Column:
            def hash_chain(anchor_pos: Column, anchors_before: Column) -> Column:
                prev_content_pos = anchor_pos - anchors_before - 1
                chain_words = (
                    F.get(content_words, prev_content_pos + step * distance)
                    for step in range(1, chain + 1)
                )
                return F.xxhash64(F.get(words, anchor_pos), *chain_words)

            return F.sort_array(
                F.array_distinct(F.transform(anchor_positions, hash_chain))
            )

        signatures = let(F.filter(words, lambda word: ~word.isin(anchors)), hash_chains)
        return let(
            signatures,
            lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(
                F.array(F.xxhash64(words))
            ),
        )

    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return let(
        F.regexp_extract_all(lowercase_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        build_signatures,
    )


def signature_digest(signatures: Column) -> Column:
    """Return the SHA-256 hex digest of a signature set, used to identify identical sets."""
    return F.sha2(signatures.cast("string"), 256)


def length_partition(size: Column, threshold: float) -> Column:
    """Partition sets by size, so that pairs meeting the similarity ``threshold`` are at most one partition apart."""
    return F.floor(F.log(size) / (_EPSILON - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is skipped when the set sizes alone rule out reaching the threshold.
    """
    sizes = F.size(left), F.size(right)
    similarity = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    thresholded = let(
        similarity, lambda value: F.when(value >= threshold, value).otherwise(0.0)
    )
    return F.when(
        F.least(*sizes) / F.greatest(*sizes) >= threshold, thresholded
    ).otherwise(0.0)


def spot_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, signatures: Column | None = None
) -> DataFrame:
    """Return ``(doc_id, class_id)`` per row, linking documents with a Jaccard similarity of at least ``threshold``.

    ``class_id`` is the smallest id in the connected component, or null if all its ids are null. Only sets in the same
    or adjacent length partitions that share one of their rarest signatures are compared, with no false negatives.
    Identical sets form a single node, and near duplicates are first compared with a single pivot, so duplicate groups
    are never expanded into all pairs. Null and empty texts form one class. Duplicate rows are preserved, and empty
    input gives empty output. Texts may have any length, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    signature_expr = (
        spot_signatures(F.col("text")) if signatures is None else signatures
    )
    doc_signatures = docs.select("doc_id", signature_expr.alias("spots"))
    doc_signatures = settle(
        doc_signatures.withColumn("digest", F.unhex(signature_digest(F.col("spots"))))
    )
    signature_sets = doc_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("spots").alias("spots")
    )
    signature_sets = settle(
        signature_sets.withColumn("node", F.monotonically_increasing_id())
    )

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        joined = join_lookup(
            pairs.where("node != other").distinct(),
            signature_sets.select("node", "spots"),
            ["node"],
        )
        joined = join_lookup(
            joined,
            signature_sets.select("node", "spots").toDF("other", "other_spots"),
            ["other"],
        )
        return joined.where(
            pruned_jaccard(F.col("spots"), F.col("other_spots"), threshold) > 0
        ).select("node", "other")

    probes, indexed = _build_prefix_postings(signature_sets, threshold)
    # Use the set with the fewest rarer signatures as the pivot, since it is central to its group of near duplicates.
    most_central = F.max(F.struct(F.col("overlap") / F.col("size"), "node"))["node"]
    pivots = indexed.groupBy(_BUCKET_KEYS).agg(most_central.alias("other"))
    roots = find_connected_components(
        verify_candidates(join_lookup(probes, pivots, _BUCKET_KEYS))
    )
    remaining_pairs = _find_cross_component_candidates(
        with_component_root(probes, roots, "node"),
        with_component_root(indexed, roots, "node"),
        threshold,
    )
    roots = find_connected_components(roots.union(verify_candidates(remaining_pairs)))

    components = with_component_root(
        signature_sets.select("digest", "first_id", "node"), roots, "node"
    )
    classes = join_lookup(
        components,
        components.groupBy("root").agg(F.min("first_id").alias("class_id")),
        ["root"],
    )
    return join_lookup(
        doc_signatures, classes.select("digest", "class_id"), ["digest"]
    ).select("doc_id", "class_id")


def _build_prefix_postings(
    signature_sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Build the probe and index postings for prefix filtering (Xiao et al., 2008).

    Each set uses its probe prefix to find smaller sets, and is found by larger sets through its index prefix.
    Signatures are ordered rarest first. Those unique to one set sort first and can be omitted.
    """
    postings = signature_sets.select(
        "node", F.size("spots").alias("size"), F.explode("spots").alias("spot")
    )
    shared_postings = join_lookup(
        postings, postings.groupBy("spot").count().where("count > 1"), ["spot"]
    )
    # Upper bound on the overlap of two sets if this is their rarest shared signature.
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "spot")
    )
    overlap_ratio = F.col("overlap") / F.col("size") + _EPSILON
    prefixes = settle(
        shared_postings.select(
            "node", "size", "spot", max_overlap.alias("overlap")
        ).where(overlap_ratio >= threshold)
    )
    partition = length_partition(F.col("size"), threshold)
    probes = prefixes.withColumn(
        "partition", F.explode(F.array(partition - 1, partition))
    )
    return probes, prefixes.where(
        overlap_ratio >= 2 * threshold / (1 + threshold)
    ).withColumn("partition", partition)


def _find_cross_component_candidates(
    probes: DataFrame, indexed: DataFrame, threshold: float
) -> DataFrame:
    """Return unconnected pairs that could still reach ``threshold``. Pairs within a component are never generated.

    Each set is checked against the size and overlap bounds of each other component before being joined to its members.
    """
    renames = {name: f"other_{name}" for name in ("size", "overlap", "root")}
    indexed = indexed.withColumnsRenamed({"node": "other", **renames})
    group_keys = [*_BUCKET_KEYS, "other_root"]
    component_bounds = indexed.groupBy(group_keys).agg(
        F.min("other_size"), F.max("other_overlap")
    )
    min_overlap = (
        threshold
        / (1 + threshold)
        * (F.col("size") + F.col("other_size"))
        * (1 - _EPSILON)
    )
    may_match = (F.col("other_size") <= F.col("size")) & (
        F.least("overlap", "other_overlap") >= min_overlap
    )
    is_cross_component = F.col("root") != F.col("other_root")
    candidates = join_lookup(
        probes,
        component_bounds.toDF(*group_keys, "other_size", "other_overlap"),
        _BUCKET_KEYS,
        where=is_cross_component & may_match,
    )
    return join_lookup(
        candidates.drop("other_size", "other_overlap"),
        indexed,
        group_keys,
        where=may_match,
    )
