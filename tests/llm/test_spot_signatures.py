import random

import pytest
from pyspark.sql import functions as F

from pitlake.llm.spot_signatures import (
    ANCHORS,
    pruned_jaccard,
    spot_duplicate_classes,
    spot_signatures,
)
from tests.llm.corpus import (
    components,
    edge_case_rows,
    generate_text,
    perturb_text,
    smallest_id,
    create_text_df,
    with_colliding_columns,
)
from tests.support import assert_rows, create_df, physical_plan, rows_of


def reference_signatures(text, chain_length=4, distance=1):
    words = text.lower().split()
    return {
        (
            word,
            *[token for token in words[position:] if token not in ANCHORS][
                distance - 1 :: distance
            ][:chain_length],
        )
        for position, word in enumerate(words)
        if word in ANCHORS
    } or {tuple(words)}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_chains_skip_stopwords_and_respect_distance(spark):
    signatures = spot_signatures(
        F.lit("At THE rally, to kick off a campaign"),
        {"the", "to", "a"},
        chain=2,
        distance=2,
    )
    chains = [("the", "kick", "campaign"), ("to", "off"), ("a",)]
    expected = F.sort_array(
        F.array(*(F.xxhash64(*map(F.lit, chain)) for chain in chains))
    )
    assert_rows(spark.range(1).select(signatures == expected), [(True,)])


@pytest.mark.parametrize(("chain", "distance", "threshold"), [(4, 1, 0.0), (2, 3, 0.6)])
def test_jaccard_similarity_matches_set_reference(spark, chain, distance, threshold):
    pairs = [
        (generate_text(n), perturb_text(generate_text(n, 60 - n), n, n % 4))
        for n in range(40)
    ] + [("no anchor", "none either")]
    left, right = (
        spot_signatures(F.col(column), chain=chain, distance=distance)
        for column in "ab"
    )
    pairs_df = create_df(spark, pairs, "a string, b string").repartition(2)
    similarity_df = pairs_df.select("*", pruned_jaccard(left, right, threshold))
    exact = [
        jaccard(*(reference_signatures(text, chain, distance) for text in pair))
        for pair in pairs
    ]
    assert_rows(
        similarity_df,
        [
            (*pair, value * (value >= threshold))
            for pair, value in zip(pairs, exact, strict=True)
        ],
    )
    assert "Python" not in physical_plan(similarity_df)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_duplicate_classes_match_all_pairs_reference(spark, threshold):
    rng, texts = random.Random(6), []
    for seed in range(12):
        text = generate_text(seed, rng.randrange(20, 200))
        for step in range(8):
            text = f"{perturb_text(text, (seed, step), rng.randrange(4))} {generate_text((seed, step), rng.randrange(25))}"
            texts.append(f"{generate_text('banner', 12)} {text}")
    texts += [perturb_text(generate_text("hot", 200), n) for n in range(40)] + [
        generate_text("copied")
    ] * 10
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts, strict=True))
    signatures = [reference_signatures(text) for text in texts]
    groups = components(
        len(rows), lambda i, j: jaccard(signatures[i], signatures[j]) >= threshold
    )
    expected = [
        (doc_id, smallest_id(rows, group))
        for (doc_id, _), group in zip(rows, groups, strict=True)
    ]
    assert_rows(
        spot_duplicate_classes(create_text_df(spark, rows), threshold), expected
    )


def test_handles_edge_case_rows(spark):
    classes = rows_of(
        spot_duplicate_classes(
            with_colliding_columns(create_text_df(spark, edge_case_rows()))
        )
    )
    assert len(classes) == len(edge_case_rows())
    expected_duplicates = {
        (2, 1),
        (None, 1),
        (2**63 - 2, -(2**63)),
        (None, 3),
        (4, 3),
        (5, 3),
    }
    assert {
        (doc_id, canonical_id)
        for doc_id, canonical_id in classes
        if doc_id != canonical_id
    } == expected_duplicates
    assert_rows(spot_duplicate_classes(create_text_df(spark, [])), [])
