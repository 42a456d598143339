import random

import pytest
import xxhash

from pitlake.llm import queries
from pitlake.llm.components import find_connected_components
from pitlake.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_components,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    components,
    edge_case_rows,
    generate_text,
    perturb_text,
    smallest_id,
    create_text_df,
    with_colliding_columns,
    write_documents,
)
from tests.support import assert_rows, create_df


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def flip_random_bits(value, rng, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_query_matches_all_pairs_reference(spark, tmp_path):
    texts = [perturb_text(generate_text(n % 8, 400), n, n % 5) for n in range(80)] + [
        "a b",
        "A  B",
        "a b c d e",
        "a b c d a b c d",
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprints[n]:016x}", smallest_id(rows, groups[n]))
        for n, (doc_id, _) in enumerate(rows)
    ]
    assert_rows(
        queries.simhash_duplicates(spark, write_documents(tmp_path, rows)), expected
    )


@pytest.mark.parametrize(
    ("radius", "bucket_rows", "tile_rows"),
    [(4, 4_096, 1_024), (4, 40, 5), (7, 100, 20)],
)
def test_tiling_preserves_connected_components(spark, radius, bucket_rows, tile_rows):
    rng, values = random.Random(radius), {0, 2**radius - 1, 2**64 - 1}
    for _ in range(150):
        centre = rng.getrandbits(64)
        values |= {
            centre,
            flip_random_bits(centre, rng, rng.choice([radius, radius + 1])),
        }
    values |= {
        flip_random_bits(centre, rng, rng.randrange(radius + 3)) for _ in range(150)
    }
    signed = [value - (value >> 63 << 64) for value in values]
    groups = components(
        len(signed),
        lambda i, j: ((signed[i] ^ signed[j]) % 2**64).bit_count() <= radius,
    )
    expected = [
        (value, min(signed[member] for member in group))
        for value, group in zip(signed, groups, strict=True)
    ]
    fingerprints_df = create_df(
        spark, [[value] for value in signed], "fingerprint bigint"
    )
    edges_df = find_near_duplicate_edges(
        fingerprints_df, radius, bucket_rows, tile_rows
    )
    assert_rows(
        find_connected_components(edges_df),
        [(value, root) for value, root in expected if value != root],
    )


@pytest.mark.parametrize(("count", "ways"), [(10, 5), (10**9, 15), (10**11, 35)])
def test_similar_fingerprints_share_a_bucket_at_any_scale(count, ways):
    rng = random.Random(18)
    masks = bucket_masks(4, count)
    assert len(masks) == ways and all(-(2**63) <= mask < 2**63 for mask in masks)
    for differing_bits in (flip_random_bits(0, rng, 4) for _ in range(3_000)):
        assert any(not mask & differing_bits for mask in masks)


def test_keeps_one_row_per_duplicate_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(create_text_df(spark, edge_case_rows()))
    )
    assert_colliding_columns_preserved(deduplicated_df)
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [edge_case_rows()[n] for n in (0, 2, 4, 7, 9, 12, 13, 14, 15)],
    )


def test_handles_empty_input(spark):
    assert_rows(simhash_components(create_text_df(spark, [])), [])
