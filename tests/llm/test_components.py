import random

from pitlake.llm.components import find_connected_components
from tests.llm.corpus import components
from tests.support import assert_rows, create_df


def test_matches_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = {
        *zip(path, path[1:], strict=False),
        *((70, leaf) for leaf in range(40, 100)),
        (150, 150),
    }
    edges |= {(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)}
    groups = components(200, lambda u, v: (u, v) in edges or (v, u) in edges)
    expected = [
        (node, min(group)) for node, group in enumerate(groups) if node != min(group)
    ]
    assert_rows(
        find_connected_components(
            create_df(spark, [*edges, *edges], "a bigint, b bigint")
        ),
        expected,
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert_rows(
        find_connected_components(create_df(spark, [], "a bigint, b bigint")), []
    )
