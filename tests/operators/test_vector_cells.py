import numpy as np
import pytest

from pitlake.operators import vector_cells
from pitlake.operators.vector_neighbors import approximate_neighbors, plan_probes
from pitlake.operators.vector_search import VectorSearch, knn_search
from pitlake.plans.knowledge import inputs, queries
from pitlake.plans.knowledge.cell_index import CellIndex
from tests.support import assert_rows, create_df, rows_of, stopping_at

SCHEMA = "vec_id bigint, label int, embedding array<float>"


@pytest.fixture(scope="module")
def vectors(spark):
    """Generate loosely clustered vectors in which a third of the rows duplicate a single vector."""
    rng = np.random.default_rng(6)
    points = rng.normal(size=(12, 16))[rng.integers(12, size=900)] + rng.normal(
        scale=0.7, size=(900, 16)
    )
    points[::3] = points[0]
    labels = [7, 8, 8, *rng.choice([1, 1, 2, None], 897)]
    return create_df(
        spark, zip(range(900), labels, points.tolist(), strict=True), SCHEMA
    )


def normalize_vectors(vectors_df):
    rows = rows_of(vectors_df.select("vec_id", "label", "embedding"))
    return {
        key: (label, np.array(vector) / np.linalg.norm(vector))
        for key, label, vector in rows
    }


def assert_valid_cells(assignments_df, vectors_df, num_cells):
    normalized = normalize_vectors(vectors_df)
    rows = rows_of(assignments_df.select("vec_id", "cell_id", "distance"))
    assert sorted(key for key, _, _ in rows) == sorted(normalized)
    points = np.array([normalized[key][1] for key, _, _ in rows])
    cell_ids = np.array([cell for _, cell, _ in rows])
    assert set(cell_ids) == set(range(num_cells))
    distances = np.linalg.norm(
        points[:, None]
        - [points[cell_ids == cell].mean(axis=0) for cell in range(num_cells)],
        axis=2,
    )
    assert [distance for _, _, distance in rows] == pytest.approx(
        distances[np.arange(len(cell_ids)), cell_ids], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == cell_ids) >= 0.95
    assert len(
        {(*point, cell) for point, cell in zip(points, cell_ids, strict=True)}
    ) == len(set(map(tuple, points)))


def assert_valid_neighbors(hits_df, vectors_df, k):
    normalized = normalize_vectors(vectors_df)
    hits_by_key = {}
    in_top_k = []
    for key, rank, neighbor, score in rows_of(hits_df):
        hits_by_key.setdefault(key, []).append((rank, -score, neighbor))
    for key, (label, point) in normalized.items():
        exact_scores = {
            other: point @ vector
            for other, (other_label, vector) in normalized.items()
            if other != key and label in (None, other_label)
        }
        ranks, scores, neighbors = (
            zip(*hits_by_key[key], strict=True) if key in hits_by_key else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(k, len(exact_scores)) + 1))
        assert sorted(set(zip(scores, neighbors, strict=True))) == list(
            zip(scores, neighbors, strict=True)
        )
        assert [-exact_scores[neighbor] for neighbor in neighbors] == pytest.approx(
            scores, abs=1e-9
        )
        in_top_k += [
            -score >= sorted(exact_scores.values())[-len(ranks)] - 1e-6
            for score in scores
        ]
    assert np.mean(in_top_k) >= 0.8


def test_cell_assignment_with_many_duplicate_vectors(lake, vectors):
    assert_valid_cells(CellIndex(lake, "test").build(vectors, 16), vectors, 16)


def test_cell_assignment_on_embeddings_table(spark, lake, awkward_dir):
    assignments_df = queries.build_vector_index(spark, awkward_dir, lake.root, cells=8)
    assert_valid_cells(assignments_df, inputs.vectors(spark, awkward_dir, 64), 8)
    assert lake.read("index.embeddings_centres").count() == 8


def test_cell_count_is_capped_at_distinct_unit_vectors(spark, lake):
    vectors_df = create_df(
        spark, [(1, 1, [1.0, 0.0]), (2, 1, [2.0, 0.0]), (3, 1, [0.0, 1.0])], SCHEMA
    )
    assert_valid_cells(CellIndex(lake, "test").build(vectors_df, 16), vectors_df, 2)


def test_scaled_vectors_are_assigned_to_same_cell(spark, lake):
    points = np.random.default_rng(8).normal(size=(3, 64))
    scaled_df = create_df(
        spark,
        [(key, 1, (points[key % 3] * (1 + key / 7)).tolist()) for key in range(30)],
        SCHEMA,
    )
    cells_df = (
        CellIndex(lake, "test")
        .build(scaled_df, 16)
        .selectExpr("vec_id % 3 AS kind", "cell_id")
        .distinct()
    )
    assert_rows(cells_df.select("cell_id"), [(0,), (1,), (2,)])


def test_build_raises_when_clustering_does_not_converge(lake, vectors, monkeypatch):
    monkeypatch.setattr(vector_cells, "MAX_PASSES", 1)
    monkeypatch.setattr(vector_cells, "SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="did not settle"):
        CellIndex(lake, "test").build(vectors, 4)


def test_approximate_neighbors_with_many_duplicate_vectors(vectors):
    assert_valid_neighbors(
        approximate_neighbors(vectors, "vec_id", "label", 5, 16), vectors, 5
    )


def test_rare_label_maintains_recall_under_label_skew(spark):
    rng = np.random.default_rng(7)
    clustered = rng.normal(size=(40, 32))[rng.integers(40, size=1_200)] + rng.normal(
        scale=0.2, size=(1_200, 32)
    )
    points = np.vstack(
        [
            clustered,
            rng.normal(size=(60, 32)),
            rng.normal(size=(300, 32)) * np.geomspace(1, 0.01, 32),
        ]
    )
    vectors_df = create_df(
        spark,
        zip(
            range(1_560),
            [1] * 1_200 + [2] * 60 + [3] * 300,
            points.tolist(),
            strict=True,
        ),
        SCHEMA,
    )
    hits_df = spark.createDataFrame(
        approximate_neighbors(vectors_df, "vec_id", "label", 5, 32).toArrow()
    )
    for label in (1, 2, 3):
        label_df = vectors_df.where(vectors_df.label == label)
        assert_valid_neighbors(
            hits_df.join(label_df, "vec_id", "left_semi"), label_df, 5
        )


def test_compared_pair_fraction_decreases_with_table_size(spark):
    def compute_pair_fraction(num_rows):
        points = np.random.default_rng(num_rows).normal(size=(num_rows, 12)).tolist()
        vectors_df = create_df(
            spark, [(key, 1, point) for key, point in enumerate(points)], SCHEMA
        )
        probes_df, items_df = plan_probes(
            vectors_df, "label", VectorSearch(["vec_id"], "neighbor_id", 5), 12
        )
        cell_sizes = dict(rows_of(items_df.groupBy("cell_id").count()))
        return (
            sum(
                count * cell_sizes[cell]
                for cell, count in rows_of(probes_df.groupBy("cell_id").count())
            )
            / num_rows**2
        )

    assert (
        compute_pair_fraction(200)
        > 1.5 * compute_pair_fraction(2_000)
        > 1.5**2 * compute_pair_fraction(20_000)
    )


def test_approximate_neighbors_on_embeddings_table(spark, awkward_dir):
    valid_df = inputs.vectors(spark, awkward_dir, 64)
    assert (
        valid_df.count()
        == spark.read.parquet(f"{awkward_dir}/embeddings.parquet").count() - 7
    )
    assert_valid_neighbors(
        queries.approximate_vector_search(spark, awkward_dir), valid_df, 5
    )


def test_persisted_index_has_high_recall_on_unseen_vectors(lake, vectors):
    index = CellIndex(lake, "test")
    config = VectorSearch(["query"], "vec_id", 5)
    index.build(vectors.where("vec_id >= 100"), 12)
    holdout_df = vectors.where("vec_id < 100").withColumnRenamed("vec_id", "query")
    approximate_hits = set(
        rows_of(index.search(holdout_df, config).select("query", "vec_id"))
    )
    exact_hits = set(
        rows_of(
            knn_search(holdout_df, index.vectors.read(), config).select(
                "query", "vec_id"
            )
        )
    )
    assert len(approximate_hits) == len(exact_hits) == 500
    assert len(approximate_hits & exact_hits) >= 0.85 * len(exact_hits)


def test_search_rejects_partially_built_index(spark, lake):
    vectors_df = create_df(spark, [(1, 1, [1.0, 0.0]), (2, 1, [0.0, 1.0])], SCHEMA)
    index = CellIndex(lake, "test")
    config = VectorSearch(["query"], "vec_id", 1)
    queries_df = vectors_df.withColumnRenamed("vec_id", "query")
    index.build(vectors_df, 1)
    with stopping_at("index.test_vectors"):
        index.build(vectors_df, 2)
    with pytest.raises(RuntimeError, match="different builds"):
        index.search(queries_df, config)
    index.build(vectors_df, 2)
    assert_rows(
        index.search(queries_df, config, visited_cells=1).select("query", "vec_id"),
        [(1, 1), (2, 2)],
    )


def test_search_returns_exact_top_k_within_eight_nearest_cells(
    spark, lake, awkward_dir
):
    hits_df = queries.search_vector_index(spark, awkward_dir, lake.root)
    valid_df = inputs.vectors(spark, awkward_dir, 64)
    index_table = lake.table("index.embeddings_vectors")
    normalized = normalize_vectors(valid_df)
    cell_by_key = dict(rows_of(index_table.read().select("vec_id", "cell_id")))
    num_cells = int(
        np.ceil(len({tuple(point) for _, point in normalized.values()}) ** 0.5)
    )
    assert_valid_cells(index_table.read(), valid_df, num_cells)
    centroids = [
        np.mean(
            [normalized[key][1] for key in normalized if cell_by_key[key] == cell],
            axis=0,
        )
        for cell in range(num_cells)
    ]
    expected = []
    for key, (_, point) in normalized.items():
        probed_cells = np.argsort(
            np.linalg.norm(centroids - point, axis=1).round(6), kind="stable"
        )[:8].tolist()
        candidates = [
            other
            for other in normalized
            if other != key and cell_by_key[other] in probed_cells
        ]
        scores = {other: float(point @ normalized[other][1]) for other in candidates}
        top_k = sorted(scores, key=lambda other: (-round(scores[other], 6), other))[:5]
        expected += [
            (key, rank, cell_by_key[key], hit, cell_by_key[hit], scores[hit])
            for rank, hit in enumerate(top_k, 1)
        ]
    assert_rows(hits_df, expected)
    assert index_table.pointer.number == 1
