import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.embedding_dedup import GraphSearchConfig, link_embeddings
from spokehouse.llm.vamana import build_graph, greedy_search, range_search, robust_prune
from tests.llm.brute_force import cosine_links
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
)


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
        ),
    )


def normalize_vectors(vectors):
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def generate_near_duplicate_vectors(rng, num_pairs, cluster_size):
    """Generate vector pairs with similarities around the threshold, plus a dense cluster to overflow a shard."""
    originals = normalize_vectors(rng.normal(size=(num_pairs, 64)))
    perturbed = originals + rng.uniform(0.2, 0.45, (num_pairs, 1)) * normalize_vectors(
        rng.normal(size=(num_pairs, 64))
    )
    cluster = originals[0] + 0.1 * normalize_vectors(
        rng.normal(size=(cluster_size, 64))
    )
    return [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(np.vstack([originals, 3 * perturbed, cluster]))
    ]


def test_robust_prune_drops_occluded_candidate():
    points = np.float32(
        [[np.cos(angle), np.sin(angle)] for angle in (0, 0.1, 0.15, -0.2)]
    )
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, -1, 1]]), 3
    ).tolist() == [[1, 3, -1]]


def test_greedy_search_finds_nearest_neighbor_without_full_scan():
    rng = np.random.default_rng(0)
    points = normalize_vectors(rng.normal(size=(3000, 8)))
    queries = normalize_vectors(rng.normal(size=(200, 8)))
    similarities = greedy_search(points, build_graph(points, 16, 24), queries, 24)
    assert (
        np.mean(similarities.argmax(axis=1) == (queries @ points.T).argmax(axis=1))
        >= 0.98
    )
    assert np.isfinite(similarities).mean() < 0.15


@pytest.mark.parametrize("seed", range(3))
def test_range_search_maintains_recall_with_large_cluster(seed):
    rng = np.random.default_rng(seed)
    points = normalize_vectors(
        rng.permutation(
            [vector for _, vector, _ in generate_near_duplicate_vectors(rng, 400, 1000)]
        )
    )
    matches = range_search(
        points, build_graph(points, 24, 32), points, np.arange(len(points)), 32, 0.93
    )
    assert (
        np.mean(np.bincount(matches[0]) == (points @ points.T >= 0.93).sum(axis=1))
        >= 0.99
    )


def test_cross_shard_recall_without_false_positives(spark):
    rows = generate_near_duplicate_vectors(np.random.default_rng(1), 1500, 700)
    actual = collect_by_id(
        link_embeddings(
            embeddings(spark, rows), search=GraphSearchConfig(shard_size=250)
        ),
        "vec_id",
    )
    expected = cosine_links(rows, 0.93)
    assert all(actual[vec_id].n_links <= n_links for vec_id, n_links, _ in expected)
    for subset in (expected[1:1500], expected[3000:]):
        assert sum(actual[vec_id].n_links for vec_id, _, _ in subset) >= 0.9 * sum(
            n_links for _, n_links, _ in subset
        )
    assert {actual[vec_id].component_id for vec_id, _, _ in expected[3000:]} == {0}


def test_low_audited_recall_retries_with_wider_search(spark):
    vectors_df = embeddings(
        spark, generate_near_duplicate_vectors(np.random.default_rng(2), 400, 0)
    )
    narrow_config = GraphSearchConfig(degree=6, beam=6)
    with pytest.raises(RuntimeError, match="audited links"):
        link_embeddings(vectors_df, search=narrow_config, min_recall=0.85, attempts=1)
    assert (
        link_embeddings(vectors_df, search=narrow_config, min_recall=0.85)
        .first()
        .audited_recall
        >= 0.85
    )


def test_handles_edge_case_rows(spark):
    same_group_rows = [
        (1, [1, 0, 0], 0),
        (1, [1, 0, 0], 0),
        (2, [1e30, 1e29, 0], 0),
        (None, [1, 0.45, 0], 0),
        (2, [0, 1, 0], 0),
    ]
    other_group_rows = [
        (3, [1, 0, 0], 1),
        (4, [1, 0], 0),
        (5, [1, 0, 0], None),
        (6, [1, 0, 0], None),
        (None, None, None),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, float("nan"), 0],
        [float("inf"), 0, 0],
    ] * 2
    rows = (
        same_group_rows
        + other_group_rows
        + [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    )
    result_df = link_embeddings(embeddings(spark, rows), keep=["vec_id", "kept"])
    expected = [(*row, row[0] == row[2]) for row in cosine_links(rows, 0.93)]
    assert_same_rows(result_df.drop("audited_recall"), expected)


def test_handles_empty_input(spark):
    assert link_embeddings(embeddings(spark, [])).isEmpty()
