import numpy as np
import pytest

from shelfcast.llm import permutation_index
from shelfcast.llm.permutation_index import PermutationIndex, footrule_distances
from shelfcast.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import NAN, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def create_vectors_df(spark, matrix):
    return create_small_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def cosine_similarities(matrix, query_id):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.where(
        np.arange(len(normalized)) == query_id,
        -np.inf,
        (normalized * normalized[query_id]).sum(axis=1),
    )


@pytest.mark.parametrize("spread", [0, 3], ids=["without structure", "clustered"])
def test_recall_and_scores_against_brute_force(spark, spread):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 48)) + spread * rng.normal(size=(30, 48)).repeat(
        200, 0
    )
    vectors_df = create_vectors_df(spark, matrix * rng.uniform(0.1, 9, (6000, 1)))
    index = PermutationIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    neighbours_df = index.search(queries_df, 5)

    exact_scores = {
        query_id: cosine_similarities(matrix, query_id)
        for query_id in range(0, 6000, 50)
    }
    rows = neighbours_df.collect()
    recall = np.mean(
        [row.vec_id in np.argsort(-exact_scores[row.query_id])[:5] for row in rows]
    )
    assert len(rows) == 600 and recall >= 0.9
    assert index.recall(queries_df, neighbours_df, 5) == pytest.approx(recall)
    assert [r.score for r in rows] == pytest.approx(
        [exact_scores[r.query_id][r.vec_id] for r in rows], 1e-12
    )


def test_duplicate_vectors_across_blocks_break_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 1)
    matrix = np.random.default_rng(2).normal(size=(1500, 7))
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, matrix)
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IN (3, 900)"), 3
    )
    expected = [(3, 1, 0), (3, 2, 6), (3, 3, 9), (900, 1, 0), (900, 2, 3), (900, 3, 6)]
    assert collect_sorted_tuples(neighbours_df.drop("score")) == expected


def test_float_near_duplicates_across_blocks_are_scored_in_double_precision(
    spark, monkeypatch
):
    monkeypatch.setattr(permutation_index, "BLOCK_ENTRIES", 100)
    matrix = np.random.default_rng(5).normal(size=(900, 7)).astype(np.float32)
    matrix[::3] = matrix[0] + matrix[::3] / 100
    vectors_df = create_vectors_df(spark, matrix).selectExpr(
        "vec_id", "cast(embedding AS array<float>)"
    )
    neighbours_df = PermutationIndex.build(vectors_df, pivots=8).search(
        vectors_df.filter("vec_id = 3"), 3, 1
    )
    exact_scores = cosine_similarities(matrix.astype(float), 3)
    top_ids = np.argsort(-exact_scores)[:3].tolist()
    expected = [
        (3, rank + 1, n, pytest.approx(exact_scores[n], 1e-14))
        for rank, n in enumerate(top_ids)
    ]
    assert collect_sorted_tuples(neighbours_df) == expected


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = with_conflicting_columns(create_small_df(spark, rows, VECTORS_SCHEMA))
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2)"), 5
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1.0),
    ]


def test_search_returns_k_neighbours_for_outliers(spark):
    rng = np.random.default_rng(3)
    cluster = np.eye(16)[0] + 0.01 * rng.normal(size=(600, 16))
    vectors_df = create_vectors_df(
        spark, np.vstack([cluster, -np.eye(16)[:1] + 0.3 * np.eye(16)[1:5]])
    )
    neighbours_df = PermutationIndex.build(vectors_df, pivots=8, postings=1).search(
        vectors_df, 5, reach=0.5
    )
    assert neighbours_df.count() == 5 * 604


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_small_df(spark, rows, VECTORS_SCHEMA)
    assert PermutationIndex.build(vectors_df).search(vectors_df, 5).collect() == []


def test_tuning_depths_match_neighbour_ranks_in_posting_lists(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK_ENTRIES", 16)
    vectors_df = create_vectors_df(
        spark, np.random.default_rng(6).normal(size=(300, 5))
    )
    index = PermutationIndex.build(vectors_df, pivots=12, order_length=6, postings=2)
    permutations = np.array([row.order for row in index.entries.collect()])
    query_indices = np.array([0, 0, 1])
    distances = footrule_distances(permutations[:2], permutations)

    def expected_depth(query_idx, neighbour_idx, pivot):
        posting_distances = distances[
            query_idx, (permutations[:, :2] == pivot).any(axis=1)
        ]
        return np.mean(posting_distances <= distances[query_idx, neighbour_idx])

    expected = [
        [expected_depth(q, n, pivot) for pivot in permutations[n, :2]]
        for n, q in enumerate(query_indices, 5)
    ]
    np.testing.assert_allclose(
        index._depths(permutations[:2], query_indices, permutations[5:8]), expected
    )


def test_search_handles_duplicate_ids_and_vectors_without_broadcast(
    spark, no_broadcast
):
    rows = [*((n, [1.0, 0.0]) for n in range(1, 30)), (0, [-1.0, 0.0]), (0, [2.0, 0.0])]
    vectors_df = create_small_df(spark, rows, VECTORS_SCHEMA)
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1"), 3
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 0, 1.0),
        (1, 2, 2, 1.0),
        (1, 3, 3, 1.0),
    ]


def test_footrule_distances_match_definition():
    permutations = np.random.default_rng(4).permuted(
        np.tile(np.arange(12), (9, 1)), axis=1
    )
    ranks = np.minimum(np.argsort(permutations, axis=1), 5)
    expected = np.abs(ranks[:3, None] - ranks).sum(axis=2)
    assert (
        footrule_distances(permutations[:3, :5], permutations[:, :5]).tolist()
        == expected.tolist()
    )
