"""Tests for hash forest nearest-neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from fitloom.llm import neighbours
from fitloom.llm.hash_forest import HashForest
from fitloom.llm.neighbours import ForestIndex
from fitloom.sources.tables import create_dataframe
from tests.helpers import assert_same_rows


def _make_vectors_df(spark, rows):
    vectors_df = create_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return vectors_df.selectExpr(
        "*", "'extra' AS shard", "'extra' AS score", "'extra' AS width"
    )


def _make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 24))[np.arange(n_rows) % 40] + 0.3 * rng.normal(
        size=(n_rows, 24)
    )


def _brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return rows


def test_row_becomes_candidate_exactly_at_reported_effort():
    vectors = _make_clustered_vectors(512)
    forest = HashForest(vectors, n_trees=8, seed=0)
    efforts = forest.effort_to_reach(vectors[0], np.arange(len(vectors)))
    for effort in np.unique(efforts):
        (candidates,) = forest.candidates(vectors[:1], effort, at_least=1)
        assert candidates.tolist() == np.flatnonzero(efforts <= effort).tolist()


def test_clustered_vectors_have_high_recall_with_few_candidates():
    vectors = _make_clustered_vectors(8000)
    candidates = list(
        HashForest(vectors, n_trees=64, seed=0).candidates(
            vectors[:40], effort=0.08, at_least=11
        )
    )

    assert (
        np.mean(
            [
                vec_id in candidates[query]
                for query, _, vec_id, _ in _brute_force_knn(vectors, range(40), 10)
            ]
        )
        > 0.9
    )
    assert np.mean(list(map(len, candidates))) < 0.15 * len(vectors)


@pytest.mark.parametrize("kind", ["uniform", "uneven lengths", "a third are copies"])
def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32))
    if kind == "uneven lengths":
        vectors = (vectors + 0.5) * rng.lognormal(size=(6000, 1))
    elif kind == "a third are copies":
        vectors[::3] = vectors[0]
    vectors_df = _make_vectors_df(spark, enumerate(vectors.tolist()))
    expected = _brute_force_knn(vectors, range(0, 6000, 40), 10)
    index = ForestIndex.over(vectors_df, n_trees=32, shard_rows=2500)
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    results = defaultdict(list)
    for query_id, _, vec_id, score in sorted(
        index.search(queries_df, k=10, sample_queries=50).collect()
    ):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        results[query_id].append((-score, vec_id))

    assert all(len(hits) == 10 and hits == sorted(hits) for hits in results.values())
    assert (
        np.mean(
            [
                vec_id in dict(map(reversed, results[query_id]))
                for query_id, _, vec_id, _ in expected
            ]
        )
        >= 0.9
    )
    assert_same_rows(index.search_exactly(queries_df, k=10), expected)


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [0.5, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1e300, 0.0]),
    ]
    vectors_df = _make_vectors_df(
        spark,
        [
            *rows,
            (3, [1.5, 0.0]),
            (None, [9.0, 9.0]),
            (5, [9.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    result_df = ForestIndex.over(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), k=20
    )

    assert_same_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -0.5e300)])
    assert ForestIndex.over(vectors_df.limit(0)).search(vectors_df, k=2).count() == 0
    assert ForestIndex.over(vectors_df).search(vectors_df.limit(0), k=2).count() == 0
