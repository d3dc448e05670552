"""Compare multi-probe LSH with brute-force scoring of every pair."""

import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from mudcast.llm import queries
from mudcast.llm.neighbours import NeighbourIndex, ProbePlan
from mudcast.llm.stable_hashing import HashTable, generate_perturbation_sets
from mudcast.llm.tiles import map_tiles
from tests.llm import brute_force
from tests.llm.texts import normalise_row_order

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def verify_and_compute_recall(results, query_rows, corpus_rows, k):
    """Assert that the scores and their ranking are correct, then return recall@k."""
    results, vectors, hits = sorted(results.collect()), dict(corpus_rows), 0
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id, vector in query_rows:
        neighbours, scores = [
            row for row in results if row.query_id == query_id
        ], np.cumsum(matrix * vector, axis=1)[:, -1]
        exact = sorted(
            (-score, vec_id)
            for score, vec_id in zip(scores.tolist(), ids.tolist())
            if vec_id != query_id
        )
        actual = [(-row.score, row.vec_id) for row in neighbours]
        assert [row.rank for row in neighbours] == list(
            range(1, k + 1)
        ) and actual == sorted(set(actual) & set(exact))
        hits += len(set(actual) & set(exact[:k]))
    return hits / len(results)


def test_buckets_are_probed_in_ascending_order_of_boundary_distance():
    table = HashTable.drawn(6, 4, np.random.default_rng(1))
    point = np.random.default_rng(2).normal(size=(1, 6))
    slots, fractions = np.divmod(point[0] @ table.lines.T + table.offsets, 1)
    perturbations = sorted(
        product([-1, 0, 1], repeat=4),
        key=lambda delta: np.abs(delta) @ (np.maximum(delta, 0) - fractions) ** 2,
    )
    bucket_centres = np.linalg.lstsq(
        table.lines, (slots + perturbations + 0.5 - table.offsets).T
    )[0].T
    assert (
        table.probes(point, generate_perturbation_sets(4, 1000), 1000)[0].tolist()
        == table.buckets(bucket_centres).tolist()
    )


def test_high_recall_with_few_candidates_on_clustered_vectors_of_unequal_norms(frame):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 24))[rng.integers(200, size=6000)] + rng.normal(
        0, 0.15, (6000, 24)
    )
    vectors *= rng.uniform(0.9, 1, (6000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    rows = list(enumerate(vectors.tolist()))
    index = NeighbourIndex(frame(rows, VECTOR_SCHEMA), k=10)
    queries_df = frame(rows[::20], VECTOR_SCHEMA)
    plan = index.plan(queries_df, sample=100)
    assert plan.probes > 1 and plan.scored < len(rows) / 10
    assert (
        verify_and_compute_recall(index.search(queries_df, plan), rows[::20], rows, 10)
        >= 0.9
    )


def test_tiled_search_handles_duplicates_skewed_buckets_and_outliers(frame):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 8))
    vectors[:500], vectors[500:1000], vectors[-1] = (
        vectors[0],
        vectors[1] + vectors[500:1000] / 1000,
        vectors[-1] * 1e6,
    )
    rows = list(enumerate(vectors.tolist()))
    actual = NeighbourIndex(
        frame(rows, VECTOR_SCHEMA), k=5, tables=3, tile_values=1000
    ).search(frame(rows[::10], VECTOR_SCHEMA))
    assert verify_and_compute_recall(actual, rows[::10], rows, 5) >= 0.9


def test_search_expands_when_candidates_are_too_few_and_ignores_invalid_rows(frame):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, [0.5]), (4, [-1.0, 0.25, 9.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [0.0]),
        (10, []),
        (None, [1.0]),
    ]
    df = frame(
        [*valid_rows, *invalid_rows, valid_rows[0], (1, [3.0])], VECTOR_SCHEMA
    ).selectExpr("*", "1 AS score", "2 AS id")
    index = NeighbourIndex(df, tables=1)
    expected = brute_force.top_inner_products(valid_rows, valid_rows, 20)
    assert normalise_row_order(
        index.search(df, ProbePlan(hashes=7, probes=1))
    ) == normalise_row_order(expected)
    assert (
        index.search(df.limit(0))
        .union(NeighbourIndex(df.limit(0), tables=1).search(df))
        .isEmpty()
    )


def test_recall_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    query_rows = [row for row in rows if row[0] % 20 == 0]
    assert (
        verify_and_compute_recall(
            queries.approximate_neighbours(spark, sample_dir), query_rows, rows, 20
        )
        >= 0.9
    )


def test_skewed_join_key_is_split_into_small_tiles_covering_each_pair_once(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")
        for size in (900, 3000)
    )

    def count_tile_rows(left_rows, right_rows):
        return {"ours": [len(left_rows)], "theirs": [len(right_rows)]}

    tiles = map_tiles(
        left_df, right_df, "key", 100, count_tile_rows, "ours long, theirs long"
    ).collect()
    assert (
        sum(n_left * n_right for n_left, n_right in tiles)
        == left_df.join(right_df, "key").count()
    )
    assert max(map(max, tiles)) == pytest.approx(100, abs=40)
