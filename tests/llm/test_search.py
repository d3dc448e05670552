"""Check that branch-and-bound search exactly matches brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from mudcast.llm.search import ColumnShard, quantise, top_inner_products
from tests.llm import brute_force
from tests.llm.texts import normalise_row_order

WHOLE = "vec_id long, embedding array<long>"
REAL = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("scale", [1, 10**6], ids=["small", "beyond doubles"])
def test_clustered_vectors_with_ties_across_many_tiles(frame, scale):
    rng = np.random.default_rng(3)
    centroids = rng.integers(-300, 300, (25, 11)) // np.arange(1, 12)
    vectors = centroids[rng.integers(25, size=1500)] * scale + rng.integers(
        -1, 2, (1500, 11)
    )
    rows = list(enumerate([*vectors.tolist(), *200 * [vectors[0].tolist()], 11 * [0]]))
    actual_df = top_inner_products(
        frame(rows[::20], WHOLE),
        frame(rows, WHOLE),
        3,
        block_dimensions=2,
        tile_values=5000,
    )
    assert normalise_row_order(actual_df) == normalise_row_order(
        brute_force.top_inner_products(rows[::20], rows, 3)
    )


def test_pruning_reduces_multiplications_on_sample_data(sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    columns = np.floor(1024 * np.array(table["embedding"].to_pylist())).T
    shard = ColumnShard(ids, columns, 4)
    rows = list(zip(ids.tolist(), columns.T.tolist()))
    actual = zip(*shard.top(ids[::100], columns[:, ::100], 10))
    expected = brute_force.top_inner_products(rows[::100], rows, 10)
    assert sorted(actual) == sorted(
        (query_id, neighbour_id, score) for query_id, _, neighbour_id, score in expected
    )
    assert (
        shard.compacted > 0 and shard.products < 0.95 * len(ids[::100]) * columns.size
    )


def test_skips_invalid_vectors_and_pads_short_vectors(frame):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.25, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf, 0.0]),
        (None, [1.0]),
    ]
    df = frame(valid_rows + invalid_rows, REAL).selectExpr(
        "*", "1 AS score", "2 AS id", "3 AS row"
    )
    expected = brute_force.top_inner_products(dict(valid_rows).items(), valid_rows, 10)
    assert normalise_row_order(top_inner_products(df, df)) == normalise_row_order(
        (*row[:3], row[3] + 0.0) for row in expected
    )
    assert (
        top_inner_products(df.limit(0), df)
        .union(top_inner_products(df, df.limit(0)))
        .isEmpty()
    )


def test_quantise_rounds_down(frame):
    df = frame([(1, [0.9999, -0.0001, math.nan, -math.inf, 1e30, None])], REAL)
    assert df.select(quantise("embedding", 1024)).first()[0] == [
        1023,
        -1,
        None,
        None,
        None,
        None,
    ]
