"""Exact top-k maximum inner product search, using branch and bound over a columnar layout.

Spark partitions the work into tiles, each pairing one block of queries with one shard of candidates. A task stores
its shard by dimension and accumulates scores a few dimensions at a time. The remaining dimensions can contribute at
most the product of the two residual norms, so candidates that cannot reach the k-th best score are pruned, and
later columns are read only for the rest. The bound tightens towards the last dimensions, so the dimension blocks
get narrower. Candidates are processed in batches, each pruned against the top scores from all previous batches.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from mudcast.llm.arrays import list_sizes, sizes_to_segment_ids, concat_ranges
from mudcast.llm.frames import ddl_to_arrow_schema, to_record_batch, quoted, materialize

QUERIES_PER_BATCH = 64
CANDIDATES_PER_BATCH = 1 << 11
# Compact the unpruned pairs once they make up at most this fraction of a batch's pairs.
COMPACTION_THRESHOLD = 1 / 4
ROUNDING_MARGIN = 1e-9


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if the result is not finite or overflows a long."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def _to_columnar(vectors: pa.Array, num_dims: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    sizes = list_sizes(vectors)
    columns = np.zeros((num_dims, len(vectors)), values.dtype)
    columns[concat_ranges(0, sizes), sizes_to_segment_ids(sizes)] = values
    return columns


def _compute_residual_norms(columns: np.ndarray, blocks: list[slice]) -> np.ndarray:
    """Return a matrix whose row ``b`` is each vector's norm over the dimensions after block ``b``; the last is zero."""
    squared_norms = [
        np.square(columns[block], dtype=float).sum(axis=0) for block in blocks
    ]
    return np.sqrt(
        np.cumsum([0 * squared_norms[0], *squared_norms[:0:-1]], axis=0)[::-1]
    )


class ColumnShard:
    """A shard of candidate vectors in columnar layout, with one row per dimension.

    Each block covers half of the remaining dimensions or ``width``, whichever is larger. ``products`` counts
    component multiplications, and ``compacted`` counts the blocks read only for unpruned pairs.
    """

    def __init__(self, ids: np.ndarray, columns: np.ndarray, width: int):
        self.ids = ids
        self.columns = columns
        self.blocks = []
        start = 0
        while start < len(columns):
            self.blocks.append(
                slice(
                    start,
                    start := min(
                        start + max(width, (len(columns) - start) // 2), len(columns)
                    ),
                )
            )
        self.remaining = _compute_residual_norms(columns, self.blocks)
        self.greatest_norm = math.sqrt(
            np.square(columns, dtype=float).sum(axis=0).max()
        )
        self.products = self.compacted = 0

    def _survivors(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        batch: slice,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and score of each pair in ``batch`` that meets its query's threshold."""
        block_iter = zip(
            self.blocks,
            _compute_residual_norms(queries, self.blocks),
            self.remaining[:, batch],
        )
        columns = self.columns[:, batch]
        is_active = query_ids[:, None] != self.ids[batch]
        partial_scores = 0
        for block, query_norms, candidate_norms in block_iter:
            partial_scores += queries[block].T @ columns[block]
            is_active &= (
                partial_scores + np.outer(query_norms, candidate_norms)
                >= thresholds[:, None]
            )
            self.products += is_active.size * (block.stop - block.start)
            if np.count_nonzero(is_active) <= COMPACTION_THRESHOLD * is_active.size:
                break
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(is_active), is_active.shape[1]
        )
        scores = partial_scores[query_idx, candidate_idx]
        for block, query_norms, candidate_norms in block_iter:
            scores += np.einsum(
                "dp,dp->p",
                queries[block][:, query_idx],
                columns[block][:, candidate_idx],
            )
            self.products += len(scores) * (block.stop - block.start)
            self.compacted += 1
            keep_mask = (
                scores + query_norms[query_idx] * candidate_norms[candidate_idx]
                >= thresholds[query_idx]
            )
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            scores = scores[keep_mask]
        return query_idx, self.ids[batch][candidate_idx], scores

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, candidate id and score of each query's top k candidates."""
        margin = (
            ROUNDING_MARGIN
            * self.greatest_norm
            * np.sqrt(np.square(queries, dtype=float).sum(axis=0))
        )
        top_k = []
        thresholds = np.full(len(query_ids), -np.inf)
        start = 0
        while start < len(self.ids):
            batch = slice(
                start, start := start + max(4 * k, min(start, CANDIDATES_PER_BATCH))
            )
            query_idx, ids, scores = map(
                np.concatenate,
                zip(*top_k, self._survivors(query_ids, queries, batch, thresholds)),
            )
            order, rank = np.lexsort((ids, -scores, query_idx)), concat_ranges(
                1, np.bincount(query_idx)
            )
            top_k = [[column[order[rank <= k]] for column in (query_idx, ids, scores)]]
            kth_idx = order[rank == k]
            thresholds[query_idx[kth_idx]] = (
                scores[kth_idx] - margin[query_idx[kth_idx]]
            )
        return query_ids[top_k[0][0]], *top_k[0][1:]


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, width: int, schema: pa.Schema
) -> pa.Table:
    if not len(queries) or not len(shard):
        return schema.empty_table()
    vectors = [table["vector"].combine_chunks() for table in (queries, shard)]
    num_dims = max(1, *(list_sizes(array).max() for array in vectors))
    query_matrix, candidate_matrix = (
        _to_columnar(array, num_dims) for array in vectors
    )
    squares = [
        np.square(matrix, dtype=float) for matrix in (query_matrix, candidate_matrix)
    ]
    # Doubles multiply faster than longs and remain exact as long as no sum can exceed 2 ** 52.
    if math.prod(math.sqrt(matrix.sum(axis=0).max()) for matrix in squares) < 2**52:
        query_matrix, candidate_matrix = query_matrix.astype(
            float
        ), candidate_matrix.astype(float)
    dim_order = np.argsort(
        -math.prod(np.sqrt(matrix.mean(axis=1)) for matrix in squares)
    )
    query_matrix, index = query_matrix[dim_order], ColumnShard(
        shard["id"].to_numpy(), candidate_matrix[dim_order], width
    )
    query_ids = queries["id"].to_numpy()
    batches = (
        slice(start, start + QUERIES_PER_BATCH)
        for start in range(0, len(queries), QUERIES_PER_BATCH)
    )
    results = (
        index.top(query_ids[batch], query_matrix[:, batch], k) for batch in batches
    )
    return pa.Table.from_batches(
        [to_record_batch(dict(zip(schema.names, top_k)), schema) for top_k in results]
    )


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dtype: str
) -> DataFrame:
    vectors_df = df.select(
        col(quoted(id_col)).cast("long").alias("id"),
        col(quoted(vector_col)).cast(f"array<{dtype}>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors_df.where(
        col("id").isNotNull()
        & (squared_norm < (2.0**63 if dtype == "long" else math.inf))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_dimensions: int = 4,
    tile_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top k candidates by inner product, excluding its own id, as ``query_id, rank, vec_id, score``.

    Ties are broken by the smaller id. Scores are exact longs if both inputs hold integers, and doubles otherwise.
    Shorter vectors are zero-padded. A row is dropped if its id, its vector or any component is null or not finite,
    or if its squared norm overflows. Duplicate candidates are ranked once per occurrence; queries are deduplicated
    by id, keeping the lexicographically smallest vector. Each side of a tile holds about ``tile_values`` components,
    so neither input has to fit in memory. ``block_dimensions`` sets the width of the last dimension blocks.
    If either input is empty, the result is empty. All other columns are ignored, regardless of their names.
    """
    if min(k, block_dimensions, tile_values) < 1:
        raise ValueError("k, block_dimensions and tile_values must be positive")
    element_types = (
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    )
    dtype = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    valid_queries_df = materialize(
        _select_valid_vectors(queries, id_col, vector_col, dtype)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    valid_candidates_df = materialize(
        _select_valid_vectors(candidates, id_col, vector_col, dtype).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    def estimate_size(df: DataFrame) -> int:
        return (
            df.agg(F.sum(greatest(size("vector"), lit(QUERIES_PER_BATCH)))).first()[0]
            or 1
        )

    # Larger shards reach higher pruning thresholds, so use spare cores for more query blocks, not smaller shards.
    num_shards = math.ceil(estimate_size(valid_candidates_df) / tile_values)
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(estimate_size(valid_queries_df) / tile_values),
        num_cores // num_shards,
    )

    def group_by_tile(df: DataFrame, block_id: Column, shard_id: Column):
        assigned_df = df.select(
            "id", "vector", block_id.alias("block"), shard_id.alias("shard")
        )
        tiles_df = assigned_df.select(
            "id",
            "vector",
            (col("block").cast("long") * num_shards + col("shard")).alias("tile"),
        )
        return tiles_df.repartition(num_blocks * num_shards, "tile").groupBy("tile")

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    ddl = f"query_id long, vec_id long, score {dtype}"
    schema = ddl_to_arrow_schema(ddl)
    tile_top_k_df = (
        group_by_tile(
            valid_queries_df,
            pmod(xxhash64("id"), lit(num_blocks)),
            explode_range(num_shards),
        )
        .cogroup(
            group_by_tile(
                valid_candidates_df,
                explode_range(num_blocks),
                pmod(xxhash64("row"), lit(num_shards)),
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k, block_dimensions, schema),
            ddl,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
