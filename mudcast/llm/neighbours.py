"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate maps the candidates onto a sphere, where maximising the inner product minimises the distance. Each
candidate falls into one bucket per hash table, and the buckets are partitioned across the cluster. A query is shuffled
only to the buckets it probes, and the matches from all tables are merged and ranked by their exact scores.

The number of hash functions and probes per table is tuned by measuring the recall of a query sample against an
exhaustive search of all candidates.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType

from mudcast.llm.arrays import (
    to_list_array,
    list_sizes,
    sizes_to_segment_ids,
    concat_ranges,
    mark_run_starts,
)
from mudcast.llm.frames import ColumnDict, map_batch_iterator, quoted, materialize
from mudcast.llm.stable_hashing import CHOICE, HashTable, generate_perturbation_sets
from mudcast.llm.tiles import map_tiles
from mudcast.operators.ranking import top_per_key

MAX_HASHES = 32
MAX_PROBES = 256
# Number of candidates sampled per sampled query to estimate bucket sizes.
CANDIDATES_PER_QUERY = 20
ROWS_PER_BATCH = 1 << 10
SCORES_PER_BATCH = 1 << 18
ROUNDING_MARGIN = 1e-9
MATCH_SCHEMA = "query_id long, vec_id long, score double"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    sizes = list_sizes(vectors)
    matrix[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


class CandidateStats(NamedTuple):
    """The candidate ``count``, maximum number of ``dimensions`` and maximum norm (``radius``)."""

    count: int
    dimensions: int
    radius: float

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions) / self.radius
        return np.column_stack(
            [points, np.sqrt((1 - (points**2).sum(axis=1)).clip(min=0))]
        )

    def queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions + 1)
        return points / np.linalg.norm(points, axis=1, keepdims=True)


class ProbePlan(NamedTuple):
    """The hash functions and probes per table, their measured ``recall``, and the candidates ``scored`` per query."""

    hashes: int
    probes: int
    recall: float = 1.0
    scored: float = math.nan


def _top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's top k pairs, and the indices of the pairs ranked exactly k-th."""
    order = np.lexsort((ids, -scores, query_idx))
    ranks = concat_ranges(1, np.bincount(query_idx))
    return order[ranks <= k], order[ranks == k]


def _iter_bucket_probes(
    queries: pa.Table, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield batches of query indices that probe the same bucket, with its slice of the sorted candidate ``buckets``."""
    probe_lists = queries["buckets"].combine_chunks()
    order = np.argsort(probed := probe_lists.flatten().to_numpy())
    run_starts = np.flatnonzero(mark_run_starts(probed[order]))
    lows, highs = (
        np.searchsorted(buckets, probed[order[run_starts]], side).tolist()
        for side in ("left", "right")
    )
    for query_idx, low, high in zip(
        np.split(sizes_to_segment_ids(list_sizes(probe_lists))[order], run_starts[1:]),
        lows,
        highs,
    ):
        batch_size = SCORES_PER_BATCH // max(high - low, 1) + 1
        for start in range(0, len(query_idx) * (low < high), batch_size):
            yield query_idx[start : start + batch_size], slice(low, high)


def _rerank(
    queries: pa.Table, members: pa.Table, stats: CandidateStats, k: int
) -> ColumnDict:
    """Return each query's top k members of the buckets it probes, pruning scores below its ``floor``."""
    members = members.sort_by("bucket")
    query_vectors, member_vectors = (
        _to_matrix(side["vector"], stats.dimensions) for side in (queries, members)
    )
    query_ids = queries["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    min_scores = queries["floor"].to_numpy().copy()
    margin = ROUNDING_MARGIN * stats.radius * np.linalg.norm(query_vectors, axis=1)

    def prune_to_top_k(pairs: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query_idx, member_idx, scores = map(np.concatenate, zip(*pairs))
        kth = _top_k_indices(query_idx, member_idx, scores, k)[1]
        min_scores[query_idx[kth]] = np.maximum(min_scores[query_idx[kth]], scores[kth])
        query_idx, member_idx = (
            column[scores >= (min_scores - margin)[query_idx]]
            for column in (query_idx, member_idx)
        )
        # Rounding in a matrix product depends on position. Sum sequentially so identical vectors always score the same.
        scores = np.cumsum(
            query_vectors[query_idx] * member_vectors[member_idx], axis=1
        )[:, -1]
        top = _top_k_indices(query_idx, member_ids[member_idx], scores, k)[0]
        return query_idx[top], member_idx[top], scores[top]

    pairs, num_buffered = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0
    for bucket_queries, bucket in _iter_bucket_probes(
        queries, members["bucket"].to_numpy()
    ):
        score_matrix = query_vectors[bucket_queries] @ member_vectors[bucket].T
        meets_min_score = (
            score_matrix
            >= (min_scores[bucket_queries] - margin[bucket_queries])[:, None]
        )
        row, column = np.divmod(np.flatnonzero(meets_min_score), score_matrix.shape[1])
        not_self = query_ids[bucket_queries[row]] != member_ids[bucket][column]
        pairs.append(
            (
                bucket_queries[row][not_self],
                bucket.start + column[not_self],
                score_matrix[row, column][not_self],
            )
        )
        if (num_buffered := num_buffered + len(row)) > min(
            SCORES_PER_BATCH, 2 * k * len(queries)
        ):
            pairs, num_buffered = [prune_to_top_k(pairs)], 0
    query_idx, member_idx, scores = prune_to_top_k(pairs)
    return {
        "query_id": query_ids[query_idx],
        "vec_id": member_ids[member_idx],
        "score": scores,
    }


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return one valid ``vector`` per ``id``, cast to double precision unless it is single precision."""
    vector = col(quoted(vector_col))
    if vectors.select(vector).schema[0].dataType.elementType != FloatType():
        vector = vector.cast("array<double>")
    rows = vectors.select(
        col(quoted(id_col)).cast("long").alias("id"), vector.alias("vector")
    )
    valid_rows = rows.where(
        col("id").isNotNull()
        & _squared_norm().between(math.ulp(0), np.finfo(float).max)
    )
    return top_per_key(valid_rows, ["id"], ["vector"], 1).drop("place")


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _sample_by_hash(rows: DataFrame, count: int) -> DataFrame:
    return rows.orderBy(xxhash64("id")).limit(count)


class NeighbourIndex:
    """An LSH index with ``tables`` hash tables that finds the ``k`` candidates with the largest inner products.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm is zero or not finite.
    Duplicate ids keep only the lexicographically smallest vector. Shorter vectors are zero-padded, and other columns
    are ignored. Each task holds about ``tile_values`` vector components per side regardless of bucket size, and the
    shuffle holds ``tables_at_once`` copies of the candidates at a time.
    """

    def __init__(
        self,
        candidates: DataFrame,
        k: int = 20,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        tables: int = 9,
        tables_at_once: int = 3,
        tile_values: int = 1 << 20,
        seed: int = 0,
    ):
        if min(k, tables, tables_at_once, tile_values) < 1:
            raise ValueError("k and the numbers of tables and values must be positive")
        self.k, self.columns = k, (id_col, vector_col)
        self.tables_at_once = tables_at_once
        self.tile_values = tile_values
        # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can appear in any result.
        self.rows = materialize(
            top_per_key(
                _select_valid_vectors(candidates, *self.columns),
                ["vector"],
                ["id"],
                k + 1,
            ).drop("place")
        )
        self.seeds = np.random.SeedSequence(seed).spawn(tables)

    def plan(
        self, queries: DataFrame, recall: float = 0.95, sample: int = 200
    ) -> ProbePlan:
        """Return the cheapest plan that reaches the target ``recall`` on a ``sample`` of the queries."""
        return self._plan(*self._prepared(queries), recall, sample)

    def search(
        self,
        queries: DataFrame,
        plan: ProbePlan | None = None,
        recall: float = 0.95,
        sample: int = 200,
    ) -> DataFrame:
        """Return each query's approximate nearest neighbours, excluding its own id, as ``query_id, rank, vec_id, score``.

        Scores are exact in double precision, and ties are broken by the smaller id. If no ``plan`` is given, one is
        tuned for ``recall``. Queries with too few matches are retried with progressively larger buckets, so each gets
        k neighbours, or all candidates if there are fewer. The result is empty if either side is empty.
        """
        valid_queries, stats = self._prepared(queries)
        plan = plan or self._plan(valid_queries, stats, recall, sample)
        tables = self._tables(stats)
        matches = None
        for start in range(0, len(tables), self.tables_at_once):
            matches = self._probe(
                valid_queries,
                stats,
                tables[start : start + self.tables_at_once],
                plan,
                matches,
            )
        while (
            plan.hashes
            and not (
                incomplete_queries := self._with_floors(valid_queries, matches).where(
                    "floor = '-inf'"
                )
            ).isEmpty()
        ):
            plan = plan._replace(hashes=plan.hashes // 2)
            matches = self._probe(
                incomplete_queries.drop("floor"), stats, tables[:1], plan, matches
            )
        return matches.select("query_id", "rank", "vec_id", "score")

    def _prepared(self, queries: DataFrame) -> tuple[DataFrame, CandidateStats]:
        valid_queries = materialize(_select_valid_vectors(queries, *self.columns))
        max_size = coalesce(F.max(size("vector")), lit(1))
        count, dimensions, max_squared_norm = self.rows.agg(
            F.count("*"), max_size, F.max(_squared_norm())
        ).first()
        return valid_queries, CandidateStats(
            count,
            max(dimensions, valid_queries.agg(max_size).first()[0]),
            math.sqrt(max_squared_norm or 1),
        )

    def _tables(self, stats: CandidateStats) -> list[HashTable]:
        return [
            HashTable.drawn(
                stats.dimensions + 1, MAX_HASHES, np.random.default_rng(seed)
            )
            for seed in self.seeds
        ]

    def _plan(
        self, queries: DataFrame, stats: CandidateStats, recall: float, sample: int
    ) -> ProbePlan:
        tables = self._tables(stats)
        query_sample = materialize(_sample_by_hash(queries, sample))
        # A table with no hash functions has a single bucket, so probing it is an exhaustive search.
        ground_truth = self._probe(
            query_sample, stats, tables[:1], ProbePlan(0, 1)
        ).select("query_id", col("vec_id").alias("id"))
        true_pairs = self.rows.join(broadcast(ground_truth), "id").toArrow()
        query_sample = query_sample.toArrow().sort_by("id")
        candidate_sample = _sample_by_hash(
            self.rows, sample * CANDIDATES_PER_QUERY
        ).toArrow()
        query_idx = np.searchsorted(
            query_sample["id"].to_numpy(), true_pairs["query_id"].to_numpy()
        )
        query_points = stats.queries(query_sample["vector"])
        neighbours, candidate_sample = stats.candidates(
            true_pairs["vector"]
        ), stats.candidates(candidate_sample["vector"])

        def evaluate_plan(num_hashes: int) -> ProbePlan:
            perturbations = generate_perturbation_sets(num_hashes, CHOICE * MAX_PROBES)
            probes_needed = np.full(len(query_idx), np.inf)
            scored = 0
            for table in (table.shortened(num_hashes) for table in tables):
                probed = table.probes(query_points, perturbations, MAX_PROBES)
                sample_buckets = np.sort(table.buckets(candidate_sample))
                hits = probed[query_idx] == table.buckets(neighbours)[:, None]
                probes_needed = np.minimum(
                    probes_needed,
                    np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf),
                )
                scored += (
                    np.searchsorted(sample_buckets, probed, "right")
                    - np.searchsorted(sample_buckets, probed)
                ).mean(axis=0)
            num_probes = int(
                min(np.quantile(probes_needed, recall, method="higher"), MAX_PROBES)
            )
            scored_fraction = scored[:num_probes].sum() / len(candidate_sample)
            return ProbePlan(
                num_hashes,
                num_probes,
                float((probes_needed <= num_probes).mean()),
                float(scored_fraction * stats.count),
            )

        plans = []
        while (
            len(true_pairs)
            and 2 * len(plans) < MAX_HASHES
            and (plan := evaluate_plan(2 * len(plans) + 2)).recall >= recall
        ):
            plans.append(plan)
        return min(
            plans,
            key=lambda plan: plan.scored + len(tables) * plan.probes,
            default=ProbePlan(0, 1),
        )

    def _with_floors(self, queries: DataFrame, matches: DataFrame | None) -> DataFrame:
        """Add ``floor``, each query's k-th best score so far, below which candidates can be pruned."""
        if matches is None:
            return queries.withColumn("floor", lit(-math.inf))
        min_scores = (
            matches.where(col("rank") == self.k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        return queries.join(min_scores, "id", "left").fillna(-math.inf, "floor")

    def _probe(
        self,
        queries: DataFrame,
        stats: CandidateStats,
        tables: Sequence[HashTable],
        plan: ProbePlan,
        matches: DataFrame | None = None,
    ) -> DataFrame:
        """Probe ``tables`` and merge the results with the existing ``matches``, keeping the top k per query."""
        tables, k = [table.shortened(plan.hashes) for table in tables], self.k
        perturbations = generate_perturbation_sets(plan.hashes, CHOICE * MAX_PROBES)
        tile_rows = self.tile_values // stats.dimensions + 1
        # A cell is a group of buckets from one table, sized to fit in a single task.
        num_cells = math.ceil(1.5 * stats.count / tile_rows) or 1

        def bucket_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnDict]:
            for batch in (
                batch[start : start + tile_rows]
                for batch in batches
                for start in range(0, len(batch), tile_rows)
            ):
                points = stats.candidates(batch["vector"])
                for table_idx, bucket in enumerate(
                    table.buckets(points) for table in tables
                ):
                    cell = table_idx * num_cells + bucket % num_cells
                    yield {
                        "cell": cell,
                        "id": batch["id"],
                        "vector": batch["vector"],
                        "bucket": bucket,
                    }

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
            batch_size = min(ROWS_PER_BATCH, tile_rows)
            for batch in (
                batch[start : start + batch_size]
                for batch in batches
                for start in range(0, len(batch), batch_size)
            ):
                points = stats.queries(batch["vector"])
                for table_idx, probed in enumerate(
                    table.probes(points, perturbations, plan.probes) for table in tables
                ):
                    row_idx = np.repeat(np.arange(len(batch)), probed.shape[1])
                    probed = np.take_along_axis(
                        probed, np.argsort(probed % num_cells, axis=1), 1
                    ).ravel()
                    run_starts = np.flatnonzero(
                        mark_run_starts(row_idx, probed % num_cells)
                    )
                    yield {
                        **{
                            name: batch[name].take(row_idx[run_starts])
                            for name in ("id", "vector", "floor")
                        },
                        "cell": table_idx * num_cells + probed[run_starts] % num_cells,
                        "buckets": to_list_array(
                            probed, np.diff(run_starts, append=len(probed))
                        ),
                    }

        def assign_cells(df: DataFrame, partition_fn, extra_schema: str) -> DataFrame:
            return map_batch_iterator(
                df,
                partition_fn,
                f"cell long, id long, vector {dict(df.dtypes)['vector']}, {extra_schema}",
            )

        routed_queries = assign_cells(
            self._with_floors(queries, matches),
            route_queries,
            "floor double, buckets array<long>",
        )
        members = assign_cells(self.rows, bucket_candidates, "bucket long")
        new_matches = map_tiles(
            routed_queries,
            members,
            "cell",
            tile_rows,
            lambda *tile: _rerank(*tile, stats, k),
            MATCH_SCHEMA,
        )
        merged = (
            new_matches
            if matches is None
            else new_matches.unionByName(matches.drop("rank"))
        )
        deduplicated = merged.repartition("query_id").distinct()
        return materialize(
            top_per_key(
                deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank"
            )
        )
