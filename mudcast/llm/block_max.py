"""Exact cosine nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

Indexed vectors have unit length, and query weights are at least one. Both are quantised to fixed point: fine enough
for cosines to be accurate to about six decimals, and coarse enough for dot products up to 2,048 to be exact in double
precision. Summation order therefore cannot affect tie-breaking.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from mudcast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    slice_by_size,
)

INDEXED_STEPS, QUERY_STEPS = 2.0**24, 2.0**18
# A posting list is stored as a dense row if it covers at least this count and this fraction of its block's vectors.
LEAST_DENSE, DENSE_SHARE = 128, 1 / 12
POSTINGS_PER_BATCH = 1 << 14


class SparseRows(NamedTuple):
    """Sparse vectors in a CSR-like layout: row ``i`` holds the next ``sizes[i]`` ``terms`` and ``weights``."""

    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``values`` by row."""
        return segment_sums(values, sizes_to_offsets(self.sizes))

    def normalised(self) -> "SparseRows":
        return self._replace(
            weights=self.weights
            / np.repeat(np.sqrt(self.sums(self.weights**2)), self.sizes)
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        entry_indices = concat_ranges(
            sizes_to_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseRows(
            self.sizes[row_indices],
            self.terms[entry_indices],
            self.weights[entry_indices],
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by ``mask``, preserving all rows."""
        entry_indices = np.flatnonzero(mask)
        sizes = np.diff(np.searchsorted(entry_indices, sizes_to_offsets(self.sizes)))
        return SparseRows(sizes, self.terms[entry_indices], self.weights[entry_indices])


class Block(NamedTuple):
    """Inverted index for a block of non-negative unit vectors, with a posting list and maximum weight per term.

    The leading posting lists are stored as rows of ``dense``; the rest are slices of ``slots`` and ``weights``
    delimited by ``offsets``.
    """

    ids: np.ndarray
    terms: np.ndarray
    maxima: np.ndarray
    dense: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: SparseRows) -> "Block":
        terms, term_indices, counts = np.unique(
            vectors.terms, return_inverse=True, return_counts=True
        )
        longest_first = np.argsort(-counts, kind="stable")
        order = np.argsort(np.argsort(longest_first)[term_indices], kind="stable")
        counts = counts[longest_first]
        slots = sizes_to_segment_ids(vectors.sizes)[order].astype(
            np.min_scalar_type(len(ids))
        )
        weights = (
            np.rint(vectors.weights[order] * INDEXED_STEPS).clip(min=1) / INDEXED_STEPS
        ).astype(np.float32)
        offsets = sizes_to_offsets(counts)
        num_dense = np.count_nonzero(counts >= max(LEAST_DENSE, DENSE_SHARE * len(ids)))
        dense = np.zeros((num_dense, len(ids)), np.float32)
        dense_end = offsets[num_dense]
        dense[sizes_to_segment_ids(counts[:num_dense]), slots[:dense_end]] = weights[
            :dense_end
        ]
        sparse_postings = (
            (offsets - dense_end).clip(min=0).astype(np.int32),
            slots[dense_end:],
            weights[dense_end:],
        )
        return cls(
            ids,
            terms[longest_first],
            np.maximum.reduceat(weights, offsets[:-1]),
            dense,
            *sparse_postings,
        )

    def similarities(self, queries: SparseRows) -> np.ndarray:
        """Return a query-by-slot matrix of dot products. Query terms are this block's posting list indices, or -1."""
        dense_part = queries.where(
            (queries.terms >= 0) & (queries.terms < len(self.dense))
        )
        query_matrix = np.zeros((len(dense_part.sizes), len(self.dense)))
        query_matrix[sizes_to_segment_ids(dense_part.sizes), dense_part.terms] = (
            dense_part.weights
        )
        scores = query_matrix @ self.dense.astype(float)
        sparse_part = queries.where(queries.terms >= len(self.dense))
        starts = self.offsets[sparse_part.terms]
        row_offsets = sizes_to_segment_ids(sparse_part.sizes) * len(self.ids)
        counts = self.offsets[sparse_part.terms + 1] - starts
        for batch in slice_by_size(counts, POSTINGS_PER_BATCH):
            postings = concat_ranges(starts[batch], counts[batch])
            flat_indices = np.repeat(row_offsets[batch], counts[batch])
            products = np.repeat(sparse_part.weights[batch], counts[batch])
            flat_indices += self.slots.take(postings, mode="clip")
            products *= self.weights.take(postings, mode="clip")
            np.add.at(scores.ravel(), flat_indices, products)
        return scores


def block_max_top_k(
    blocks: Sequence[Block],
    queries: SparseRows,
    k: int,
    min_score: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, ids and dot products for each query's top k positive matches of at least ``min_score``.

    Ties are broken by id. A query's dot product with a block's maxima is an upper bound on its score for any vector
    in the block. The block with the highest bound is scored first; others are pruned if their bound is below the
    current k-th best score.
    """
    terms, term_indices = np.unique_inverse(queries.terms)
    queries = SparseRows(
        queries.sizes,
        term_indices,
        np.rint(queries.weights * QUERY_STEPS).clip(min=1) / QUERY_STEPS,
    )
    term_to_index = np.full(
        1
        + max(
            term_ids.max(initial=0)
            for term_ids in (terms, *(block.terms for block in blocks))
        ),
        -1,
        np.int32,
    )
    term_to_index[terms] = np.arange(len(terms))
    posting_lookups = np.full((len(blocks), len(terms) + 1), -1, np.int32)
    bounds = np.zeros((len(blocks), len(queries.sizes)))
    for block, lookup, bound in zip(blocks, posting_lookups, bounds):
        lookup[term_to_index[block.terms]] = np.arange(len(block.terms))
        bound[:] = queries.sums(
            np.append(block.maxima, 0.0)[lookup].take(queries.terms) * queries.weights
        )

    top_k = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    min_score = np.maximum(min_score, np.full(len(queries.sizes), np.finfo(float).tiny))
    is_max_bound = bounds == bounds.max(axis=0, initial=0)
    for pass_mask in is_max_bound, ~is_max_bound:
        for block, lookup, bound, query_mask in zip(
            blocks, posting_lookups, bounds, pass_mask
        ):
            if not len(active_idx := np.flatnonzero(query_mask & (bound >= min_score))):
                continue
            active_queries = queries.take(active_idx)
            scores = block.similarities(
                active_queries._replace(terms=lookup.take(active_queries.terms))
            )
            if pass_mask is is_max_bound and len(block.ids) > k:
                min_score[active_idx] = np.maximum(
                    min_score[active_idx], np.partition(scores, -k, axis=1)[:, -k]
                )
            row, slot = np.divmod(
                np.flatnonzero(scores >= min_score[active_idx, None]), len(block.ids)
            )
            query_idx, ids, similarity = map(
                np.concatenate,
                zip(top_k, (active_idx[row], block.ids[slot], scores[row, slot])),
            )
            order, rank = np.lexsort((ids, -similarity, query_idx)), concat_ranges(
                1, np.bincount(query_idx)
            )
            min_score[query_idx[order[rank == k]]] = similarity[order[rank == k]]
            top_k = tuple(
                column[order[rank <= k]] for column in (query_idx, ids, similarity)
            )
    return top_k
