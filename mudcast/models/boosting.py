"""NumPy kernels for a single training task: exact greedy second-order boosting with logistic loss.

Follows Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016). A node can split at any value
in its own rows. A trail has only hundreds of rows, so many fits are vectorised over the same rows, and one
prefix sum per feature gives the gradient sums for every candidate split of every splittable node.
Gradients and hessians are fixed-point integers, so their sums are exact in any order and a fit gives the
same result in a hyperparameter search as it does on its own.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A split must reduce the regularised loss by more than this.
MIN_GAIN = 1e-6

# Node IDs must fit in one byte.
MAX_DEPTH = 7

# Upper bound on a fit's total weight in fixed-point units.
FIXED_POINT_SCALE = 2**30

# Values equal to this many decimals differ only by rounding error in window sums and are never split apart.
DECIMALS = 6

# Number of nodes per split evaluation batch, chosen to keep the arrays in the CPU cache.
NODES_AT_ONCE = 128

# Approximate number of cuts evaluated at a time within a batch of nodes.
CUTS_AT_ONCE = 192

# Approximate number of (fit, row) pairs per batch when computing margins, gradients and hessians.
CELLS_AT_ONCE = 40_000

# Number of histogram bins per strip. Prefix sums are vectorised across all strips.
STRIP_ROWS = 16


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``min_child_weight`` is the minimum hessian sum in a leaf."""

    trees: int = 100
    depth: int = 3
    min_child_weight: float = 10.0
    learning_rate: float = 0.05
    l2: float = 2.0
    l1: float = 1.0


def _clip_and_round(values: np.ndarray) -> np.ndarray:
    return values.clip(-1e300, 1e300).round(DECIMALS)


def _distinct_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and the inverse indices. Deduplicates by hash to avoid sorting duplicates."""
    buffer = pa.py_buffer(np.ascontiguousarray(values).tobytes())
    rows = pa.Array.from_buffers(
        pa.binary(values.itemsize * values.shape[1]), len(values), [None, buffer]
    )
    codes = rows.dictionary_encode().indices.to_numpy()
    distinct, inverse = np.unique(
        values[np.unique(codes, return_index=True)[1]], axis=0, return_inverse=True
    )
    return distinct, inverse[codes]


class Cuts(NamedTuple):
    """Candidate splits, sorted by feature and descending threshold.

    When several cuts partition a node's rows identically, the first is chosen, which lies at one of the node's own
    values. A fit therefore does not depend on cuts contributed by other rows.
    """

    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Cuts":
        """Create a cut just below each distinct value except the minimum. ``values`` has shape (row, feature)."""
        thresholds = [
            np.unique(column)[:0:-1] - 10.0**-DECIMALS / 2
            for column in _clip_and_round(values).T
        ]
        return cls(
            np.repeat(np.arange(len(thresholds)), list(map(len, thresholds))),
            np.concatenate(thresholds),
        )

    def where(self, kept: np.ndarray) -> "Cuts":
        return Cuts(self.feature[kept], self.threshold[kept])


class HistogramLayout:
    """Precomputed indices for summing over the "no" branch of every cut.

    A cut's bin holds the rows for which it is the first cut to route them to "no". Each feature's cuts are laid out
    in strips starting at ``first_cut``, and its last strip is padded with empty bins.
    """

    def __init__(self, feature: np.ndarray, place: np.ndarray):
        offsets = np.searchsorted(feature, np.arange(len(place) + 1))
        sentinel = place.shape[1]
        has_bin = place < offsets[1:, None]
        row_idx = np.append(
            has_bin.nonzero()[1][np.argsort(place[has_bin], kind="stable")], sentinel
        )
        sizes = np.bincount(place[has_bin], minlength=len(feature) + 1)
        starts = sizes.cumsum() - sizes

        # The lookup table holds the rows, a zero sentinel, and then the multi-row bins. Bin sizes are padded
        # to 2, 3, 4, 6, 8, 12 and so on, and bins of the same padded size are summed together.
        table_idx = np.where(sizes, row_idx[starts], sentinel)
        self._groups = []
        self._length = sentinel + 1
        alignment = 2 ** (np.frexp(sizes)[1] - 2).clip(min=0)
        padded_sizes = sizes + -sizes % alignment
        for size in np.unique(padded_sizes[sizes > 1]):
            bin_idx = np.flatnonzero(padded_sizes == size)
            rank = np.arange(size)[:, None]
            span = slice(self._length, self._length + len(bin_idx))
            self._groups.append(
                (
                    row_idx[
                        np.where(rank < sizes[bin_idx], starts[bin_idx] + rank, -1)
                    ],
                    span,
                )
            )
            table_idx[bin_idx], self._length = (
                np.arange(span.start, span.stop),
                span.stop,
            )

        self.first_cut = np.concatenate(
            [np.arange(*span, STRIP_ROWS) for span in pairwise(offsets)]
        )
        cut = self.first_cut + np.arange(STRIP_ROWS)[:, None]
        strip_feature = feature[self.first_cut]
        self.is_cut = cut < offsets[strip_feature + 1]
        self._entries = (
            2 * table_idx[np.where(self.is_cut, cut, -1)][:, None]
            + np.arange(2)[:, None]
        )
        self._first_strip = np.searchsorted(strip_feature, strip_feature)

    def no_sums(self, stats: np.ndarray) -> np.ndarray:
        """Sum integer ``stats`` of shape (2, node, row) over each "no" branch, giving (strip row, 2, strip, node)."""
        _, num_nodes, num_rows = stats.shape
        table = np.empty((self._length, 2 * num_nodes), stats.dtype)
        table[:num_rows], table[num_rows] = stats.reshape(2 * num_nodes, num_rows).T, 0
        for row_idx, span in self._groups:
            np.add.reduce(
                table.take(row_idx, axis=0, mode="clip"),
                axis=0,
                dtype=table.dtype,
                out=table[span],
            )
        sums = table.reshape(-1, num_nodes).take(self._entries, axis=0, mode="clip")
        for previous, current in pairwise(sums.reshape(len(sums), -1)):
            current += previous
        carry = sums[-1].cumsum(axis=1, dtype=sums.dtype)
        carry -= sums[-1]
        carry -= carry.take(self._first_strip, axis=1)
        sums += carry
        return sums


class BinnedRows:
    """Deduplicated rows binned by a set of cuts. ``merged`` maps each input row to its distinct row.

    ``place`` has shape (feature, row) and holds the index of the first cut that routes the row to its "no" branch.
    """

    def __init__(self, cuts: Cuts, values: np.ndarray):
        distinct, self.merged = _distinct_rows(_clip_and_round(values))
        offsets = np.searchsorted(cuts.feature, np.arange(values.shape[1] + 1))
        spans = list(map(slice, offsets, offsets[1:]))
        bin_idx = [
            span.start + np.searchsorted(-cuts.threshold[span], -col)
            for span, col in zip(spans, distinct.T)
        ]
        self.cuts = cuts
        self.place = np.array(bin_idx, np.min_scalar_type(len(cuts.feature)))

    def __len__(self) -> int:
        return self.place.shape[1]

    @cached_property
    def bins(self) -> HistogramLayout:
        return HistogramLayout(self.cuts.feature, self.place)

    def no_sums(self, stats: np.ndarray) -> np.ndarray:
        """Sum integer ``stats`` of shape (2, node, row) over each "no" branch, giving (2, cut, node)."""
        return self.bins.no_sums(stats).transpose(1, 2, 0, 3)[:, self.bins.is_cut.T]


def max_hessian_sum(counts: np.ndarray, weight: float) -> np.ndarray:
    """Return an upper bound on the hessian sum for the given negative and positive row counts."""
    # A hessian is at most a quarter of the row's weight; the excess allows for rounding error.
    return (counts[0] + weight * counts[1]) * 0.25001


def usable_cuts(
    rows: BinnedRows,
    counts: np.ndarray,
    weight: float,
    params: Sequence[BoostingParams],
) -> Cuts:
    """Return the cuts that can meet ``min_child_weight`` in some fit. ``counts`` is (target, fit, distinct row)."""
    no_hessian = max_hessian_sum(rows.no_sums(counts), weight)
    total = max_hessian_sum(counts.sum(axis=2), weight)
    child_weight_bound = np.minimum(no_hessian, total - no_hessian).max(axis=1)
    return rows.cuts.where(
        child_weight_bound >= min(p.min_child_weight for p in params)
    )


def merge_equivalent_rows(
    cuts: Cuts, values: np.ndarray, counts: np.ndarray
) -> tuple[BinnedRows, np.ndarray, np.ndarray]:
    """Merge rows that no cut separates and that have equal ``counts`` in every fit that includes them.

    Such rows have identical fixed-point gradients and hessians, so no fit changes. Returns the ``rows``, ``counts`` and
    ``multiplicity`` for ``boost``. ``rows.merged`` maps each distinct row of ``values`` to its representative.
    """
    all_rows = BinnedRows(cuts, values)
    in_fit = counts.any(axis=0)
    filled_counts = np.where(in_fit, counts, counts.max(axis=1, keepdims=True))
    _, group = _distinct_rows(np.vstack([all_rows.place, *filled_counts]).T)
    _, first_idx = np.unique(group[all_rows.merged], return_index=True)
    rows = BinnedRows(cuts, values[first_idx[group]])
    row_counts = np.zeros((2, len(in_fit), len(rows)), counts.dtype)
    multiplicity = np.zeros((len(in_fit), len(rows)), "i4")
    row_counts[:, :, rows.merged] = filled_counts
    np.add.at(multiplicity.T, rows.merged, in_fit.T)
    return rows, row_counts * (multiplicity > 0), multiplicity


class BoostingStep(NamedTuple):
    """The state of all fits after a boosting round. The root is node 1; node n has children 2n and 2n + 1."""

    margin: np.ndarray  # shape (fit, row)
    nodes: tuple[np.ndarray, ...]  # the fit, node ID, value and cover of each node
    splits: list[
        tuple[np.ndarray, ...]
    ]  # per level: the fit, node, cut and gain of each split


def _batch_slices(count: int, size: int) -> list[slice]:
    """Split ``count`` items into evenly sized slices of at most ``size``."""
    num_batches = -(-count // max(size, 1))
    return [
        slice(count * i // num_batches, count * (i + 1) // num_batches)
        for i in range(num_batches)
    ]


def _fill_gradients(
    grad_hess: np.ndarray, margin: np.ndarray, weights: np.ndarray
) -> None:
    """Write fixed-point gradients and hessians to ``grad_hess``, given each row's fixed-point class ``weights``."""
    prob = margin.astype("f4")
    prob *= 0.5
    np.tanh(prob, out=prob)
    prob *= 0.5
    prob += 0.5
    neg_term, pos_term = weights[0] * prob, 1 - prob
    pos_term *= weights[1]
    grad_hess[0] = gradient = np.subtract(neg_term, pos_term, out=pos_term)
    gradient *= prob
    grad_hess[1] = np.subtract(neg_term, gradient, out=neg_term)


def _pull(gradient: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """Return a leaf's negative gradient, soft-thresholded by the L1 penalty."""
    thresholded = np.maximum(gradient, -l1)
    np.minimum(thresholded, l1, out=thresholded)
    thresholded -= gradient
    return thresholded


def _leaf_gain(
    gradient: np.ndarray, cover: np.ndarray, l2: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return a leaf's reduction in regularised loss."""
    gain = _pull(gradient, l1)
    gain *= gain
    gain /= cover + l2
    return gain


def _find_best_splits(
    bins: HistogramLayout, grad_hess: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best cut, ranked in float32, and its "no" branch sums (zero if no cut is valid).

    ``terms`` holds each node's gradient sum, hessian sum, minimum cover, L2 penalty and L1 penalty.
    """
    no_sums = bins.no_sums(grad_hess)
    strip_size, _, num_strips, num_nodes = no_sums.shape
    no_sums = no_sums.reshape(strip_size, 2, -1).transpose(1, 0, 2)
    gain = np.empty((strip_size, num_strips * num_nodes), "f4")
    # NumPy is faster on long rows than when broadcasting a short one.
    tiled_terms = terms.repeat(num_strips, axis=0).reshape(len(terms), -1)
    min_cover = tiled_terms[2]
    l2 = tiled_terms[3]
    l1 = tiled_terms[4]
    for batch in _batch_slices(strip_size, CUTS_AT_ONCE // num_strips):
        batch_gain = gain[batch]
        child_sums = np.empty((2, 2, *batch_gain.shape), "f4")
        child_sums[:, 0] = no_sums[:, batch]
        gradient, cover = child_sums[0], child_sums[1]
        np.subtract(tiled_terms[0], gradient[0], out=gradient[1])
        np.subtract(tiled_terms[1], cover[0], out=cover[1])
        batch_gain[:] = np.minimum(cover[0], cover[1], out=batch_gain) >= min_cover
        np.maximum(np.abs(gradient, out=gradient), l1, out=gradient)
        gradient -= l1
        np.square(gradient, out=gradient)
        cover += l2
        gradient /= cover
        batch_gain *= np.add(gradient[0], gradient[1], out=cover[0])

    best_strip = gain.max(axis=0).reshape(num_strips, num_nodes).argmax(axis=0)
    col_idx = best_strip * num_nodes + np.arange(num_nodes)
    offset = gain.take(col_idx, axis=1).argmax(axis=0)
    return bins.first_cut[best_strip] + offset, no_sums[:, offset, col_idx] * (
        gain[offset, col_idx] > 0
    )


def _grow_trees(
    grad_hess: np.ndarray,
    total: np.ndarray,
    rows: BinnedRows,
    depth: np.ndarray,
    penalties: np.ndarray,
) -> tuple:
    """Grow each fit's next tree level by level; return each row's leaf, the nodes with their sums, and the splits."""
    fit, node, leaf_ids = (
        np.arange(len(depth)),
        np.ones(len(depth), "u1"),
        np.ones((len(depth), len(rows)), "u1"),
    )
    levels, splits = [(fit, node, total)], []
    for level in range(depth.max() if len(rows.cuts.feature) else 0):
        # A node is splittable if it has not reached the maximum depth and has enough cover for two leaves.
        (splittable,) = (
            (total[1] >= 2 * penalties[0][fit]) & (depth[fit] > level)
        ).nonzero()
        if not len(splittable):
            break
        fit, node, total = (
            fit[splittable],
            node[splittable],
            total.take(splittable, axis=1),
        )
        in_node = leaf_ids.take(fit, axis=0) == node[:, None] if level else None
        node_penalties = penalties.take(fit, axis=1)
        terms = np.concatenate([total, node_penalties[:3]], dtype="f4")
        cut = np.empty(len(fit), rows.place.dtype)
        split_sums = np.empty((2, 3, len(fit)))
        for batch in _batch_slices(len(fit), NODES_AT_ONCE):
            batch_grad_hess = grad_hess.take(fit[batch], axis=1, mode="clip")
            if level:
                batch_grad_hess *= in_node[batch].astype("i4")
            cut[batch], split_sums[:, 1, batch] = _find_best_splits(
                rows.bins, batch_grad_hess, terms[:, batch]
            )
        split_sums[:, 0], split_sums[:, 2] = total - split_sums[:, 1], total
        yes_gain, no_gain, parent_gain = _leaf_gain(*split_sums, *node_penalties[1:3])

        # Split nodes whose best cut exceeds the minimum gain. Rows move from node n to 2n ("yes") or 2n + 1 ("no").
        gain = yes_gain + no_gain - parent_gain
        (accepted,) = (gain > node_penalties[3]).nonzero()
        fit, node, cut = fit[accepted], node[accepted], cut[accepted]
        splits.append((fit, node, cut, gain[accepted]))
        id_deltas = (
            rows.place.take(rows.cuts.feature.take(cut), axis=0) <= cut[:, None]
        ).view("u1")
        if level:
            id_deltas += node[:, None]
            id_deltas *= in_node.take(accepted, axis=0).view("u1")
            for node_mask in (node == node_id for node_id in set(node.tolist())):
                leaf_ids[fit[node_mask]] += id_deltas.compress(node_mask, axis=0)
        else:
            leaf_ids[fit] = id_deltas + 2
        fit, node = np.concatenate([fit, fit]), np.concatenate([2 * node, 2 * node + 1])
        total = split_sums[:, :2].take(accepted, axis=2).reshape(2, -1)
        levels.append((fit, node, total))
    return (
        leaf_ids,
        [np.concatenate(arrays, axis=-1) for arrays in zip(*levels)],
        splits,
    )


def boost(
    rows: BinnedRows,
    counts: np.ndarray,
    weight: float,
    params: Sequence[BoostingParams],
    multiplicity: np.ndarray | None = None,
) -> Iterator[BoostingStep]:
    """Run one fit per entry in ``params``, starting from margin 0, and yield the state after each boosting round.

    ``counts`` has shape (target, fit, distinct row). A row with zero counts is excluded from that fit's training
    but still receives margins. ``weight`` is the positive class weight. ``params`` must be sorted by descending
    number of trees, because finished fits are dropped from the end of the arrays. The optional ``multiplicity``
    has shape (fit, row) and gives the number of equivalent rows that each row represents.
    """
    tree_counts, depth, min_cover, learning_rate, l2, l1 = np.array(params, float).T
    if depth.max() > MAX_DEPTH:
        raise ValueError(f"Trees can be at most {MAX_DEPTH} levels deep.")
    negatives, positives = (
        counts if multiplicity is None else counts * multiplicity
    ).sum(axis=2)
    unit = 2 ** np.ceil(np.log2(negatives + weight * positives)) / FIXED_POINT_SCALE
    weights = (counts * np.array([1 / unit, weight / unit])[:, :, None]).astype("f4")
    penalties = (
        np.array(
            [
                min_cover.clip(min=unit),
                l2.clip(min=unit),
                l1,
                np.full(len(unit), MIN_GAIN),
            ]
        )
        / unit
    )

    depth = depth.astype(int)
    margin = np.zeros(counts.shape[1:])
    grad_hess = np.empty(counts.shape, "i4")
    total = np.empty(counts.shape[:2])
    node_values = np.zeros((len(depth), 2 ** (depth.max() + 1)))
    node_offsets = np.arange(
        0, node_values.size, node_values.shape[1], np.min_scalar_type(node_values.size)
    )[:, None]

    def update_gradients(batch: slice) -> None:
        batch_grad_hess = grad_hess[:, batch]
        _fill_gradients(batch_grad_hess, margin[batch], weights[:, batch])
        if multiplicity is not None:
            batch_grad_hess *= multiplicity[batch]
        total[:, batch] = batch_grad_hess.sum(axis=2, dtype="i4")

    update_gradients(slice(None))
    for iteration in range(int(tree_counts[0])):
        num_active = int(np.count_nonzero(tree_counts > iteration))
        leaf_ids, (fit, node, (gradient, cover)), splits = _grow_trees(
            grad_hess, total[:, :num_active], rows, depth[:num_active], penalties
        )
        node_values[fit, node] = value = (
            learning_rate[fit]
            * _pull(gradient, penalties[2][fit])
            / (cover + penalties[1][fit])
        )
        leaf_ids = leaf_ids.astype(node_offsets.dtype)
        leaf_ids += node_offsets[:num_active]
        # Compute the next tree's gradients while the updated margins are still in the CPU cache.
        for batch in _batch_slices(num_active, CELLS_AT_ONCE // len(rows)):
            margin[batch] += node_values.take(leaf_ids[batch], mode="wrap")
            update_gradients(batch)
        rescaled_splits = [
            (fit, node, cut, gain * unit[fit]) for fit, node, cut, gain in splits
        ]
        yield BoostingStep(
            margin[:num_active], (fit, node, value, cover * unit[fit]), rescaled_splits
        )


def fit_nodes(
    rows: BinnedRows,
    counts: np.ndarray,
    weight: float,
    params: Sequence[BoostingParams],
) -> pa.ListArray:
    """Run ``boost`` and return each fit's list of nodes in the model table's schema."""
    shape = len(params), params[0].trees, 2 ** (max(p.depth for p in params) + 1)
    cut, (value, cover, gain), exists = (
        np.full(shape, -1),
        np.zeros((3, *shape)),
        np.zeros(shape, bool),
    )
    for tree, step in enumerate(boost(rows, counts, weight, params)):
        fit, node, node_value, node_cover = step.nodes
        value[fit, tree, node], cover[fit, tree, node], exists[fit, tree, node] = (
            node_value,
            node_cover,
            True,
        )
        for fit, node, best_cut, best_gain in step.splits:
            cut[fit, tree, node], gain[fit, tree, node] = best_cut, best_gain

    fit, tree, node = np.array(exists.nonzero(), np.int32)
    is_leaf = cut[exists] < 0
    cut_idx = pa.array(cut[exists], mask=is_leaf)
    fields = {
        "tree": tree,
        "node": node - 1,
        "feature": pa.array(rows.cuts.feature, pa.int32()).take(cut_idx),
        "threshold": pa.array(rows.cuts.threshold).take(cut_idx),
        "yes_node": pa.array(2 * node - 1, mask=is_leaf),
        "no_node": pa.array(2 * node, mask=is_leaf),
        "leaf": pa.array(value[exists], mask=~is_leaf),
        "gain": pa.array(gain[exists], mask=is_leaf),
        "cover": cover[exists],
    }
    offsets = np.searchsorted(fit, np.arange(len(params) + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
