"""Distributed histogram-based gradient boosting for data that does not fit in a single task.

Rows are binned once and cached in packed blocks. Each tree level takes one pass, in which tasks aggregate weights and
residuals by leaf, feature and bin; only these histograms are sent to the driver. The algorithm matches MLlib's
``GBTClassifier``: least-squares trees fitted to the gradient of the logistic loss, with margins of half the log-odds.
MLlib processes rows one at a time, which is several times slower.
"""

from bisect import bisect_right
from collections.abc import Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from mudcast.models.boosting import BoostingParams

# Number of trees between re-caching blocks with updated margins. In between, each pass applies the pending trees.
TREES_PER_CACHE = 8

# Gains within this relative tolerance differ only by summation order. Ties go to the first feature and bin.
GAIN_TOLERANCE = 1e-10

# For each feature, the upper edge of every bin except the last.
BinEdges = Sequence[list[float]]

# A batch of rows: bin indices by feature, weights, signed weights (positive minus negative class weight) and margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Split(NamedTuple):
    """A split that moves the rows of ``leaf`` whose ``feature`` is above ``bin`` to a new leaf."""

    leaf: int
    feature: int
    bin: int


class Tree(NamedTuple):
    """A regression tree. All rows start in leaf 0; the first split creates leaf 1, the second leaf 2, and so on."""

    splits: list[Split]
    values: np.ndarray  # indexed by leaf


def bins_of(edges: list[float], values: np.ndarray) -> np.ndarray:
    """Return each value's bin index. A value on duplicate edges takes the first binary search hit, as in MLlib."""
    low = np.zeros(len(values), int)
    high = np.full(len(values), len(edges))
    while (active := low < high).any():
        middle = (low + high - 1) // 2
        edge = np.take(edges, middle, mode="clip")
        low = np.where(active & (edge <= values), middle + (edge < values), low)
        high = np.where(active & (edge >= values), middle, high)
    return low.astype(np.min_scalar_type(len(edges)))


def _assign_leaves(binned: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    leaves = np.zeros(binned.shape[1], np.min_scalar_type(len(splits)))
    for new_leaf, split in enumerate(splits, 1):
        goes_right = (leaves == split.leaf) & (binned[split.feature] > split.bin)
        leaves += goes_right * leaves.dtype.type(new_leaf - split.leaf)
    return leaves.astype(np.intp)


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    binned, *weights, margin = block
    return (
        binned,
        *weights,
        sum(
            (tree.values.take(_assign_leaves(binned, tree.splits)) for tree in trees),
            margin,
        ),
    )


def _compute_histograms(
    pending_trees: Sequence[Tree], splits: Sequence[Split], bins: int, block: Block
) -> np.ndarray:
    """Sum the block's weights, weighted residuals and weighted squared residuals by leaf, feature and bin."""
    binned, weight, signed_weight, margin = _update_margins(pending_trees, block)
    prediction = np.tanh(margin)
    residual = signed_weight - weight * prediction
    stats = weight, residual, weight - prediction * (signed_weight + residual)
    offsets = _assign_leaves(binned, splits) * bins
    size = (len(splits) + 1) * bins
    histograms = [
        [np.bincount(idx, stat, size) for stat in stats]
        for idx in (offsets + column for column in binned)
    ]
    return np.reshape(histograms, (len(binned), len(stats), -1, bins)).transpose(
        1, 2, 0, 3
    )


def _find_best_split(
    histograms: np.ndarray, parent_stats: np.ndarray
) -> tuple[int, int, np.ndarray] | None:
    """Return the feature and bin that most reduce a leaf's squared error, and the statistics of both children.

    Returns None if the split does not reduce the variance below that of ``parent_stats``.
    """
    child_stats = np.stack(
        [
            histograms.cumsum(axis=2)[..., :-1],
            histograms[..., :0:-1].cumsum(axis=2)[..., ::-1],
        ],
        axis=1,
    )
    weight, residual, sum_squares = child_stats
    mean = np.divide(residual, weight, out=np.zeros_like(weight), where=weight > 0)
    gain = weight[0] * weight[1] * (mean[0] - mean[1]) ** 2
    if not gain.any():
        return None
    feature, split_bin = np.argwhere(gain >= gain.max() * (1 - GAIN_TOLERANCE))[
        0
    ].tolist()
    variance = (sum_squares - residual * mean)[:, feature, split_bin].sum() / weight[
        :, feature, split_bin
    ].sum()
    if (
        variance
        >= parent_stats[2] / parent_stats[0] - (parent_stats[1] / parent_stats[0]) ** 2
    ):
        return None
    return feature, split_bin, child_stats[:, :, feature, split_bin].T


def _grow_tree(
    blocks: RDD, pending_trees: Sequence[Tree], edges: BinEdges, depth: int, step: float
) -> Tree:
    splits = []
    leaf_stats = []
    bins = max(map(len, edges)) + 1
    for _ in range(max(depth, 1)):
        histograms = blocks.map(
            partial(_compute_histograms, pending_trees, tuple(splits), bins)
        ).reduce(add)
        leaf_stats = leaf_stats or [histograms[:, 0, 0].sum(axis=1)]
        for leaf in range(len(leaf_stats) if depth else 0):
            if best_split := _find_best_split(histograms[:, leaf], leaf_stats[leaf]):
                feature, split_bin, (leaf_stats[leaf], right_stats) = best_split
                leaf_stats.append(right_stats)
                # Route rows by edge value, as scoring does, because rounding can produce duplicate edges.
                splits.append(
                    Split(
                        leaf,
                        feature,
                        bisect_right(edges[feature], edges[feature][split_bin]) - 1,
                    )
                )
    weight, residual, _ = np.transpose(leaf_stats)
    return Tree(splits, step * residual / weight)


def fit_boosted_trees(
    blocks: RDD, edges: BinEdges, setting: BoostingParams
) -> list[Tree]:
    """Fit boosted trees on ``blocks`` binned with ``edges``. The first tree is not scaled by the learning rate."""
    trees = []
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for iteration in range(setting.trees):
            num_cached_trees = iteration - iteration % TREES_PER_CACHE
            if iteration and iteration == num_cached_trees:
                updated_blocks = cached_rdds[-1].map(
                    partial(_update_margins, trees[-TREES_PER_CACHE:])
                )
                cached_rdds.append(updated_blocks.persist(StorageLevel.MEMORY_AND_DISK))
            # The negative gradient of the loss is twice the residual.
            step = 2 * setting.learning_rate if iteration else 1.0
            trees.append(
                _grow_tree(
                    cached_rdds[-1],
                    trees[num_cached_trees:],
                    edges,
                    setting.depth,
                    step,
                )
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees
