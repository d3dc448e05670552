"""NumPy kernels for a single scoring task: compute a stored model's margins and Shapley values for a batch of rows."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa


def feature_matrix(
    batch: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Return a (row, feature) matrix. Missing values become the largest float, so they never fall below a threshold."""
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in features]
    return np.nan_to_num(
        np.array(columns, float).reshape(len(features), len(batch)).T,
        nan=np.finfo(float).max,
    )


class Ensemble:
    """A tree ensemble flattened into a list of leaves.

    For each feature, a leaf stores the interval ``[low, high)`` of values that reach it, and ``share``,
    the fraction of training cover that followed its path at the splits on that feature.
    """

    def __init__(
        self, features: Sequence[str], base_margin: float, nodes: pa.StructArray
    ):
        self.features = list(features)
        self.base_margin = base_margin
        fields = {
            name: nodes.field(name).to_numpy(zero_copy_only=False)
            for name in nodes.type.names
        }
        tree = fields["tree"].astype(np.int64)
        cover = fields["cover"]
        keys = (tree << 32) + fields["node"]
        key_order = np.argsort(keys)

        (node_idx,) = (fields["node"] == 0).nonzero()
        regions = np.array([-np.inf, np.inf, 1.0])[:, None, None] * np.ones(
            (len(node_idx), len(features))
        )
        leaves_by_level = []
        while len(node_idx):
            is_leaf = np.isnan(fields["feature"][node_idx])
            leaves_by_level.append((node_idx[is_leaf], regions[:, is_leaf]))
            splits = node_idx[~is_leaf]
            parent = np.tile(splits, 2)
            child = np.concatenate(
                [fields["yes_node"][splits], fields["no_node"][splits]]
            ).astype(np.int64)
            node_idx = key_order[
                np.searchsorted(keys, (tree[parent] << 32) + child, sorter=key_order)
            ]
            low, high, cover_fraction = regions = np.tile(
                regions[:, ~is_leaf], (1, 2, 1)
            )
            split_idx = np.arange(len(node_idx)), fields["feature"][parent].astype(int)
            is_yes = split_idx[0] < len(splits)
            threshold = fields["threshold"][parent]
            low[split_idx] = np.maximum(
                low[split_idx], np.where(is_yes, -np.inf, threshold)
            )
            high[split_idx] = np.minimum(
                high[split_idx], np.where(is_yes, threshold, np.inf)
            )
            cover_fraction[split_idx] *= cover[node_idx] / cover[parent]

        leaves = np.concatenate([node_idx for node_idx, _ in leaves_by_level])
        tree_order = np.argsort(tree[leaves], kind="stable")
        self.depth = len(leaves_by_level) - 1
        self.value = fields["leaf"][leaves[tree_order]]
        self.low, self.high, self.share = (
            np.hstack([regions for _, regions in leaves_by_level])[:, tree_order]
            .transpose(0, 2, 1)
            .copy()
        )

    @classmethod
    def of(cls, models: pa.Table | pa.RecordBatch, row: int = 0) -> "Ensemble":
        """Load the model from one row of a model table."""
        return cls(
            models["features"][row].as_py(),
            models["base_margin"][row].as_py(),
            models["nodes"][row].values,
        )

    def _passes(self, batch: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield a (row, leaf) mask per feature that is true where the row's value lies in the leaf's interval."""
        for values, low, high in zip(
            feature_matrix(batch, self.features).T, self.low, self.high
        ):
            # All values between adjacent thresholds give the same result, so only compare the thresholds.
            lower_bounds = np.unique(low)
            in_interval = (low <= lower_bounds[:, None]) & (
                lower_bounds[:, None] < high
            )
            yield in_interval.take(
                np.searchsorted(lower_bounds, values, side="right") - 1, axis=0
            )

    def _steps(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the predicted leaf values with shape (row, tree)."""
        in_leaf = reduce(
            np.logical_and,
            self._passes(batch),
            np.ones((len(batch), len(self.value)), bool),
        )
        leaves = np.flatnonzero(in_leaf).reshape(len(batch), -1)
        leaves -= np.arange(0, in_leaf.size, len(self.value))[:, None]
        return self.value.take(leaves)

    def margins(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each row's log-odds."""
        return self.base_margin + self._steps(batch).sum(axis=1)

    def staged_margins(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each row's log-odds after each boosting round, starting with the base margin."""
        return np.insert(self._steps(batch), 0, self.base_margin, axis=1).cumsum(axis=1)

    def expected_margin(self) -> float:
        """Return the expected log-odds when no feature is known (the SHAP base value)."""
        return float(self.base_margin + self.value @ self.share.prod(axis=0))

    def attributions(self, batch: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Return the exact Shapley values of all rows, as one array per feature.

        If each feature is known with probability t, a leaf's weight is a product with one factor per
        feature. A Shapley value is the integral over t of that product's derivative (Owen, "Multilinear
        Extensions of Games", 1972), a polynomial for which Gauss-Legendre quadrature is exact. It depends
        only on which intervals contain the row, so it is precomputed per leaf and set of intervals. Only
        features on a leaf's path contribute, so the lookup table grows with depth, not with feature count.
        """
        on_path = (self.low > -np.inf) | (self.high < np.inf)
        num_slots = int(on_path.sum(axis=0).max())
        leaves = np.arange(len(self.value))
        feature_order = np.argsort(~on_path, axis=0, kind="stable")
        slots = np.argsort(feature_order, axis=0).clip(max=num_slots)
        indicators = (np.arange(2**num_slots) >> np.arange(num_slots)[:, None]) & 1
        cover_fraction = self.share[feature_order[:num_slots], leaves, None]
        delta = indicators[:, None] - cover_fraction
        table = np.zeros((num_slots + 1, *delta.shape[1:]))
        for point, weight in zip(
            *np.polynomial.legendre.leggauss((num_slots + 1) // 2 or 1)
        ):
            factors = cover_fraction + (point + 1) / 2 * delta
            table[:num_slots] += weight / 2 * factors.prod(axis=0) / factors
        table[:num_slots] *= delta * self.value[:, None]
        bits = (2**slots % 2**num_slots).astype(np.min_scalar_type(2**num_slots))
        table_idx = (
            sum(mask * bit for bit, mask in zip(bits, self._passes(batch)))
            + leaves * 2**num_slots
        )
        return [table[slot, leaves].take(table_idx).sum(axis=1) for slot in slots]
