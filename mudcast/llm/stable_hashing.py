"""p-stable LSH tables (Datar et al., 2004) with multi-probe querying (Lv et al., 2007)."""

import heapq
from typing import NamedTuple

import numpy as np

from mudcast.llm.arrays import mix64

# Slot width, in standard deviations of a unit vector's projection.
SLOT_WIDTH = 3.0
# Number of candidate perturbations a query ranks per bucket it probes.
CHOICE = 2


def generate_perturbation_sets(num_hashes: int, num_sets: int) -> np.ndarray:
    """Return the ``num_sets`` perturbation sets with the lowest expected cost as 0/1 rows, the empty set first.

    A set lists the slot boundaries to cross. Boundaries are numbered from nearest to farthest, so ``j`` and
    ``2 * num_hashes - 1 - j`` are the two sides of one slot, and no set contains both. The costs are the expected
    squares of the sorted boundary distances.
    """
    rank = np.arange(1, num_hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    costs = [*near_costs, *(1 - rank / (num_hashes + 1) + near_costs)[::-1]]
    selected = [()]
    heap = [(cost, (0,)) for cost in costs[:1]]
    while heap and len(selected) < num_sets:
        cost, (*prefix, last) = heapq.heappop(heap)
        is_valid = 2 * num_hashes - 1 - last not in prefix
        if is_valid:
            selected.append((*prefix, last))
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (cost - costs[last] + costs[last + 1], (*prefix, last + 1))
            )
            if is_valid:
                heapq.heappush(
                    heap, (cost + costs[last + 1], (*prefix, last, last + 1))
                )
    perturbations = np.zeros((len(selected), 2 * num_hashes))
    for row, boundaries in zip(perturbations, selected):
        row[list(boundaries)] = 1
    return perturbations


class HashTable(NamedTuple):
    """An LSH table of Gaussian projections (``lines``), quantized into slots at random ``offsets``.

    A bucket is a combination of one slot per projection.
    """

    lines: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray

    @classmethod
    def drawn(
        cls, dimensions: int, num_hashes: int, rng: np.random.Generator
    ) -> "HashTable":
        """Sample a table of Gaussian projections, orthogonalized in blocks to avoid redundant directions."""
        gaussian = rng.normal(size=(num_hashes, dimensions))
        bases = (
            np.linalg.qr(gaussian[start : start + dimensions].T).Q.T
            for start in range(0, num_hashes, dimensions)
        )
        projections = (
            np.vstack(list(bases))
            * np.linalg.norm(gaussian, axis=1, keepdims=True)
            / SLOT_WIDTH
        )
        # Bound the factors so that their sums remain exact integers in double precision.
        return cls(
            projections,
            rng.random(num_hashes),
            rng.integers(1, 2**44, num_hashes).astype(float),
        )

    def shortened(self, num_hashes: int) -> "HashTable":
        """Return the table truncated to its first ``num_hashes`` projections, which gives larger buckets."""
        return HashTable(*(field[:num_hashes] for field in self))

    def _keys(self, sums: np.ndarray) -> np.ndarray:
        return mix64(sums.astype(np.int64).view(np.uint64)).view(np.int64)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point."""
        return self._keys(np.floor(points @ self.lines.T + self.offsets) @ self.factors)

    def probes(
        self, points: np.ndarray, perturbations: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Return the keys of each point's ``num_probes`` best buckets among ``perturbations``, its own bucket first.

        A neighbour's projection is normally distributed around the point's, so the probability of finding it across
        a set of slot boundaries decreases with the sum of their squared distances.
        """
        slots, fractions = np.divmod(points @ self.lines.T + self.offsets, 1)
        distances = np.hstack([fractions, 1 - fractions])
        deltas = np.concatenate([-self.factors, self.factors])
        order = np.argsort(distances, axis=1)
        costs = np.take_along_axis(distances, order, 1) ** 2 @ perturbations.T
        sums = (slots @ self.factors)[:, None] + deltas[order] @ perturbations.T
        return self._keys(
            np.take_along_axis(sums, np.argsort(costs, axis=1)[:, :num_probes], 1)
        )
