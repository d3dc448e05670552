"""Bin-pack document pieces into few fixed-capacity sequences, using exact fills followed by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing plan is computed from a histogram of piece lengths. Its
size depends on the capacity rather than the corpus size. Spark then assigns row numbers within each length, and
each piece looks up its slot in the plan.

An exact fill can use up short pieces that later sequences need. The planner therefore tries several variants:
complements of up to one, two and three pieces, rolling back the later fills, and withholding the longest pieces.
It selects the plan with the fewest sequences.
"""

import math
import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from mudcast.llm.arrays import to_struct_array, sizes_to_offsets
from mudcast.llm.frames import quoted, share, materialize, unnest_with_results

MIN_SALTS = 64
PIECES_PER_SORT = 1 << 20
# Number of steps in which exact fills are rolled back.
UNDO_STEPS = 4
# Fractions of the pieces, longest first, to withhold from exact fills in additional candidate plans.
WITHHELD_FRACTIONS = (0.1, 0.2, 0.3, 0.4, 0.5)


class PackingPattern(NamedTuple):
    """A sequence layout: ``pieces`` maps piece length to count, and ``sequences`` is how many sequences use it."""

    pieces: Counter
    sequences: int


class PieceInventory:
    """Unassigned pieces, indexed by length and by the sum of two lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.singles = (counts > 0).astype(np.int64)
        self.pairs = np.rint(
            np.fft.irfft(np.fft.rfft(self.singles, 2 * len(counts)) ** 2)
        ).astype(np.int64)

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or zero if there is none."""
        return int(np.flatnonzero(self.singles[: limit + 1]).max(initial=0))

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            self.singles[length] = 0
            self.pairs[length : length + len(self.singles)] -= 2 * self.singles
            self.pairs[2 * length] -= 1

    def repeats(self, pieces: Counter) -> int:
        """Return how many sequences made of ``pieces`` the inventory can fill."""
        return min(
            int(self.counts[length]) // count for length, count in pieces.items()
        )

    def _pairs_of(self, total: int, min_length: int) -> Iterator[tuple[int, int]]:
        shorter_lengths = np.arange(total // 2, min_length - 1, -1)
        for length in shorter_lengths[
            self.singles[shorter_lengths] * self.singles[total - shorter_lengths] > 0
        ].tolist():
            yield total - length, length

    def complements(self, gap: int, max_pieces: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to ``max_pieces`` available lengths (at most three) that sum to ``gap``.

        Balanced splits come first, which saves short pieces for gaps that nothing else can fill.
        """
        if not gap:
            yield ()
        if self.singles[gap]:
            yield (gap,)
        if max_pieces > 1 and self.pairs[gap]:
            yield from self._pairs_of(gap, 1)
        shortest_lengths = np.arange(gap // 3 if max_pieces > 2 else 0, 0, -1)
        for length in shortest_lengths[
            self.singles[shortest_lengths] * self.pairs[gap - shortest_lengths] > 0
        ].tolist():
            yield from (
                (*pair, length) for pair in self._pairs_of(gap - length, length)
            )


def _find_exact_fill(
    inventory: PieceInventory, seed_length: int, capacity: int, max_pieces: int
) -> Counter | None:
    """Greedily add the next longest pieces to a seed piece until up to ``max_pieces`` more fill the gap exactly."""
    pieces = Counter({seed_length: 1})
    gap = capacity - seed_length
    length = seed_length
    while True:
        for complement in inventory.complements(gap, max_pieces):
            if inventory.repeats(filled := pieces + Counter(complement)):
                return filled
        length = inventory.longest(
            min(
                gap, length if inventory.counts[length] > pieces[length] else length - 1
            )
        )
        if not length:
            return None
        count = min(
            int(inventory.counts[length]) - pieces[length], max(1, gap // length - 3)
        )
        pieces[length] += count
        gap -= length * count


def _best_fit_decreasing(counts: Counter, capacity: int) -> list[PackingPattern]:
    """Run best-fit decreasing, processing equal-length pieces and identical sequences in bulk."""
    open_bins = [(capacity, PackingPattern(Counter(), counts.total()))]
    get_free_space = itemgetter(0)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (pieces, available) = open_bins.pop(
                bisect_left(open_bins, length, key=get_free_space)
            )
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(available, remaining // per_sequence)
            extended_pattern = PackingPattern(
                pieces + Counter({length: per_sequence}), num_sequences
            )
            insort(
                open_bins,
                (free_space - per_sequence * length, extended_pattern),
                key=get_free_space,
            )
            if num_sequences < available:
                insort(
                    open_bins,
                    (free_space, PackingPattern(pieces, available - num_sequences)),
                    key=get_free_space,
                )
            remaining -= per_sequence * num_sequences
    return [pattern for _, pattern in open_bins if pattern.pieces]


def _plan_exact_fills(counts: np.ndarray, max_pieces: int) -> list[PackingPattern]:
    """Return patterns that fill a sequence exactly, starting from the longest pieces."""
    capacity = len(counts) - 1
    inventory = PieceInventory(counts)
    exact_fills = []
    while longest := inventory.longest(capacity):
        if pieces := _find_exact_fill(inventory, longest, capacity, max_pieces):
            exact_fills.append(PackingPattern(pieces, inventory.repeats(pieces)))
            for length, count in pieces.items():
                inventory.take(length, count * exact_fills[-1].sequences)
        else:
            inventory.take(longest, inventory.counts[longest])
    return exact_fills


def _iter_candidate_plans(counts: np.ndarray) -> Iterator[list[PackingPattern]]:
    """Yield plans that combine varying sets of exact fills with best-fit decreasing, then plain best-fit decreasing."""

    def complete_plan(exact_fills: list[PackingPattern]) -> list[PackingPattern]:
        remaining = Counter(dict(enumerate(counts.tolist()[1:], 1)))
        for pieces, num_sequences in exact_fills:
            remaining.subtract(
                {length: count * num_sequences for length, count in pieces.items()}
            )
        return exact_fills + _best_fit_decreasing(+remaining, len(counts) - 1)

    for max_pieces in 3, 2, 1:
        exact_fills = _plan_exact_fills(counts, max_pieces)
        for num_fills in range(
            len(exact_fills), 0, -math.ceil(len(exact_fills) / UNDO_STEPS) or -1
        ):
            yield complete_plan(exact_fills[:num_fills])
    tail_fractions = np.cumsum(counts[::-1])[::-1] / max(counts.sum(), 1)
    for fraction in WITHHELD_FRACTIONS:
        yield complete_plan(_plan_exact_fills(counts * (tail_fractions > fraction), 2))
    yield complete_plan([])


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` pieces of each length ``n`` into sequences of ``len(counts) - 1`` tokens.

    The plan never uses more sequences than best-fit decreasing.
    """

    def count_sequences(plan: list[PackingPattern]) -> int:
        return sum(pattern.sequences for pattern in plan)

    total_tokens = sum(length * count for length, count in enumerate(counts.tolist()))
    plans = []
    for plan in _iter_candidate_plans(counts):
        if (count_sequences(plan) - 1) * (len(counts) - 1) < total_tokens:
            return plan
        plans.append(plan)
    return min(plans, key=count_sequences)


class SlotIndex:
    """Maps slot numbers to a sequence id and offset. A plan's slots are numbered in ascending order of piece length."""

    def __init__(self, plan: list[PackingPattern]):
        groups, sequence_id = [], 0
        for pattern in plan:
            offset = 0
            for length, count in pattern.pieces.items():
                groups.append((length, sequence_id, offset, count, pattern.sequences))
                offset += length * count
            sequence_id += pattern.sequences
        columns = np.array(sorted(groups), np.int64).reshape(-1, 5).T
        self.length, self.sequence, self.offset, self.count, num_sequences = columns
        self.first = sizes_to_offsets(self.count * num_sequences)

    def find(self, slot_numbers: np.ndarray) -> pa.StructArray:
        group_idx = np.searchsorted(self.first, slot_numbers, "right") - 1
        sequence_idx, position = np.divmod(
            slot_numbers - self.first[group_idx], self.count[group_idx]
        )
        offset = self.offset[group_idx] + position * self.length[group_idx]
        return to_struct_array(
            sequence_id=self.sequence[group_idx] + sequence_idx, offset=offset
        )


def _add_row_number_by_length(pieces: DataFrame, max_count: int) -> DataFrame:
    """Add a zero-based row number per piece length, salting so that skewed lengths are sorted across many tasks."""
    num_salts = max(MIN_SALTS, max_count // PIECES_PER_SORT)
    salted_df = pieces.withColumn("salt", pmod(xxhash64("identity"), lit(num_salts)))
    bucket_counts_df = salted_df.groupBy("length", "salt").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("identity")) - 1
    )
    offsets_df = bucket_counts_df.select(
        "length", "salt", bucket_offset.alias("earlier")
    )
    return salted_df.join(offsets_df, ["length", "salt"]).withColumn(
        "number", col("earlier") + index_in_bucket
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that every sequence is filled contiguously from zero.

    Rows of equal length are ordered by the tie-breaker columns ``ties`` (default: all sortable columns), so the result
    is independent of partitioning. The two output columns overwrite existing columns of the same name; all others pass
    through. Duplicate rows get separate slots. Rows whose length is null or outside 1 to ``capacity`` get nulls in
    both output columns. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    length = col(quoted(length_col)).cast("long").alias("length")
    sortable_cols = [
        name
        for name, dtype in pieces.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    sort_key = struct(*(col("row")[name] for name in ties or sortable_cols))
    rows_df = materialize(pieces.select(struct("*").alias("row"), length)).withColumn(
        "identity", sort_key
    )
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    histogram = rows_df.where(has_valid_length).groupBy("length").count().toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy()] = histogram["count"].to_numpy()
    slot_index = share(pieces.sparkSession, SlotIndex(plan_sequences(counts)))
    slot_offsets = sizes_to_offsets(counts)

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def lookup_slot(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        return slot_index.value.find(
            slot_offsets[lengths.to_numpy()] + row_numbers.to_numpy()
        )

    numbered_df = _add_row_number_by_length(
        rows_df.where(has_valid_length), int(counts.max())
    )
    packed_df = numbered_df.select(
        "row", lookup_slot("length", "number").alias("place")
    ).select("row", "place.*")
    invalid_df = rows_df.where(~has_valid_length).select("row")
    return unnest_with_results(
        packed_df.unionByName(invalid_df, allowMissingColumns=True),
        "sequence_id",
        "offset",
    )
