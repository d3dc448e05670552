"""Sets of word shingles, and the sketches that stand in for them while candidates are sought."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mudcast.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    hash_ngrams,
    list_sizes,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    segment_sums,
)
from mudcast.llm.words import LOWER_CASE_TABLE, TokenizedTexts

HASHES_PER_WORD = 4
# A set's bitmap has at least so many bits per shingle, and so many in all.
BITS_PER_SHINGLE, LEAST_BITS = 2, 256
WORDS_PER_BATCH = 1 << 17


class ShingleSets:
    """For each text, the sorted hashes of its distinct runs of ``width`` words; of all its words if it has fewer."""

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(texts, LOWER_CASE_TABLE)
        missing = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], missing), 0)
        counts = np.maximum(words.counts + missing - width + 1, 0)
        hashes = hash_ngrams(padded, width)[
            concat_ranges(sizes_to_offsets(words.counts + missing)[:-1], counts)
        ].view(np.int64)
        borders = sizes_to_offsets(counts)
        for own in np.split(hashes, borders[1:-1]):
            own.sort()
        fresh = mark_run_starts(hashes, sizes_to_segment_ids(counts))
        self.hashes = hashes[fresh].view(np.uint64)
        self.sizes = segment_sums(fresh.astype(np.int64), borders)
        self.offsets = sizes_to_offsets(self.sizes)

    def digests(self) -> list[np.ndarray]:
        """Two longs that identify each set."""
        return [
            segment_sums(part, self.offsets).view(np.int64)
            for part in (self.hashes, mix64(self.hashes + GOLDEN_RATIO_64))
        ]

    def signatures(self, words: int) -> np.ndarray:
        """By set, ``words`` longs that each hold four 16-bit MinHash values."""
        values = self.hashes.astype(np.uint32) | 1
        filled = self.sizes > 0
        factors = (
            mix64(
                np.arange(1, words * HASHES_PER_WORD + 1, dtype=np.uint64)
                * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        least = np.zeros((len(self.sizes), len(factors)), np.uint16)
        starts = self.offsets[:-1][filled]
        for number, factor in enumerate(factors):
            least[filled, number] = np.minimum.reduceat(values * factor, starts) >> 1
        return least.view(np.int64)

    def parities(self) -> pa.Array:
        """By set, a bitmap of longs in which each shingle flips one bit. Its size is a power of two to suit the set."""
        bits = 1 << np.ceil(
            np.log2(np.maximum(BITS_PER_SHINGLE * self.sizes, LEAST_BITS))
        ).astype(np.int64)
        row = sizes_to_segment_ids(self.sizes)
        starts = sizes_to_offsets(bits)
        flips = np.bincount(
            starts[row] + (self.hashes.view(np.int64) & (bits[row] - 1)),
            minlength=starts[-1],
        )
        return to_list_array(
            np.packbits(flips.astype(np.uint8) & 1).view(np.int64), bits // 64
        )


class ParityBitmaps:
    """The bitmaps of some sets. Two differ in no more bits than their sets differ in shingles."""

    def __init__(self, bitmaps: pa.Array):
        self.words = bitmaps.flatten().to_numpy().view(np.uint64)
        self.widths = list_sizes(bitmaps)
        self.starts = sizes_to_offsets(self.widths)

    def folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The bitmaps that some sets would have at a ``width`` that is no greater than their own."""
        matrix = np.empty((len(rows), width), np.uint64)
        for own_width in np.unique(self.widths[rows]).tolist():
            alike = self.widths[rows] == own_width
            words = self.words[self.starts[rows[alike], None] + np.arange(own_width)]
            matrix[alike] = np.bitwise_xor.reduce(
                words.reshape(len(words), -1, width), axis=1
            )
        return matrix

    def flips(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """In how many bits the bitmaps of each pair differ, at the width of the narrower."""
        widths = np.minimum(self.widths[one], self.widths[other])
        flips = np.zeros(len(one), np.int64)
        for width in np.unique(widths).tolist():
            pairs = np.flatnonzero(widths == width)
            needed = np.zeros(len(self.widths), bool)
            needed[one[pairs]] = needed[other[pairs]] = True
            matrix = self.folded(np.flatnonzero(needed), width)
            place = np.cumsum(needed) - 1
            for some in np.array_split(
                pairs, len(pairs) * width // WORDS_PER_BATCH + 1
            ):
                flips[some] = np.bitwise_count(
                    matrix[place[one[some]]] ^ matrix[place[other[some]]]
                ).sum(axis=1)
        return flips


class Threshold(NamedTuple):
    """A least Jaccard similarity as a ratio of integers. The tests work on numbers, arrays and columns alike."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def met_by_overlap(self, overlap, sizes):
        """Whether sets whose sizes add up to ``sizes`` are linked if they share ``overlap`` shingles."""
        return overlap * (self.denominator + self.numerator) >= sizes * self.numerator

    def allows_difference(self, difference, sizes):
        """Whether they are linked if ``difference`` shingles are in just one of them."""
        return self.met_by_overlap(sizes - difference, 2 * sizes)
