"""A bounded-size Bloom filter for approximate membership tests on any number of hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftright

BITS_PER_HASH = 16
# The filter is built in blocks of this many bits, each filled by a single task.
STRIP_BITS = 1 << 20
MOST_BITS = 1 << 28


class Sieve(NamedTuple):
    """A single-hash Bloom filter. The false positive rate is at most 1/16 until the size is capped at ``MOST_BITS``."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "Sieve":
        """Build a filter from a materialized column of longs."""
        num_bits = 1 << (hashes.count() * BITS_PER_HASH).bit_length()
        return cls(
            np.zeros(min(max(num_bits, STRIP_BITS), MOST_BITS) // 8, np.uint8)
        ).adding(hashes)

    def adding(self, hashes: DataFrame) -> "Sieve":
        """Return a new filter of the same size with a column of longs added."""
        num_bits = 8 * len(self.bits)
        block_bits = min(num_bits, STRIP_BITS)

        def build_block(words: pa.Table) -> pa.Table:
            block = np.zeros(block_bits // 64, "<i8")
            block[words["word"].to_numpy() % len(block)] = words["bits"].to_numpy()
            return pa.table(
                {
                    "strip": words["strip"][:1],
                    "bits": [pa.compress(block, "zstd", asbytes=True)],
                }
            )

        positions = hashes.toDF("hash").select(
            col("hash").bitwiseAND(num_bits - 1).alias("place")
        )
        bit_mask = expr("shiftleft(1L, int(place & 63))")
        words = positions.groupBy(shiftright("place", 6).alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        blocks = words.withColumn(
            "strip", expr(f"word div {block_bits // 64}")
        ).groupBy("strip")
        bits = self.bits.copy().reshape(-1, block_bits // 8)
        for block_id, compressed in blocks.applyInArrow(
            build_block, "strip long, bits binary"
        ).collect():
            bits[block_id] |= np.frombuffer(
                pa.decompress(compressed, block_bits // 8, "zstd"), np.uint8
            )
        return Sieve(bits.ravel())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each 64-bit hash may have been added. There are no false negatives."""
        positions = hashes.view(np.int64) & (8 * len(self.bits) - 1)
        return (
            self.bits.take(positions >> 3) >> (positions.astype(np.uint8) & 7) & 1
        ).view(bool)
