"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mudcast.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    mix64,
    sliding_uint64_view,
    sizes_to_offsets,
    concat_ranges,
    flatten_text_bytes,
)

SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def make_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and, if ``lower`` is set, A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


CASE_SENSITIVE_TABLE = make_translation_table(WHITE_SPACE, lower=False)
LOWER_CASE_TABLE = make_translation_table(WHITE_SPACE, lower=True)
ALPHANUMERIC_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower=True)


def _binary_scalar(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        data, offsets = flatten_text_bytes(
            pc.binary_join_element_wise(
                _binary_scalar(b""), texts, _binary_scalar(b" ")
            )
        )
        self.data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = self.data != SPACE
        self.edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self.edges[::2].copy(), self.edges[1::2]
        self.sizes = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to eight bytes as an integer."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & PREFIX_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the full bytes of each word."""
        hashes = mix64(self.heads()) + self.sizes.astype(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(self.sizes > 8)
        extra_chunk_counts = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            sliding_uint64_view(self.data)[self.starts[word_indices] + chunk_offsets]
            & PREFIX_BYTE_MASKS[np.minimum(self.sizes[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(chunks) + chunk_offsets.astype(np.uint64)),
            sizes_to_offsets(extra_chunk_counts)[:-1],
        )
        return hashes

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        words_and_gaps = to_binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces into phrases of ``counts`` words each."""
        return pc.binary_join(
            to_list_array(self.strings(indices), counts), _binary_scalar(b" ")
        ).cast(pa.binary())
