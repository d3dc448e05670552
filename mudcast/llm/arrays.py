"""NumPy and Arrow helpers for the ragged arrays that represent batches of texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
CACHED_POSITIONS = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment; empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_first_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if not found."""
    values, value_set = (
        pa.array(arr) if isinstance(arr, np.ndarray) else arr
        for arr in (values, value_set)
    )
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch consecutive items into slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Nest ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip equal-length arrays into a struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment of ``data``. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or zero for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or zero for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of every eight-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete n-gram of ``ngram_size`` consecutive elements."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


class Anchors(NamedTuple):
    """Winnowing anchors: in text ``row``, windows starting from ``first`` to ``last`` selected position ``at``."""

    row: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Anchors":
        return Anchors(*(column[selector] for column in self))


def winnow(
    hash_fn: Callable[[slice], np.ndarray],
    offsets: np.ndarray,
    window_size: int,
    ngram_size: int,
) -> Anchors:
    """Select the leftmost minimum-hash n-gram in each sliding window of ``window_size`` elements of a text.

    ``hash_fn`` returns the hashes of the n-grams starting at a slice of positions. Selection depends only on
    the window's content, so identical windows select the same n-gram at the same relative offset.
    """
    num_windows = int(offsets[-1]) - window_size + 1
    ngrams_per_window = window_size - ngram_size + 1
    if num_windows <= 0:
        return Anchors(*[np.zeros(0, np.int64)] * 4)
    starts, positions = [], []
    for batch_start in range(0, num_windows, CACHED_POSITIONS):
        batch_end = (
            min(batch_start + CACHED_POSITIONS, num_windows) + ngrams_per_window - 1
        )
        minima = hash_fn(slice(batch_start, batch_end)) & ~LOW_32_BITS_MASK | np.arange(
            batch_start, batch_end, dtype=np.uint64
        )
        span = 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        run_starts = np.flatnonzero(mark_run_starts(minima))
        starts.append(run_starts + batch_start)
        positions.append((minima[run_starts] & LOW_32_BITS_MASK).astype(np.int64))
    starts = np.concatenate(starts)
    positions = np.concatenate(positions)
    is_run_start = mark_run_starts(positions)
    starts = starts[is_run_start]
    positions = positions[is_run_start]
    row = np.searchsorted(offsets, positions, "right") - 1
    first = np.maximum(starts, offsets[row])
    last = np.minimum(
        np.append(starts[1:], num_windows) - 1, offsets[row + 1] - window_size
    )
    return Anchors(row, positions, first, last).where(first <= last)
