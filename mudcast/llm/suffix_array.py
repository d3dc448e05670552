"""Remove long byte strings that occur more than once in a corpus, using a sparse suffix array.

Each window of a text selects an anchor based only on its content, so equal windows have equal anchors at the
same offset, and only suffixes that start at anchors need sorting. Suffixes with a unique prefix are filtered
out by hash. The rest are range-partitioned on their prefix using sampled splitters, and each bucket sorts its
suffixes, and the bytes preceding them, with multikey quicksort. Two windows are equal if their common prefixes
are long enough in both sort orders. A hot prefix that is too frequent for one bucket is split across several,
and the windows at the bucket boundaries are then compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from mudcast.llm.arrays import (
    GOLDEN_RATIO_64,
    Anchors,
    to_binary_array,
    byte_sizes,
    mix64,
    sliding_uint64_view,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    flatten_text_bytes,
    winnow,
)
from mudcast.llm.frames import (
    DOC_KEY_COLUMNS,
    ColumnDict,
    total_span_length,
    add_doc_keys,
    map_batch_iterator,
    merge_spans,
    array_or_empty,
    split_batches,
    materialize,
    compute_num_tasks,
    make_text_udf,
    join_on_doc_key,
    unnest_with_results,
)
from mudcast.llm.repeats import (
    flatten_spans,
    lookup_repeated_anchors,
    with_repeated_anchors,
    remove_byte_ranges,
)
from mudcast.operators.columns import with_column_evaluated_once

ANCHOR_PREFIX_BYTES = 32
ANCHORS_PER_BATCH = 1 << 13
SPAN_SCHEMA = "doc long, version long, start long, end long"


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` (Bentley-Sedgewick, vectorized over all unsorted segments)."""
    order, rows, rng = (
        np.empty(len(keys), np.int64),
        np.arange(len(keys)),
        np.random.default_rng(0),
    )
    start, size, depth = np.array([[0], [len(keys)], [0]])
    while len(rows):
        segment = sizes_to_segment_ids(size)
        value = keys[rows, depth[segment]]
        pivot = value[sizes_to_offsets(size)[:-1] + rng.integers(size)][segment]
        masks = value < pivot, value == pivot, value > pivot
        less, equal, greater = (
            np.bincount(segment[mask], minlength=len(size)) for mask in masks
        )
        rows = np.concatenate([rows[mask] for mask in masks])
        start = np.concatenate([start, start + less, start + less + equal])
        size, depth = np.concatenate([less, equal, greater]), np.concatenate(
            [depth, depth + 1, depth]
        )
        done = (size <= 1) | (depth == keys.shape[1])
        row_done = np.repeat(done, size)
        order[concat_ranges(start[done], size[done])] = rows[row_done]
        rows, start, size, depth = (
            rows[~row_done],
            start[~done],
            size[~done],
            depth[~done],
        )
    return order


class SortedStrings:
    """Byte strings padded to a fixed width, with their sort ranks and longest common prefix (LCP) array."""

    def __init__(self, strings: pa.Array):
        self.sizes = byte_sizes(strings)
        self.bytes = np.zeros((len(strings), self.sizes.max() // 8 * 8 + 8), np.uint8)
        self.bytes[np.arange(self.bytes.shape[1]) < self.sizes[:, None]] = (
            flatten_text_bytes(strings)[0]
        )
        order = multikey_quicksort(self.bytes.view(">u8").astype(np.uint64))
        differs = self.bytes[order[1:]] != self.bytes[order[:-1]]
        differs[:, -1] = True
        self.rank = np.argsort(order)
        self.common = differs.argmax(axis=1)

    def classes(self, depth: int) -> np.ndarray:
        """Return zero-based equivalence class ids, indexed by rank, grouping strings by their first ``depth`` bytes."""
        return sizes_to_offsets(self.common < depth)


def _select_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, prefix_bytes: int
) -> tuple[Anchors, np.ndarray]:
    """Return the anchors of all windows and a hash of the first ``prefix_bytes`` bytes at each anchor."""
    uint64_view = sliding_uint64_view(np.append(data, np.zeros(8, np.uint8)))
    anchors = winnow(
        lambda positions: ~uint64_view[positions] * GOLDEN_RATIO_64,
        offsets,
        length,
        prefix_bytes,
    )
    hashes = np.zeros(len(anchors.at), np.uint64)
    for byte_offset in [*range(0, prefix_bytes - 8, 8), prefix_bytes - 8]:
        hashes = mix64(hashes + uint64_view[anchors.at + byte_offset])
    return anchors, hashes


def _extract_suffixes(
    batch: pa.RecordBatch, length: int, prefix_bytes: int, crowd: int
) -> Iterator[ColumnDict]:
    """Yield the suffix and the reversed preceding bytes at each repeated anchor, truncated to the anchor's windows.

    Duplicates within a batch are resolved locally: their spans are emitted directly, and only one copy is shuffled.
    Anchors that occur more than ``crowd`` times are flagged as hot keys in the ``crowded`` column.
    """
    data, offsets = flatten_text_bytes(batch["text"])
    anchors, hashes = _select_anchors(data, offsets, length, prefix_bytes)
    is_repeated, counts, _ = lookup_repeated_anchors(hashes, batch["repeats"])
    anchors = anchors.where(is_repeated)

    def build_spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> ColumnDict:
        keys = {name: batch[name].take(row) for name in DOC_KEY_COLUMNS}
        return {**keys, "start": start - offsets[row], "end": end - offsets[row]}

    for chunk_start in range(0, len(counts), ANCHORS_PER_BATCH):
        row, anchor_pos, start, last = anchors.where(
            slice(chunk_start, chunk_start + ANCHORS_PER_BATCH)
        )
        end = last + length
        suffix = to_binary_array(
            data[concat_ranges(anchor_pos, end - anchor_pos)],
            sizes_to_offsets(end - anchor_pos),
        )
        preceding = to_binary_array(
            data[-concat_ranges(1 - anchor_pos, anchor_pos - start)],
            sizes_to_offsets(anchor_pos - start),
        )
        codes = [
            strings.dictionary_encode().indices.to_numpy()
            for strings in (suffix, preceding)
        ]
        _, unique_idx, inverse, copy_counts = np.unique_all(
            codes[0] * ANCHORS_PER_BATCH + codes[1]
        )
        suffix_columns = {
            "suffix": suffix.take(unique_idx),
            "before": preceding.take(unique_idx),
            "crowded": counts[chunk_start + unique_idx] > crowd,
        }
        yield build_spans(
            row[unique_idx], start[unique_idx], end[unique_idx]
        ) | suffix_columns

        row, start, end = (
            column[copy_counts[inverse] > 1] for column in (row, start, end)
        )
        is_start = mark_run_starts(row) | (start > np.roll(end, 1))
        yield build_spans(
            row[is_start], start[is_start], end[np.roll(is_start, -1)]
        ) | dict.fromkeys(suffix_columns, pa.nulls(is_start.sum()))


def _match_bucket(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[ColumnDict]:
    """Yield the spans that repeat within a bucket, and each boundary ``window`` that may repeat in another bucket."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    batches.clear()
    forward = SortedStrings(bucket["suffix"])
    backward = SortedStrings(bucket["before"])
    anchor_pos = bucket["start"].to_numpy() + backward.sizes
    is_hot = bucket["crowded"].to_numpy(zero_copy_only=False)
    bucket, suffix_order = bucket.select(DOC_KEY_COLUMNS), np.argsort(forward.rank)
    min_lookback = (length - forward.sizes)[suffix_order]
    max_lookback = backward.sizes[suffix_order]
    start, end = anchor_pos.copy(), anchor_pos.copy()

    def build_spans(
        indices: np.ndarray, start: np.ndarray, end: np.ndarray, window: pa.Array
    ) -> ColumnDict:
        return {
            **{name: bucket[name].take(indices) for name in DOC_KEY_COLUMNS},
            "start": start,
            "end": end,
            "window": window,
        }

    for lookback in range(min_lookback.min(), max_lookback.max() + 1):
        suffixes = suffix_order[(min_lookback <= lookback) & (lookback <= max_lookback)]
        tail_classes = forward.classes(length - lookback)
        tail = tail_classes[forward.rank[suffixes]]
        head = backward.classes(lookback)[backward.rank[suffixes]]
        window_order = np.argsort(tail * len(anchor_pos) + head, kind="stable")
        suffixes = suffixes[window_order]
        is_first = mark_run_starts(tail, head[window_order])
        repeats = suffixes[~(is_first & np.roll(is_first, -1))]
        start[repeats], end[repeats] = anchor_pos[repeats] - lookback, np.maximum(
            end[repeats], anchor_pos[repeats] - lookback + length
        )

        boundary = suffixes[
            is_first & is_hot[suffixes] & ((tail == 0) | (tail == tail_classes[-1]))
        ]
        if len(boundary):
            window_bytes = np.hstack(
                [
                    backward.bytes[boundary, :lookback][:, ::-1],
                    forward.bytes[boundary, : length - lookback],
                ]
            )
            windows = to_binary_array(
                window_bytes.ravel(), np.arange(len(boundary) + 1) * length
            )
            yield build_spans(
                boundary,
                anchor_pos[boundary] - lookback,
                anchor_pos[boundary] - lookback + length,
                windows,
            )
    matched = np.flatnonzero(start < end)
    yield build_spans(matched, start[matched], end[matched], pa.nulls(len(matched)))


def _find_repeated_spans(docs: DataFrame, length: int, bucket_size: int) -> DataFrame:
    prefix_bytes = min(ANCHOR_PREFIX_BYTES, length)

    def find_anchors(texts: pa.Array) -> tuple[Anchors, np.ndarray, np.ndarray]:
        data, offsets = flatten_text_bytes(texts)
        return *_select_anchors(data, offsets, length, prefix_bytes), offsets

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        for batch in split_batches(batches):
            yield from _extract_suffixes(batch, length, prefix_bytes, bucket_size // 2)

    texts = with_repeated_anchors(docs, find_anchors, once_per_text=False)
    extracted = materialize(
        map_batch_iterator(
            texts,
            extract_suffixes,
            f"{SPAN_SCHEMA}, suffix binary, before binary, crowded boolean",
        )
    )
    suffixes = extracted.where(col("crowded").isNotNull())
    is_hot = col("crowded")
    buckets = suffixes.repartitionByRange(
        compute_num_tasks(docs.sparkSession, suffixes.count(), bucket_size),
        when(is_hot, col("suffix")).otherwise(substring("suffix", 1, prefix_bytes)),
        when(is_hot, xxhash64("version", "start")),
    )
    matches = map_batch_iterator(
        buckets,
        lambda batches: _match_bucket(batches, length),
        f"{SPAN_SCHEMA}, window binary",
    )
    matches = materialize(matches.withColumn("window", unhex(sha2("window", 256))))
    boundaries = matches.dropna(subset="window").withColumn(
        "buckets", count("*").over(Window.partitionBy("window"))
    )
    span_dfs = (
        extracted.where(is_hot.isNull()),
        matches.where(col("window").isNull()),
        boundaries.where("buckets > 1"),
    )
    in_batch, in_bucket, cross_bucket = (
        df.select(*DOC_KEY_COLUMNS, "start", "end") for df in span_dfs
    )
    return materialize(merge_spans(in_batch.union(in_bucket).union(cross_bucket)))


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> ColumnDict:
    (data, offsets), (row, start, end) = flatten_text_bytes(texts), flatten_spans(spans)
    return {
        "kept": remove_byte_ranges(
            data, offsets, offsets[row] + start, offsets[row] + end
        )
    }


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = 60_000,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap, are in the same text or are in duplicate rows.
    Substrings never span texts and are matched against the original input. ``bucket_size`` is the approximate
    maximum number of suffixes sorted per task and does not affect the result.

    Adds ``n_bytes``, the removed ``spans`` of UTF-8 bytes, ``n_removed`` and the remaining bytes as ``kept``. The
    text is replaced with those bytes, with U+FFFD substituted for any partially removed character.
    """
    if length < 8 or bucket_size < 2:
        raise ValueError("length must be at least 8 and bucket_size at least 2")
    docs_with_spans = join_on_doc_key(
        docs,
        _find_repeated_spans(add_doc_keys(docs, id_col, text_col), length, bucket_size),
        id_col,
        text_col,
    )
    remaining_bytes = make_text_udf(_remove_byte_spans, "kept binary")("text", "spans")[
        "kept"
    ]
    return unnest_with_results(
        with_column_evaluated_once(docs_with_spans, "kept", remaining_bytes),
        **{text_col: make_valid_utf8(col("kept").cast("string"))},
        n_bytes=octet_length("text").cast("long"),
        spans=array_or_empty("spans"),
        n_removed=total_span_length(array_or_empty("spans")),
        kept=col("kept"),
    )
