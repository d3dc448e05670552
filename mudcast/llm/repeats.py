"""Helpers shared by the two substring deduplication operators: finding repeated anchors and removing text spans."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, inline, struct, xxhash64

from mudcast.llm.arrays import (
    Anchors,
    to_binary_array,
    to_list_array,
    to_struct_array,
    list_sizes,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_first_indices,
)
from mudcast.llm.frames import (
    ColumnDict,
    map_batch_iterator,
    map_text_batches,
    scratch,
    share,
    materialize,
)
from mudcast.llm.sieve import Sieve

# Text segment size, in positions. Anchors in the same segment share the same candidate ``home`` key.
HOME_POSITIONS = 256


def with_repeated_anchors(
    df: DataFrame,
    find_anchors: Callable[[pa.Array], tuple[Anchors, np.ndarray, np.ndarray]],
    once_per_text: bool,
) -> DataFrame:
    """Return the keyed texts containing anchors that occur more than once in the corpus, listed in ``repeats``.

    ``find_anchors`` returns a batch's anchors, their hashes and its text offsets. Each entry in ``repeats`` has the
    ``hash``, its ``count`` and its ``home``: the key of one text segment containing the anchor, identical for all
    occurrences. The texts are scanned once. The hashes are shuffled once for counting, and again only if they pass
    a membership filter built from the repeated hashes. A collision only causes a harmless false positive.
    """

    def extract_distinct_anchors(batch: pa.RecordBatch) -> ColumnDict:
        anchors, hashes, offsets = find_anchors(batch["text"])
        _, first_idx, counts = np.unique(
            hashes + mix64(anchors.row.view(np.uint64)),
            return_index=True,
            return_counts=True,
        )
        order = np.argsort(first_idx)
        row_idx, positions, _, _ = anchors.where(first_idx[order])
        distinct_anchors = to_struct_array(
            hash=hashes[first_idx[order]].view(np.int64),
            count=np.ones_like(counts) if once_per_text else counts[order],
            stretch=(positions - offsets[row_idx]) // HOME_POSITIONS,
        )
        return {
            "version": batch["version"],
            "anchors": to_list_array(
                distinct_anchors, np.bincount(row_idx, minlength=len(batch))
            ),
        }

    def prefilter_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        for batch in batches:
            hashes = batch["hash"].flatten().to_numpy()
            row_idx = sizes_to_segment_ids(list_sizes(batch["hash"]))
            is_candidate = hash_filter.value.holds(hashes)
            yield {
                "version": batch["version"].take(row_idx[is_candidate]),
                "hash": hashes[is_candidate],
            }

    ddl = "version long, anchors array<struct<hash: long, count: long, stretch: long>>"
    with scratch(
        map_text_batches(df.select("version", "text"), extract_distinct_anchors, ddl)
    ) as anchors_df:
        count = F.sum("count").alias("count")
        home_key = F.min(xxhash64("version", "stretch")).alias("home")
        hash_counts_df = (
            anchors_df.select("version", inline("anchors"))
            .groupBy("hash")
            .agg(count, home_key)
        )
        repeated_df = materialize(hash_counts_df.where("count > 1"))
        hash_filter = share(df.sparkSession, Sieve.of(repeated_df.select("hash")))
        candidates_df = map_batch_iterator(
            anchors_df.select("version", "anchors.hash"),
            prefilter_hashes,
            "version long, hash long",
        )
        repeats = collect_set(struct("hash", "count", "home")).alias("repeats")
        text_repeats_df = materialize(
            candidates_df.join(repeated_df.hint("shuffle_hash"), "hash")
            .groupBy("version")
            .agg(repeats)
        )
    hash_filter.destroy()
    return df.drop("row").join(text_repeats_df.hint("shuffle_hash"), "version")


def lookup_repeated_anchors(
    hashes: np.ndarray, repeats: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the batch's anchors found in ``repeats``, plus the ``count`` and ``home`` of each match."""
    flat_repeats = repeats.flatten()
    indices = find_first_indices(hashes.view(np.int64), flat_repeats.field("hash"))
    matches = flat_repeats.take(indices[indices >= 0])
    return (
        indices >= 0,
        matches.field("count").to_numpy(),
        matches.field("home").to_numpy(),
    )


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten an array of span lists into row indices, start positions and end positions."""
    flat_spans = spans.flatten()
    return (
        sizes_to_segment_ids(list_sizes(spans)),
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts in ``data``. Ranges must be sorted, disjoint and not cross text boundaries."""
    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return to_binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )
