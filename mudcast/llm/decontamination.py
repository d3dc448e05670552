"""Find benchmark passages in training documents by winnowing.

Both sides fingerprint each window of words by its k-gram with the minimum hash. A window shared by a document
and a benchmark item selects the same k-gram on both sides, so joining on fingerprints has no false negatives. Each
candidate match is then extended word by word in both directions, and kept if it is at least one window long.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    sort_array,
    zip_with,
)

from mudcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_ngrams,
    concat_ranges,
    winnow,
)
from mudcast.llm.frames import (
    DOC_KEY_COLUMNS,
    ColumnDict,
    total_span_length,
    add_doc_keys,
    map_batch_iterator,
    map_text_batches,
    merge_spans,
    array_or_empty,
    split_batches,
    materialize,
    join_on_doc_key,
    unnest_with_results,
    anti_join_on_doc_key,
)
from mudcast.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

BLOOM_FILTER_WORDS = 1 << 21
FINGERPRINT_TYPE = "struct<hash: long, window: int, position: long, before: array<binary>, onward: array<binary>>"


def _compute_fingerprints(
    words: TokenizedTexts,
    hashes: np.ndarray,
    window: int,
    ngram_size: int,
    bloom_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the row indices and structs of the fingerprints that pass ``bloom_filter``.

    Each struct includes, as context, the words of the windows that selected the fingerprint.
    """
    ngram_size = min(ngram_size, window)
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    anchors = winnow(ngram_hashes.__getitem__, words.offsets, window, ngram_size)
    if bloom_filter is not None:
        anchor_hashes = ngram_hashes[anchors.at]
        anchors = anchors.where(
            bloom_filter[(anchor_hashes >> 6) % BLOOM_FILTER_WORDS]
            >> (anchor_hashes & 63)
            & 1
            == 1
        )
    row_indices, positions, first_window, last_window = anchors
    left_sizes = positions - first_window
    right_sizes = last_window + window - positions
    return row_indices, to_struct_array(
        hash=ngram_hashes[positions].view(np.int64),
        window=np.full(len(positions), window, np.int32),
        position=positions - words.offsets[row_indices],
        before=to_list_array(
            words.strings(
                np.repeat(positions, left_sizes) - concat_ranges(1, left_sizes)
            ),
            left_sizes,
        ),
        onward=to_list_array(
            words.strings(concat_ranges(positions, right_sizes)), right_sizes
        ),
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnDict]:
        for batch in split_batches(batches):
            window_sizes = np.minimum(
                TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE).counts, window
            )
            for size in np.unique(window_sizes[window_sizes > 0]).tolist():
                items = batch.filter(window_sizes == size)
                words = TokenizedTexts(items["text"], ALPHANUMERIC_TABLE)
                row_indices, fingerprints = _compute_fingerprints(
                    words, words.hashes(), size, ngram_size
                )
                yield {
                    "item_id": items["item_id"].take(row_indices),
                    "test": fingerprints,
                }

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    return map_batch_iterator(
        items, fingerprint_partition, f"item_id string, test {FINGERPRINT_TYPE}"
    )


def _build_bloom_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter of the benchmark fingerprints, to drop most non-matches before the join."""
    word_index = pmod(shiftright("test.hash", 6), lit(BLOOM_FILTER_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, int(test.hash & 63))")
    nonzero_words = (
        fingerprints.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _match_length(direction: str) -> Column:
    """Count the consecutive words on which the document and the benchmark item match in one direction."""
    is_equal = zip_with(
        f"training.{direction}",
        f"test.{direction}",
        lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
    )
    return array_position(array_append(is_equal, False), False) - 1


def _find_benchmark_matches(
    keyed_docs: DataFrame, benchmark: DataFrame, window: int, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents with ``n_words``, and their matches as ``item_id``, ``start`` and ``end``."""
    if min(window, ngram_size) < 1:
        raise ValueError("window and gram must be positive")
    benchmark_fingerprints = materialize(
        _fingerprint_benchmark(benchmark, window, ngram_size)
    )
    window_sizes = sorted(
        {window, *benchmark_fingerprints.agg(collect_set("test.window")).first()[0]}
    )
    bloom_filter = keyed_docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_fingerprints)
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> ColumnDict:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        row_indices, per_window_size = zip(
            *(
                _compute_fingerprints(
                    words, hashes, size, ngram_size, bloom_filter.value
                )
                for size in window_sizes
            )
        )
        row_indices = np.concatenate(row_indices)
        sorted_by_row = pa.concat_arrays(per_window_size).take(
            np.argsort(row_indices, kind="stable")
        )
        fingerprints = to_list_array(
            sorted_by_row, np.bincount(row_indices, minlength=len(batch))
        )
        return {
            "doc": batch["doc"],
            "version": batch["version"],
            "n_words": words.counts,
            "found": fingerprints,
        }

    doc_fingerprints = materialize(
        map_text_batches(
            keyed_docs.drop("row"),
            fingerprint_batch,
            f"doc long, version long, n_words long, found array<{FINGERPRINT_TYPE}>",
        )
    )
    join_condition = (col("training.hash") == col("test.hash")) & (
        col("training.window") == col("test.window")
    )
    position = col("training.position")
    matches = materialize(
        doc_fingerprints.select(*DOC_KEY_COLUMNS, explode("found").alias("training"))
        .join(benchmark_fingerprints, join_condition)
        .withColumns(
            {
                "start": position - _match_length("before"),
                "end": position + _match_length("onward"),
            }
        )
        .where(col("end") - col("start") >= col("test.window"))
        .select(*DOC_KEY_COLUMNS, "item_id", "start", "end")
    )
    return doc_fingerprints, matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag the spans of ``docs`` that share ``window`` consecutive words with an item of ``benchmark(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` must match in full, and an item without words never matches. ``ngram_size`` trades the number of
    fingerprints against false candidate matches and never affects the result.

    Adds ``n_words``, the matched ``spans`` as word offsets, ``n_hit``, ``contaminated``, and the distinct ``item_ids``
    as sorted strings. An item with a null id still counts as contamination, but is not listed.
    """
    doc_fingerprints, matches = _find_benchmark_matches(
        add_doc_keys(docs, id_col, text_col), benchmark, window, ngram_size
    )
    matched_items = matches.groupBy(DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = doc_fingerprints.select(*DOC_KEY_COLUMNS, "n_words").dropDuplicates(
        DOC_KEY_COLUMNS
    )
    results = word_counts.join(merge_spans(matches), DOC_KEY_COLUMNS, "left").join(
        matched_items, DOC_KEY_COLUMNS, "left"
    )
    return unnest_with_results(
        join_on_doc_key(docs, results, id_col, text_col),
        "n_words",
        spans=array_or_empty("spans"),
        n_hit=total_span_length(array_or_empty("spans")),
        contaminated=col("spans").isNotNull(),
        item_ids=array_or_empty("item_ids"),
    )


def filter_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, and return the rest unchanged."""
    _, matches = _find_benchmark_matches(
        add_doc_keys(docs, id_col, text_col), benchmark, window, ngram_size
    )
    return anti_join_on_doc_key(
        docs, matches.select(DOC_KEY_COLUMNS).distinct(), id_col, text_col
    )
