"""Remove passages that already occur in earlier documents, using sharded suffix automata.

Matching every document against every shard's automaton would be quadratic in the corpus size. Instead, each
window of words gets a content-based routing key that sends all its occurrences to one shard, and windows that
cannot occur in another document are dropped. A shard's reference is the set of distinct passages routed to it.
The automata are built on the executors, then broadcast in batches of bounded size. Each passage is streamed
through its shard's automaton once to compute its matching statistics, and maximal matches of at least the
threshold length are removed. A hot shard is therefore built once and can be read by any number of tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from mudcast.llm.arrays import (
    Anchors,
    hash_ngrams,
    sizes_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    flatten_text_bytes,
    winnow,
)
from mudcast.llm.automaton import SuffixAutomaton
from mudcast.llm.frames import (
    DOC_KEY_COLUMNS,
    ColumnDict,
    total_span_length,
    add_doc_keys,
    map_whole_partitions,
    map_batch_iterator,
    map_text_batches,
    merge_spans,
    array_or_empty,
    scratch,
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
from mudcast.llm.waves import (
    SHARD_SCHEMA,
    ShardBatch,
    broadcast_shard_batches,
    pack_shard,
)
from mudcast.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts
from mudcast.operators.columns import union_all, with_column_evaluated_once

ANCHOR_WORDS = 6
WINDOWS_PER_PASSAGE = 512
# An anchor that occurs in at most this many documents is routed together with its neighbours.
RARE_ANCHOR_MAX_DOCS = 64
# Each task builds this many shards, or matches roughly the equivalent number of words.
SHARDS_PER_TASK = 4
SPAN_SCHEMA = "doc long, version long, start long, end long"


def _select_anchors(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[Anchors, np.ndarray]:
    ngram_size = min(ANCHOR_WORDS, length)
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    anchors = winnow(ngram_hashes.__getitem__, offsets, length, ngram_size)
    return anchors, ngram_hashes[anchors.at]


def _extract_passages(batch: pa.RecordBatch, length: int, crowd: int) -> ColumnDict:
    """Extract runs of consecutive windows that share an anchor with another document and have the same routing key.

    To keep each shard's reference small enough for one task, the key gets finer as more documents share an anchor:
    the anchor's home key for rare anchors, then the anchor's hash, and above ``crowd`` documents the window's hash.
    """
    words = TokenizedTexts(batch["text"], CASE_SENSITIVE_TABLE)
    word_hashes = words.hashes()
    anchors, hashes = _select_anchors(word_hashes, words.offsets, length)
    is_shared, doc_counts, home_keys = lookup_repeated_anchors(hashes, batch["repeats"])
    anchors = anchors.where(is_shared)
    hashes = hashes[is_shared].view(np.int64)
    window_counts = anchors.last - anchors.first + 1
    anchor_idx = sizes_to_segment_ids(window_counts)
    position = concat_ranges(anchors.first, window_counts)
    routing_key = np.where(doc_counts <= RARE_ANCHOR_MAX_DOCS, home_keys, hashes)[
        anchor_idx
    ]
    if (is_hot := doc_counts[anchor_idx] > crowd).any():
        routing_key[is_hot] = hash_ngrams(word_hashes, length).view(np.int64)[
            position[is_hot]
        ]
    row = anchors.row[anchor_idx]
    start = position - words.offsets[row]
    run_starts = np.flatnonzero(
        mark_run_starts(
            row,
            routing_key,
            start - np.arange(len(start)),
            start // WINDOWS_PER_PASSAGE,
        )
    )
    sizes = np.diff(run_starts, append=len(start)) + length - 1
    return {
        **{name: batch[name].take(row[run_starts]) for name in DOC_KEY_COLUMNS},
        "route": routing_key[run_starts],
        "start": start[run_starts],
        "words": sizes,
        "passage": words.joined(concat_ranges(position[run_starts], sizes), sizes),
    }


def _split_by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    shards = batch["shard"].to_numpy()
    return (
        (shard, batch.filter(shards == shard)) for shard in np.unique(shards).tolist()
    )


def _build_automata(reference: pa.RecordBatch) -> Iterator[ColumnDict]:
    for shard, shard_rows in _split_by_shard(reference):
        yield pack_shard(
            shard,
            SuffixAutomaton.of(shard_rows["passage"], shard_rows["doc"].to_numpy()),
        )


def _find_long_matches(
    automaton: SuffixAutomaton, passages: pa.RecordBatch, length: int
) -> ColumnDict:
    words = TokenizedTexts(passages["passage"], CASE_SENSITIVE_TABLE)
    match_lengths = automaton.matching_statistics(words, passages["doc"].to_numpy())
    last_word = np.flatnonzero(
        (match_lengths >= length) & (np.append(match_lengths[1:], 0) <= match_lengths)
    )
    row = np.searchsorted(words.offsets, last_word, "right") - 1
    end = passages["start"].to_numpy()[row] + last_word + 1 - words.offsets[row]
    return {
        **{name: passages[name].take(row) for name in DOC_KEY_COLUMNS},
        "start": end - match_lengths[last_word],
        "end": end,
    }


def _match_against_automata(
    passages: DataFrame, automata: ShardBatch, length: int
) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        for shard, shard_rows in (
            group for batch in batches for group in _split_by_shard(batch)
        ):
            yield _find_long_matches(
                SuffixAutomaton(*automata.arrays(shard)), shard_rows, length
            )

    return map_batch_iterator(
        passages.where(col("shard").between(automata.first, automata.last)),
        match_batches,
        SPAN_SCHEMA,
    )


def _find_earlier_spans(
    docs: DataFrame, length: int, shard_words: int, wave_bytes: int
) -> DataFrame:
    def find_anchors(texts: pa.Array) -> tuple[Anchors, np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
        return *_select_anchors(words.hashes(), words.offsets, length), words.offsets

    extracted = map_text_batches(
        with_repeated_anchors(docs, find_anchors, once_per_text=True),
        lambda batch: _extract_passages(batch, length, crowd=shard_words // length),
        "doc long, version long, route long, start long, words long, passage binary",
    )

    def count_shards_and_tasks(passages: DataFrame) -> tuple[int, int]:
        total_words = passages.agg(F.sum("words")).first()[0] or 1
        return math.ceil(total_words / shard_words), compute_num_tasks(
            docs.sparkSession, total_words, SHARDS_PER_TASK * shard_words
        )

    with scratch(extracted) as passages:
        with scratch(
            passages.groupBy("route", "words", "passage").agg(F.min("doc").alias("doc"))
        ) as reference:
            num_shards, num_tasks = count_shards_and_tasks(reference)
            shard = pmod("route", lit(num_shards)).alias("shard")
            partition_id = (col("shard") * num_tasks / num_shards).cast("int")
            partitioned = reference.select("passage", "doc", shard).repartitionById(
                num_tasks, partition_id
            )
            automata = materialize(
                map_whole_partitions(partitioned, _build_automata, SHARD_SCHEMA)
            )
        # Sort by shard so that each broadcast batch reads only its own files; one shard may span many files.
        queries = passages.select(*DOC_KEY_COLUMNS, "start", "passage", shard)
        queries = materialize(
            queries.repartitionByRange(
                count_shards_and_tasks(passages)[1], "shard", *DOC_KEY_COLUMNS
            ).sortWithinPartitions("shard")
        )
    matches = [
        materialize(_match_against_automata(queries, batch, length))
        for batch in broadcast_shard_batches(automata, wave_bytes)
    ]
    empty_spans = queries.select(
        *DOC_KEY_COLUMNS, "start", col("start").alias("end")
    ).limit(0)
    return materialize(merge_spans(union_all([empty_spans, *matches])))


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> ColumnDict:
    words, (data, offsets), (row, start, end) = (
        TokenizedTexts(texts, CASE_SENSITIVE_TABLE),
        flatten_text_bytes(texts),
        flatten_spans(spans),
    )

    def to_byte_offset(word_idx: np.ndarray) -> np.ndarray:
        # Tokenization prepends a space to each text, so subtract those bytes.
        word_start = (
            words.starts.take(words.offsets[row] + word_idx, mode="clip") - row - 1
        )
        return np.where(word_idx < words.counts[row], word_start, offsets[row + 1])

    return {
        "n_words": words.counts,
        "text": remove_byte_ranges(
            data, offsets, to_byte_offset(start), to_byte_offset(end)
        ),
    }


def remove_earlier_passages(
    docs: DataFrame,
    length: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_words: int = 100_000,
    wave_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove every run of ``length`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and runs are matched against the original input.
    Rows with the same id, or with null ids, are not deduplicated against each other. Each automaton covers about
    ``shard_words`` words, and automata are broadcast ``wave_bytes`` at a time. Neither setting affects the result.

    Adds ``n_words``, the removed word ``spans`` and ``n_removed``. Each span is removed from the text along with
    its trailing whitespace; the rest of the text is unchanged.
    """
    if min(length, shard_words, wave_bytes) < 1:
        raise ValueError("length, shard_words and wave_bytes must be positive")
    spans = _find_earlier_spans(
        add_doc_keys(docs, id_col, text_col), length, shard_words, wave_bytes
    )
    docs_with_spans = join_on_doc_key(docs, spans, id_col, text_col)
    deduplicated = make_text_udf(_remove_word_spans, "n_words long, text binary")(
        "text", "spans"
    )
    return unnest_with_results(
        with_column_evaluated_once(docs_with_spans, "rest", deduplicated),
        **{text_col: col("rest.text").cast("string")},
        n_words=col("rest.n_words"),
        spans=array_or_empty("spans"),
        n_removed=total_span_length(array_or_empty("spans")),
    )
