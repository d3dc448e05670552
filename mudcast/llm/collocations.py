"""Mine frequent phrases exactly with Toivonen's algorithm (1996), and rank them as collocations.

Mining a sample at a lowered support threshold yields the candidate phrases. One full pass counts the candidates and
their negative border: every unigram, and every phrase whose prefix and suffix (one word shorter) are both candidates.
If no border phrase is frequent, then nothing beyond the border is. Frequent border phrases are misses: they are added
to the candidates and the newly exposed border is counted, repeating until there are no more misses.

The border is never materialized, as it contains every pair of frequent words. Tasks detect it in the texts with an
approximate membership filter (``Sieve``) of the candidates, whose false positives only cause extra phrases to be
counted. Phrases are counted by their bytes, not by a hash.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    split,
    struct,
    xxhash64,
)

from mudcast.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    byte_sizes,
    list_sizes,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    slice_by_size,
    flatten_text_bytes,
)
from mudcast.llm.frames import (
    ColumnDict,
    to_string_or_empty,
    map_whole_partitions,
    map_batch_iterator,
    quoted,
    share,
    materialize,
    compute_num_tasks,
)
from mudcast.llm.sieve import Sieve
from mudcast.llm.words import TokenizedTexts, make_translation_table
from mudcast.operators.columns import union_all
from mudcast.operators.ranking import top_per_key
from mudcast.runtime import setting

# Phrases never span these delimiters.
CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
IS_CLAUSE_DELIMITER = bytes(code in CLAUSE_DELIMITERS for code in range(256))
PHRASE_ALPHABET = make_translation_table(CLAUSE_DELIMITERS + b"\t", lower=True)

# Bytes of input text per map-side combine, and per reduce task after the shuffle.
COMBINE_BUFFER_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode each value as a zero-based integer code, with equal values sharing a code."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


class ClauseBatch:
    """A batch of ``part, salt, text`` split into tokenized clauses. Phrases are indexed by their first word."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = flatten_text_bytes(batch["text"])
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(IS_CLAUSE_DELIMITER), bool)
        )
        clause_offsets = np.sort(np.concatenate([offsets, delimiter_offsets]))
        self.batch = batch
        self.texts = to_binary_array(data, clause_offsets)
        self.row = np.searchsorted(offsets[:-1], clause_offsets[:-1], "right") - 1
        self.words = TokenizedTexts(self.texts, PHRASE_ALPHABET)
        self.clause = sizes_to_segment_ids(self.words.counts)
        self.hashes = (
            self.words.hashes()
            + batch["salt"].to_numpy().view(np.uint64)[self.row][self.clause]
        )

    def phrase_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = self.hashes[starts]
        for offset in range(1, length):
            hashes = hashes * GOLDEN_RATIO_64 + self.hashes[starts + offset]
        return mix64(hashes)

    def within_border(
        self, candidates: Sieve | None, longest: int
    ) -> Iterator[np.ndarray]:
        """Yield a mask per length of the candidate and border phrases, or of all phrases if ``candidates`` is None."""
        mask = np.ones(len(self.words), bool)
        has_next_word = np.diff(self.clause, append=-1) == 0
        yield mask
        for length in range(1, longest):
            is_candidate = mask.copy()
            if candidates:
                is_candidate[mask] = candidates.holds(
                    self.phrase_hashes(np.flatnonzero(mask), length)
                )
            mask = is_candidate & has_next_word & np.roll(is_candidate, -1)
            yield mask

    def tallies(
        self, masks: Iterator[np.ndarray], buckets: int
    ) -> Iterator[ColumnDict]:
        """Yield the distinct selected phrases, newline-joined, and their counts: one row per part, length and bucket."""
        parts = self.batch["part"].dictionary_encode()
        part_ids = parts.indices.to_numpy().astype(np.int64)[self.row][self.clause]
        word_ids = _factorize(self.words.strings())
        for length, mask in enumerate(masks, 1):
            starts = np.flatnonzero(mask)
            phrase_ids = part_ids[starts] * len(word_ids) + word_ids[starts]
            for offset in range(1, length):
                phrase_ids = (
                    phrase_ids if offset == 1 else _factorize(phrase_ids)
                ) * len(word_ids) + word_ids[starts + offset]
            phrase_ids = _factorize(phrase_ids)
            counts = np.bincount(phrase_ids)
            phrase_starts = np.empty_like(counts)
            phrase_starts[phrase_ids] = starts
            keys = (
                part_ids[phrase_starts] * buckets
                + (self.phrase_hashes(phrase_starts, length) >> 32).view(np.int64)
                % buckets
            )
            order = np.argsort(keys)
            group_starts = np.flatnonzero(mark_run_starts(keys[order]))
            group_sizes = np.diff(group_starts, append=len(order))
            group_keys = keys[order[group_starts]]
            lengths = np.full(len(order), length)
            lines = self.words.joined(
                concat_ranges(phrase_starts[order], lengths), lengths
            )
            yield {
                "part": parts.dictionary.take(group_keys // buckets),
                "bucket": group_keys % buckets,
                "lines": pc.binary_join(to_list_array(lines, group_sizes), b"\n"),
                "counts": to_list_array(counts[order], group_sizes),
            }


def _map_clauses(
    texts: DataFrame, kernel: Callable[[ClauseBatch], Iterator[ColumnDict]], ddl: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        for batch in batches:
            for row_slice in slice_by_size(
                byte_sizes(batch["text"]), COMBINE_BUFFER_BYTES
            ):
                yield from kernel(ClauseBatch(batch[row_slice]))

    return map_batch_iterator(
        texts.select("part", xxhash64("part").alias("salt"), "text"),
        process_partition,
        ddl,
    )


def _count(
    texts: DataFrame,
    size: float,
    mask_fn: Callable[[ClauseBatch], Iterator[np.ndarray]],
    least: int,
) -> DataFrame:
    """Count the phrases selected by ``mask_fn``, keeping those that occur at least ``least`` times.

    ``size`` is the approximate size of ``texts`` in bytes. The empty phrase holds the total of all selected unigrams.
    """
    buckets = compute_num_tasks(texts.sparkSession, size, BUCKET_BYTES)

    def merge_counts(batch: pa.RecordBatch) -> Iterator[ColumnDict]:
        parts = batch["part"].dictionary_encode()
        lines = pc.split_pattern(batch["lines"], b"\n")
        part_ids = np.repeat(parts.indices.to_numpy(), list_sizes(lines))
        counts = batch["counts"].flatten().to_numpy()
        is_unigram = np.repeat(
            ~pc.match_substring(batch["lines"], " ").to_numpy(zero_copy_only=False),
            list_sizes(lines),
        )
        word_totals = np.zeros(len(parts.dictionary), np.int64)
        np.add.at(word_totals, part_ids[is_unigram], counts[is_unigram])
        yield {
            "part": parts.dictionary,
            "phrase": [""] * len(word_totals),
            "count": word_totals,
        }
        partial_counts = pa.table(
            {"part": part_ids, "phrase": lines.flatten(), "count": counts}
        )
        totals = partial_counts.group_by(
            ["part", "phrase"], use_threads=False
        ).aggregate([("count", "sum")])
        for frequent in totals.filter(pc.field("count_sum") >= least).to_batches():
            yield {
                "part": parts.dictionary.take(frequent["part"]),
                "phrase": frequent["phrase"],
                "count": frequent["count_sum"],
            }

    ddl = "part string, bucket int, lines binary, counts array<int>"
    partial_counts = _map_clauses(
        texts, lambda clauses: clauses.tallies(mask_fn(clauses), buckets), ddl
    )
    frequent = map_whole_partitions(
        partial_counts.repartitionById(buckets, "bucket"),
        merge_counts,
        "part string, phrase binary, count long",
    )
    return materialize(frequent.withColumn("phrase", col("phrase").cast("string")))


def _find_missing_candidates(
    phrases: DataFrame, longest: int, candidates: Broadcast | None = None
) -> DataFrame:
    """Return the hashes of the phrases that are shorter than ``longest`` and not yet in ``candidates``."""

    def hash_phrases(clauses: ClauseBatch) -> Iterator[ColumnDict]:
        for length in range(1, longest):
            hashes = clauses.phrase_hashes(
                clauses.words.offsets[:-1][clauses.words.counts == length], length
            )
            yield {
                "hash": (
                    hashes[~candidates.value.holds(hashes)] if candidates else hashes
                ).view(np.int64)
            }

    return materialize(
        _map_clauses(
            phrases.withColumnRenamed("phrase", "text"), hash_phrases, "hash long"
        )
    )


def _make_new_border_marker(
    before: Broadcast, after: Broadcast, longest: int
) -> Callable[[ClauseBatch], Iterator[np.ndarray]]:
    """Return a mask function that selects the phrases within the border of ``after`` but not of ``before``."""

    def compute_masks(clauses: ClauseBatch) -> Iterator[np.ndarray]:
        border_masks = (
            clauses.within_border(candidates.value, longest)
            for candidates in (before, after)
        )
        return (new & ~old for old, new in zip(*border_masks))

    return compute_masks


def _filter_clauses(
    texts: DataFrame, mask_fn: Callable[[ClauseBatch], Iterator[np.ndarray]]
) -> DataFrame:
    def select_matching(clauses: ClauseBatch) -> Iterator[ColumnDict]:
        clause_ids = np.unique(
            clauses.clause[np.logical_or.reduce(list(mask_fn(clauses)))]
        )
        yield {
            "part": clauses.batch["part"].take(clauses.row[clause_ids]),
            "text": clauses.texts.take(clause_ids),
        }

    return materialize(_map_clauses(texts, select_matching, "part string, text binary"))


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def find_frequent_phrases(
    docs: DataFrame,
    part: Column,
    least: int = 100,
    longest: int = 5,
    text_col: str = "text",
    sample: float = 0.1,
    lowering: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return every ``phrase`` of up to ``longest`` words that occurs at least ``least`` times in a ``part``.

    Each ``count`` is exact. Words are split on spaces and tabs, with A-Z lowercased. Phrases never span ``.,;:!?`` or
    a line break, and overlapping occurrences are counted. The empty phrase holds the part's total word count.
    Candidates are mined from a ``sample`` fraction of the rows at the threshold ``least * sample * lowering``.
    ``sample``, ``lowering`` and ``seed`` never affect the result.

    Null texts and parts are treated as empty strings. Texts are never truncated, duplicate rows are each counted,
    empty input returns no rows, and other columns are ignored.
    """
    if min(least, longest) < 1 or not 0 <= sample <= 1:
        raise ValueError("least and longest must be positive, and sample a share")
    spark = docs.sparkSession
    texts = docs.select(
        to_string_or_empty(part).alias("part"),
        to_string_or_empty(col(quoted(text_col))).alias("text"),
    )
    total_bytes = _total_text_bytes(texts)
    sample_threshold = math.ceil(least * sample * lowering)
    sampled_texts = texts.sample(fraction=float(sample), seed=seed)
    # Maximum-length phrases need not be candidates: they are counted whenever their prefix and suffix are candidates.
    sample_phrases = _count(
        sampled_texts,
        total_bytes * sample,
        lambda clauses: clauses.within_border(None, longest - 1),
        sample_threshold,
    )
    candidates = share(
        spark, Sieve.of(_find_missing_candidates(sample_phrases, longest))
    )
    pass_results = [
        _count(
            texts,
            total_bytes,
            lambda clauses: clauses.within_border(candidates.value, longest),
            least,
        )
    ]
    while not (
        misses := _find_missing_candidates(pass_results[-1], longest, candidates)
    ).isEmpty():
        previous_candidates, candidates = candidates, share(
            spark, candidates.value.adding(misses)
        )
        new_border_fn = _make_new_border_marker(
            previous_candidates, candidates, longest
        )
        if len(pass_results) == 1:
            # Safe to prune: every frequent phrase still missing contains a border phrase exposed by the first misses.
            texts = _filter_clauses(texts, new_border_fn)
            total_bytes = _total_text_bytes(texts)
        pass_results.append(_count(texts, total_bytes, new_border_fn, least))
        previous_candidates.destroy()
    candidates.destroy()
    phrases = union_all(pass_results)
    is_total = col("phrase") == ""
    totals = (
        phrases.where(is_total)
        .groupBy("part", "phrase")
        .agg(F.sum("count").alias("count"))
        .where("count > 0")
    )
    return phrases.where(~is_total).unionByName(totals)


def rank_collocations(
    phrases: DataFrame, top: int = 2000, absorbing_percent: int = 100
) -> DataFrame:
    """Return each part's ``top`` multi-word phrases from ``find_frequent_phrases``, ranked by lowest-scoring split.

    A split into a prefix and a suffix that occur ``left`` and ``right`` times among the part's ``words`` has the
    ``score`` floor(1000 * count * words / (left * right)), in exact arithmetic. Tied splits resolve to the earliest.
    A phrase is dropped if a longer phrase containing it has at least ``absorbing_percent`` percent of its count. Ties
    in ``rank`` are broken by descending count, then by phrase in byte order.
    """
    words = col("split")
    count = col("count")
    split_pos = col("cut")
    multiword = phrases.withColumn("split", split("phrase", " ")).where(
        F.size(words) > 1
    )

    def slice_phrase(start: Column | int, length: Column | int) -> Column:
        return array_join(F.slice(words, start, length), " ")

    # Checking one-word extensions is enough: if any longer phrase subsumes a phrase, so does one of these.
    subphrase = explode(
        array(*(slice_phrase(start, F.size(words) - 1) for start in (1, 2)))
    ).alias("phrase")
    extension_counts = multiword.where(F.size(words) > 2).select(
        "part", subphrase, "count"
    )
    max_extension_counts = extension_counts.groupBy("part", "phrase").agg(
        F.max(count).alias("longer")
    )
    unsubsumed = multiword.join(max_extension_counts, ["part", "phrase"], "left").where(
        col("longer").isNull() | (100 * col("longer") < absorbing_percent * count)
    )
    splits = unsubsumed.withColumn(
        "cut", explode(sequence(lit(1), F.size(words) - 1))
    ).select(
        "part",
        "phrase",
        "count",
        "cut",
        slice_phrase(1, split_pos).alias("first"),
        slice_phrase(split_pos + 1, F.size(words)).alias("rest"),
    )
    split_counts = (
        splits.join(
            phrases.where(col("phrase") == "").select("part", count.alias("words")),
            "part",
        )
        .join(phrases.toDF("part", "first", "left"), ["part", "first"])
        .join(phrases.toDF("part", "rest", "right"), ["part", "rest"])
    )
    phrase_count, total_words, left, right = (
        col(name).cast("decimal(19, 0)") for name in ("count", "words", "left", "right")
    )
    score = call_function("div", 1000 * phrase_count * total_words, left * right).alias(
        "score"
    )
    min_score_split = F.min(struct(score, "cut", "left", "right")).alias("weakest")
    scored = (
        split_counts.groupBy("part", "phrase", "count", "words")
        .agg(min_score_split)
        .select("*", "weakest.*")
    )
    ranked = top_per_key(
        scored, ["part"], [desc("score"), desc("count"), "phrase"], top, "rank"
    )
    columns = (
        "part",
        col("rank").cast("long"),
        "phrase",
        "count",
        "left",
        "right",
        "words",
        "score",
    )
    # Spark only pushes the per-group limit below the shuffle when the limit is within this threshold.
    with setting(
        phrases.sparkSession, "spark.sql.optimizer.windowGroupLimitThreshold", str(top)
    ):
        return materialize(ranked.select(*columns))
