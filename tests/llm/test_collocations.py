"""Phrase mining must match brute-force phrase counts, whichever candidates the sample produces."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from mudcast.llm import collocations, sieve
from mudcast.llm.collocations import find_frequent_phrases, rank_collocations
from tests.llm.texts import normalise_row_order, generate_text

DOCUMENT_SCHEMA = "lang string, text string"
PHRASE_SCHEMA = "part string, phrase string, count long"


def expected_phrase_counts(docs, min_count, max_words):
    counts = Counter()
    for lang, text in docs:
        for clause in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(r"[^ \t]+", clause.decode())
            counts[lang or "", ""] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang or "", " ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return {
        key: count
        for key, count in counts.items()
        if count >= (min_count if key[1] else 1)
    }


def expected_phrase_ranking(counts, top, percent):
    rows = []
    for (part, phrase), count in counts.items():
        words, total = phrase.split(" "), counts[part, ""]
        other_phrases = (
            other
            for other_part, other in counts
            if other_part == part and other != phrase
        )
        superphrase_counts = (
            counts[part, other]
            for other in other_phrases
            if f" {phrase} " in f" {other} "
        )
        if len(words) > 1 and all(
            100 * n < percent * count for n in superphrase_counts
        ):
            splits = [
                [counts[part, " ".join(side)] for side in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1000 * count * total // (a * b), k, a, b)
                for k, (a, b) in enumerate(splits)
            )
            rows.append((part, phrase, count, left, right, total, score))
    rows.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    top_per_part = (
        [row for row in rows if row[0] == part][:top]
        for part in {row[0] for row in rows}
    )
    return [
        (row[0], rank, *row[1:])
        for part_rows in top_per_part
        for rank, row in enumerate(part_rows, 1)
    ]


@pytest.fixture
def docs(pick):
    def random_text():
        return "".join(
            generate_text(pick, pick.randrange(12), 6)
            + pick.choice(".,;:!?\n\x0b\x0c\r\t ")
            for _ in range(20)
        )

    rows = [
        (pick.choice(["en", "en", "en", "de", None]), random_text()) for _ in range(150)
    ]
    rows += 9 * [
        ("en", "Every COPY  says\tÉ😀 é\0 these very words, again"),
        ("a b", "la la la la la la la"),
    ]
    return [
        *rows,
        ("en", None),
        ("silent", ""),
        ("silent", " ,.\n"),
        ("de", generate_text(pick, 100_000, 300)),
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record the size of the text processed by each counting pass."""
    sizes, original_count = [], collocations._count
    monkeypatch.setattr(
        collocations,
        "_count",
        lambda *args: sizes.append(args[1]) or original_count(*args),
    )
    return sizes


@pytest.mark.parametrize(
    ("sample", "expansions"), [(1, [0]), (0.3, [1, 2, 3, 4]), (0, [4])]
)
def test_negative_border_is_expanded_until_counts_are_complete(
    frame, docs, passes, sample, expansions
):
    docs_df = frame(docs, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS phrase", "3 AS count", "4 AS salt"
    )
    actual = find_frequent_phrases(
        docs_df, col("lang"), least=9, sample=sample, lowering=1
    )
    assert normalise_row_order(actual) == normalise_row_order(
        (*key, count) for key, count in expected_phrase_counts(docs, 9, 5).items()
    )
    assert len(passes) - 2 in expansions


def test_saturated_sieve_does_not_change_counts(frame, docs, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_BITS", 1024)
    actual = find_frequent_phrases(
        frame(docs, DOCUMENT_SCHEMA),
        col("lang"),
        least=9,
        longest=3,
        sample=0.3,
        lowering=1,
    )
    assert normalise_row_order(actual) == normalise_row_order(
        (*key, count) for key, count in expected_phrase_counts(docs, 9, 3).items()
    )


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(200_000).select(xxhash64("id"))
    hashes = hashes_df.toArrow()[0].to_numpy()
    hash_filter = sieve.Sieve.of(hashes_df)
    assert (
        hash_filter.holds(hashes).all()
        and hash_filter.holds(hashes * np.int64(31)).mean() < 1 / 16
    )


@pytest.mark.parametrize(("top", "percent"), [(2000, 100), (7, 30)])
def test_ranks_by_minimum_split_score_and_breaks_ties_by_byte_order(
    frame, docs, top, percent
):
    counts = expected_phrase_counts(
        [*docs, *9 * [("tied", "😀 a, ￿ b, z c, a\0 d, a e")]], 9, 5
    )
    actual = rank_collocations(
        frame([(*key, count) for key, count in counts.items()], PHRASE_SCHEMA),
        top,
        percent,
    )
    assert normalise_row_order(actual) == normalise_row_order(
        expected_phrase_ranking(counts, top, percent)
    )


def test_scores_are_exact_beyond_64_bits(frame):
    count, total = 10**14 + 1, 3 * 10**15 - 1
    rows = [
        ("en", "", total),
        ("en", "x", count),
        ("en", "y", 10**15),
        ("en", "x y", count),
    ]
    assert rank_collocations(frame(rows, PHRASE_SCHEMA)).first().score == 2999


def test_empty_input_has_no_collocations(frame):
    assert rank_collocations(
        find_frequent_phrases(frame([], DOCUMENT_SCHEMA), col("lang"))
    ).isEmpty()
