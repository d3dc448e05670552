"""The audit must match applying every permutation of the filters to every document."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from mudcast.llm import queries, queries_sql
from mudcast.llm.filter_audit import (
    audit_filters,
    positional_popcount,
    flag_exact_duplicates,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.texts import normalise_row_order, generate_text


def brute_force_audit(docs, filter_names):
    """Compute the expected audit of ``(part, failed filters, label)`` rows, one filter permutation at a time."""
    rows, shapley = [], Counter()
    for part in {part for part, _, _ in docs}:
        part_docs = [
            (failed, label) for doc_part, failed, label in docs if doc_part == part
        ]
        for order in permutations(filter_names):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                redundant = sum(name in failed for failed, _ in part_docs) - len(
                    removed
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    sum(failed == {name} for failed, _ in part_docs),
                )
                rows.append(
                    (
                        (
                            part,
                            "".join(order),
                            step,
                            *counts,
                            sum(label for _, label in removed),
                        ),
                        name,
                    )
                )
                shapley[part, name] += len(removed)
    return [(*row, shapley[row[0], name], name) for row, name in rows]


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=40), st.integers(1, 500))
def test_positional_popcount_matches_per_bit_counts(words, repeats):
    counts = positional_popcount(np.array(words * repeats, np.uint32))
    assert counts.tolist() == [
        repeats * sum(word >> bit & 1 for word in words) for bit in range(32)
    ]


@pytest.mark.parametrize("names", ["vwxyz", "vw", "z"])
def test_audit_matches_brute_force_with_nulls_skew_and_column_name_collisions(
    frame, pick, names
):
    parts = pick.choices(["hot", "cold", "", None], [20, 3, 1, 1], k=600)
    rows = [
        (part, *pick.choices([True, False, None], [3, 6, 1], k=6)) for part in parts
    ] + [("alone", *6 * [False])]
    docs_df = frame(
        rows,
        "word string, v boolean, w boolean, x boolean, y boolean, z boolean, part boolean",
    )
    actual = audit_filters(
        docs_df, {name: col(name) for name in names}, col("word"), {"good": col("part")}
    )
    reference_docs = [
        (
            row[0] or "",
            {name for name in names if row[" vwxyz".index(name)]},
            bool(row[6]),
        )
        for row in rows
    ]
    assert normalise_row_order(actual) == normalise_row_order(
        brute_force_audit(reference_docs, names)
    )
    assert audit_filters(docs_df.limit(0), {"v": col("v")}, col("word")).isEmpty()


def test_rejects_more_than_five_filters(frame):
    with pytest.raises(ValueError, match="1 to 5"):
        audit_filters(frame([]), dict.fromkeys("abcdef", lit(True)), lit(""))


def test_flags_duplicates_except_rows_with_the_smallest_id(frame):
    rows = [
        (2, "a", False),
        (2, "a", False),
        (5, "a", True),
        (None, "a", True),
        (None, "b", False),
    ]
    rows += [(3, None, False), (4, None, True)]
    docs_df = frame(
        [(*row[:2], "mine", "old") for row in rows],
        "doc_id long, row string, digest string, is_copy string",
    )
    assert normalise_row_order(
        flag_exact_duplicates(docs_df, "row")
    ) == normalise_row_order((*row[:2], "mine", row[2]) for row in rows)


def test_filter_interactions_match_sql_at_filter_thresholds(
    spark, frame, pick, tmp_path
):
    hundred_words = " ".join(f"w{i}" for i in range(100))
    texts = [
        None,
        "",
        " \t",
        hundred_words,
        hundred_words,
        hundred_words[:-4],
        hundred_words.replace(" ", "\x0b"),
        hundred_words + " #",
        "x\x1fy",
    ]
    texts += [
        "a b c d a",
        "a b c a",
        "Aéééééééé😀",
        "Aééééééé😀",
        generate_text(pick, 200_000),
    ]
    docs = [(i, text, pick.choice(["en", None, ""])) for i, text in enumerate(texts)]
    docs += [(100 + i, f"{text} ", f"only {i}") for i, text in enumerate(texts)]
    labels = [
        (doc_id, pick.choice([0, 1, None]), pick.choice([0, 1, None]))
        for doc_id in range(3, 200)
    ]
    frame(docs, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    frame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    actual = queries.filter_interactions(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.FILTER_INTERACTIONS, str(tmp_path)))
    first_steps = [
        row for row in actual.to_pylist() if row["step"] == 1 and row["removed"]
    ]
    failed_filters = [
        {row["filter_order"][0] for row in first_steps if row["part"] == f"only {n}"}
        for n in (3, 5, 7, 9, 10)
    ]
    assert failed_filters == [set(), {"A"}, {"D"}, {"A"}, {"A", "B"}]
