"""Check that retrying a Python task after partial output leaves no results from the failed attempt."""

from itertools import islice

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from mudcast.llm import warc
from mudcast.llm.near_duplicates import group_near_duplicates
from mudcast.llm.substrings import remove_earlier_passages
from tests.llm import brute_force
from tests.llm.texts import replace_random_words, normalise_row_order, generate_text


@pytest.fixture(autouse=True)
def first_attempts_fail(monkeypatch, tmp_path):
    """Make the first task of every ``mapInArrow`` stage fail once, after yielding its first batch."""
    original_map_in_arrow = DataFrame.mapInArrow
    failure_marker = tmp_path / "failed"

    def flaky_map_in_arrow(df, func, schema):
        def fail_once(batches):
            context = TaskContext.get()
            if context.partitionId() == context.attemptNumber() == 0:
                yield from islice(func(batches), 1)
                failure_marker.touch()
                raise RuntimeError("lost for the test")
            yield from func(batches)

        return original_map_in_arrow(df, fail_once, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    yield
    assert failure_marker.exists()


@pytest.fixture
def docs(pick):
    originals = [generate_text(pick, 120) for _ in range(6)]
    return list(
        enumerate(
            replace_random_words(pick, text, num_replacements)
            for num_replacements in (0, 0, 1, 9)
            for text in originals
        )
    )


def test_each_page_is_archived_exactly_once_after_retry(spark, frame, docs, out_dir):
    warc.write_pages(
        frame(docs).selectExpr(
            "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
        ),
        out_dir,
    )
    records_df = warc.read_records(spark, out_dir)
    assert records_df.count() == 3 * len(docs)
    captures = warc.assemble_captures(records_df).collect()
    assert (
        sorted(
            (int(row.target_uri), (row.original or row.response).payload.decode())
            for row in captures
        )
        == docs
    )


def test_near_duplicate_groups_are_unchanged_after_retry(frame, docs):
    actual_df = group_near_duplicates(frame(docs)).drop("text")
    assert normalise_row_order(actual_df) == normalise_row_order(
        brute_force.compute_near_duplicates(docs, 5, 0.8)
    )


def test_passage_deduplication_is_unchanged_after_retry(frame, docs):
    result = remove_earlier_passages(frame(docs)).collect()
    actual = (
        (row.doc_id, row.n_words, row.spans, brute_force.words_of(row.text))
        for row in result
    )
    assert normalise_row_order(actual) == normalise_row_order(
        brute_force.remove_duplicate_passages(docs, 13)
    )
