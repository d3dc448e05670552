"""Check that both substring deduplication methods match a brute-force comparison of all windows."""

import pytest

from mudcast.llm.substrings import remove_earlier_passages
from mudcast.llm.suffix_array import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.texts import normalise_row_order


@pytest.mark.parametrize(
    ("length", "bucket_size", "longest"),
    [(200, 60_000, 10**7), (45, 60, 1000), (8, 4000, 1000)],
    ids=str,
)
def test_removes_repeated_bytes_for_any_bucket_size(
    frame, odd_documents, length, bucket_size, longest
):
    docs = [
        (doc_id, text) for doc_id, text in odd_documents if len(text or "") < longest
    ]
    actual = remove_repeated_bytes(
        frame(docs), length, bucket_size=bucket_size
    ).collect()
    expected = brute_force.repeated_bytes(docs, length)
    assert normalise_row_order(
        (row.doc_id, row.n_bytes, row.spans, row.kept) for row in actual
    ) == normalise_row_order(expected)
    assert all(row.text == row.kept.decode(errors="replace") for row in actual)
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in actual)


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (13, {}),
        (13, {"shard_words": 300, "wave_bytes": 100_000}),
        (4, {"shard_words": 2000}),
    ],
    ids=["one wave", "small shards in several waves", "short"],
)
def test_removes_duplicate_passages_for_any_shard_and_wave_size(
    frame, odd_documents, length, sizes
):
    result = remove_earlier_passages(frame(odd_documents), length, **sizes).collect()
    actual = (
        (row.doc_id, row.n_words, row.spans, brute_force.words_of(row.text))
        for row in result
    )
    assert normalise_row_order(actual) == normalise_row_order(
        brute_force.remove_duplicate_passages(odd_documents, length)
    )
    originals = {(doc_id, text or "") for doc_id, text in odd_documents}
    assert all(
        (row.doc_id, row.text) in originals for row in result if not row.n_removed
    )


def test_preserves_whitespace_of_remaining_words(frame):
    docs = [(1, "a b c"), (2, " x\ta  b\nc\n\ny z\n"), (3, "q a b c\n"), (4, "a b c")]
    actual_df = remove_earlier_passages(frame(docs), length=3).select(
        "doc_id", "text", "n_removed"
    )
    assert normalise_row_order(actual_df) == [
        (1, "a b c", 0),
        (2, " x\ty z\n", 3),
        (3, "q ", 3),
        (4, "a b c", 0),
    ]
