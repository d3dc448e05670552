"""Winnowing must find exactly the same matches as a brute-force comparison of every window."""

import pytest

from mudcast.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.texts import normalise_row_order, generate_text

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (6, 1)])
def test_contamination_matches_brute_force(frame, odd_documents, pick, window, gram):
    copied = odd_documents[4][1].split()
    passage = odd_documents[-4][1].split()
    items = [
        (10, ", ".join(copied[5:40]).upper()),
        (9, " ".join(copied[30:40])),
        (9, " ".join(passage[:9]) + " zzz"),
    ]
    items += [
        (2, "ONE!"),
        (3, "ab ab ab"),
        (4, generate_text(pick, 40, 2)),
        (None, " ".join(passage[50:])),
    ]
    items += [(5, None), (6, "?")]
    actual = find_contamination(
        frame(odd_documents), frame([*items, items[0]], ITEM_SCHEMA), window, gram
    )
    expected = [
        (
            doc_id,
            n_words,
            spans,
            sum(end - start for start, end in spans),
            bool(spans),
            item_ids,
        )
        for doc_id, n_words, spans, item_ids in brute_force.compute_contamination(
            odd_documents, items, window
        )
    ]
    assert normalise_row_order(actual.drop("text")) == normalise_row_order(expected)
    assert ["10", "9"] in [row[-1] for row in expected]


def test_empty_benchmark_flags_no_documents(frame):
    actual = find_contamination(
        frame([(1, "two words"), (2, None)]), frame([], ITEM_SCHEMA)
    )
    assert normalise_row_order(actual) == [
        (1, "two words", 2, (), 0, False, ()),
        (2, None, 0, (), 0, False, ()),
    ]
