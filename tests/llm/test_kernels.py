"""The routines that run inside tasks, against plain Python on random input."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mudcast.llm.arrays import hash_ngrams, mix64, sizes_to_offsets, winnow
from mudcast.llm.automaton import SuffixAutomaton
from mudcast.llm.block_max import Block, SparseRows, block_max_top_k
from mudcast.llm.shingles import ParityBitmaps, ShingleSets
from mudcast.llm.suffix_array import multikey_quicksort
from mudcast.llm.words import ALPHANUMERIC_TABLE, CASE_SENSITIVE_TABLE, TokenizedTexts
from tests.llm import brute_force
from tests.llm.texts import replace_random_words, generate_text

thorough_settings = settings(max_examples=200)
passages_strategy = st.lists(
    st.tuples(st.integers(-3, 3), st.text("abc", min_size=1, max_size=12)),
    min_size=1,
    max_size=6,
)


@thorough_settings
@given(st.lists(st.none() | st.text("aZ9_ \t\x0b\x1f\0é😀", max_size=30), min_size=1))
def test_words_are_those_of_the_patterns_and_hash_alike_only_if_equal(texts):
    for translation, split in (CASE_SENSITIVE_TABLE, brute_force.words_of), (
        ALPHANUMERIC_TABLE,
        brute_force.plain_words_of,
    ):
        words, expected = TokenizedTexts(
            pa.array(["skipped", *texts], pa.string())[1:], translation
        ), list(map(split, texts))
        assert words.counts.tolist() == list(map(len, expected))
        found = words.strings().to_pylist()
        assert found == [word.encode() for text in expected for word in text]
        assert (
            len(set(found))
            == len(set(words.hashes()))
            == len(set(zip(found, words.hashes())))
        )


def test_every_window_chooses_the_first_of_its_least_grams():
    offsets = sizes_to_offsets([0, 3, 9, 40_000, 0, 10, 30_000])
    grams = hash_ngrams(
        mix64(np.random.default_rng(1).integers(1, 4, offsets[-1], np.uint64)), 3
    )
    anchors = winnow(grams.__getitem__, offsets, 9, 3)
    ranks = (grams >> 32).tolist()
    chosen = [
        (start, at)
        for _, at, first, last in zip(*anchors)
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - 8)
    ]
    assert chosen == [
        (start, min(range(start, start + 7), key=ranks.__getitem__)) for start in starts
    ]


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**64 - 1]), min_size=3, max_size=3), min_size=1
    )
)
def test_multikey_quicksort_sorts(rows):
    order = multikey_quicksort(np.array(rows, np.uint64))
    assert sorted(order) == list(range(len(rows))) and [
        rows[row] for row in order
    ] == sorted(rows)


@thorough_settings
@given(passages_strategy, passages_strategy)
def test_matching_statistics_are_the_longest_runs_in_smaller_documents(
    reference, streamed
):
    def columns(rows):
        return pa.array([" ".join(text) for _, text in rows]), np.array(
            [doc for doc, _ in rows]
        )

    def longest(doc, prefix):
        earlier = [text for other, text in reference if other < doc]
        return sum(
            any(prefix[start:] in text for text in earlier)
            for start in range(len(prefix))
        )

    texts, docs = columns(streamed)
    found = SuffixAutomaton.of(*columns(reference)).matching_statistics(
        TokenizedTexts(texts, CASE_SENSITIVE_TABLE), docs
    )
    assert found.tolist() == [
        longest(doc, text[: end + 1])
        for doc, text in streamed
        for end in range(len(text))
    ]


def test_sketches_estimate_and_bound_the_difference_of_two_sets(pick):
    text = generate_text(pick, 400)
    sets = ShingleSets(pa.array([text, None, replace_random_words(pick, text, 20)]), 3)
    one, _, other = map(set, np.split(sets.hashes, sets.offsets[1:-1]))
    hashes, (flips,) = sets.signatures(500).view(np.uint16), ParityBitmaps(
        sets.parities()
    ).flips(*np.array([[0], [2]]))
    assert (
        abs((hashes[0] == hashes[2]).mean() - len(one & other) / len(one | other))
        < 0.03
    )
    assert 0.7 * len(one ^ other) < flips <= len(one ^ other)


def test_bitmaps_of_different_widths_still_bound_the_difference(pick):
    words = generate_text(pick, 4150).split()
    sets = ShingleSets(
        pa.array([" ".join(words[:count]) for count in (4150, 4050, 60)]), 3
    )
    parities = ParityBitmaps(sets.parities())
    near, far = parities.flips(np.array([0, 2]), np.array([1, 0]))
    assert (
        parities.widths.tolist() == [256, 128, 4]
        and 90 < near <= 100
        and 100 < far < 156
    )


def test_the_block_max_index_finds_the_exact_neighbours_without_opening_every_block(
    monkeypatch,
):
    def sparse(matrix):
        return SparseRows(
            np.count_nonzero(matrix, axis=1), matrix.nonzero()[1], matrix[matrix > 0]
        )

    random = np.random.default_rng(2)
    dense = random.integers(1, 3, (700, 30)) * (random.random((700, 30)) < 0.07)
    dense = (
        np.floor(
            dense / np.linalg.norm(dense, axis=1, keepdims=True).clip(min=1) * 2**20
        )
        / 2**20
    )
    examples = dense[:600]
    queries = 8 * dense[600:]
    opened = []
    score = Block.similarities
    order = [
        row
        for row in np.lexsort((examples.max(axis=1), examples.argmax(axis=1)))
        if examples[row].any()
    ]
    blocks = [
        Block.of(rows, sparse(examples[rows]))
        for rows in np.array_split(np.array(order), 66)
    ]
    monkeypatch.setattr(
        Block,
        "similarities",
        lambda block, rows: opened.extend(rows.sizes) or score(block, rows),
    )
    cosines = queries @ examples.T
    best = enumerate(np.argsort(-cosines, axis=1, kind="stable")[:, :5])
    expected = [
        (query, row, cosines[query, row])
        for query, rows in best
        for row in rows
        if cosines[query, row]
    ]
    assert list(zip(*block_max_top_k(blocks, sparse(queries), 5))) == expected
    assert len(opened) < len(queries) * len(blocks) / 3
