"""Pieces must match the tokenizer's ids and be packed into few sequences, without gaps or exceeding capacity."""

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mudcast.llm import queries
from mudcast.llm.packing import pack_sequences, plan_sequences
from mudcast.llm.tokenization import CachingEncoder, tokenize_into_pieces
from tests.llm.texts import normalise_row_order


def build_packing_plan(lengths, capacity):
    plan = plan_sequences(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(pattern.pieces.elements())
        for pattern in plan
        for _ in range(pattern.sequences)
    ]


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@cache
def fewest(lengths, capacity, free_space=0):
    """Return the minimum number of sequences, found by exhaustive search over piece orderings."""
    options = (
        (lengths[:i] + lengths[i + 1 :], length) for i, length in enumerate(lengths)
    )
    sequence_counts = (
        (n > free_space)
        + fewest(rest, capacity, (free_space if n <= free_space else capacity) - n)
        for rest, n in options
    )
    return min(sequence_counts, default=0)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_assigns_every_piece_exactly_once(lengths):
    sequences = build_packing_plan(lengths, 24)
    assert Counter(length for pieces in sequences for length in pieces) == Counter(
        lengths
    )
    assert all(0 < sum(pieces) <= 24 for pieces in sequences)
    assert sum(sum(pieces) <= 12 for pieces in sequences) <= 1
    assert len(sequences) <= best_fit_decreasing(lengths, 24)


@pytest.mark.parametrize(
    ("shape", "sizes"),
    [("uniform", (1, 4097)), ("normal", (1500, 300)), ("lognormal", (7, 0.5))],
)
def test_plan_is_never_worse_than_best_fit(shape, sizes):
    lengths = (
        getattr(np.random.default_rng(4), shape)(*sizes, 20_000)
        .astype(int)
        .clip(1, 4096)
        .tolist()
    )
    assert len(build_packing_plan(lengths, 4096)) <= best_fit_decreasing(lengths, 4096)


def test_exact_fills_beat_best_fit_when_three_pieces_barely_fit():
    lengths = np.random.default_rng(4).integers(1000, 2100, 20_000).tolist()
    assert len(build_packing_plan(lengths, 4096)) < 0.97 * best_fit_decreasing(
        lengths, 4096
    )


def test_plan_is_nearly_always_optimal_for_small_inputs(pick):
    cases = [tuple(sorted(pick.choices(range(3, 16), k=9))) for _ in range(150)]
    excess = Counter(
        len(build_packing_plan(lengths, 24)) - fewest(lengths, 24) for lengths in cases
    )
    assert set(excess) <= {0, 1} and excess[0] >= 148


def test_exact_fills_use_two_sequences_where_best_fit_needs_three():
    assert build_packing_plan([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]
    assert build_packing_plan([50, 23, 16, 11, 49], 100) == [[11, 16, 23, 50], [49]]


def test_typical_corpus_is_packed_with_minimal_padding():
    lengths = (
        np.random.default_rng(4).lognormal(6.5, 1, 20_000).astype(int).clip(1, 4096)
    )
    assert len(build_packing_plan(lengths, 4096)) <= lengths.sum() / 4096 * 1.001


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_tokenizer_ids(tokenizer_dir, pick, name, wordwise):
    encoder = CachingEncoder(
        Path(tokenizer_dir, name).read_text(encoding="utf-8"), cached_words=1000
    )
    fragments = [
        *"aB.,'sT 1\n\t\0ÉßİΣǰ😀̌́  \x1f\x85",
        "J",
        "The",
        "'ll",
        " ",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(pick.choices(fragments, k=pick.randrange(25))) for _ in range(3000)),
    ]
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    # The overlapping batches cause cache hits and fill the cache several times; the last batch exceeds its capacity.
    for batch in [
        *(slice(start, start + 100) for start in range(0, 3000, 50)),
        slice(None),
    ]:
        ids, offsets = encoder.encode(pa.array(texts[batch]))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected[batch]
    assert encoder.wordwise == wordwise and encoder.encode(pa.array([""]))[
        1
    ].tolist() == [0, 0]


def test_documents_are_split_and_packed_without_gaps(
    frame, odd_documents, tokenizer_dir
):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in odd_documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece_ids in enumerate(
            np.split(ids, range(512, len(ids), 512))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    512 * piece_index,
                    len(piece_ids),
                    piece_ids.tobytes(),
                )
            )
    packed = pack_sequences(
        tokenize_into_pieces(frame(odd_documents), tokenizer_path, 1, 512), 512
    ).collect()
    sequence_lengths = defaultdict(int)
    assert normalise_row_order(row[:5] for row in packed) == normalise_row_order(
        expected
    )
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 512


def test_invalid_lengths_are_unassigned_and_other_columns_are_preserved(frame):
    pieces_df = frame(
        [(None, 1, 1), (0, 2, 2), (9, 3, 3), (8, 4, 4)],
        "length int, salt int, offset int",
    )
    expected = [
        (None, 1, None, None),
        (0, 2, None, None),
        (9, 3, None, None),
        (8, 4, 0, 0),
    ]
    assert normalise_row_order(
        pack_sequences(pieces_df.selectExpr("*", "map(1, 2) AS m"), 8).drop("m")
    ) == normalise_row_order(expected)


def test_packing_is_independent_of_input_partitioning(
    spark, frame, pick, tmp_path, tokenizer_dir
):
    docs_df = frame(
        [(doc_id, "word " * pick.choice([0, 900, 5000])) for doc_id in range(120)]
    )
    results = []
    for n_partitions in 1, 7:
        docs_df.repartition(n_partitions).write.parquet(
            f"{tmp_path}/{n_partitions}/documents.parquet"
        )
        results.append(
            sorted(
                queries.packed_sequences(
                    spark, f"{tmp_path}/{n_partitions}", tokenizer_dir
                ).collect()
            )
        )
    assert results[0] == results[1]
    assert {row.ids_crc32 for row in results[0] if row.length == 1} == {
        zlib.crc32(b"\1\0\0\0")
    }
    assert len({row.sequence_id for row in results[0]}) <= best_fit_decreasing(
        [row.length for row in results[0]], 4096
    )
