"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import string
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from mudcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    flatten_text_bytes,
)
from mudcast.llm.frames import ColumnDict, map_text_batches, quoted, share
from mudcast.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts

WORD_CACHE_SIZE = 1 << 20
# Latin-1 letters, which cover most words in Western languages.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD_PATTERN = re.compile(f"[{LETTERS}]+")
# Sample text used to detect whether a tokenizer is sensitive to whitespace, case or trailing punctuation.
PROBE_TEXT = " The quick,  Brown fox.\tIt's 12 o'clock,\r\n\nÉtude (No. 3) -- Done. Unheardofword, e.g. x.y, A\x0bb\x0cc \n"


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, lowercasing initial capitals and making a trailing period or comma its own pre-token."""
    words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
    data = words.data.copy()
    first = data[words.starts]
    last = data[words.ends - 1]
    second_last = data[words.ends - 2]
    data[
        words.starts[
            (first >= ord("A")) & (first <= ord("Z")) & (data[words.starts + 1] < 0x80)
        ]
    ] += 32
    has_punct = (
        ((last == ord(".")) | (last == ord(",")))
        & (second_last >= ord("a"))
        & (second_last <= ord("z"))
    )
    boundaries = np.stack(
        [words.starts, words.ends - has_punct, words.ends], axis=1
    ).ravel()
    is_token = np.stack(
        [np.ones_like(has_punct), has_punct, np.zeros_like(has_punct)], axis=1
    ).ravel()
    pre_tokens = to_binary_array(data, np.append(boundaries, len(data))).take(
        np.flatnonzero(is_token)
    )
    return pre_tokens, sizes_to_offsets(1 + has_punct)[words.offsets]


class WordCache:
    """A direct-mapped cache from words to token ids, interleaved in fixed-size arrays that are reset when full.

    Each word hashes to a single slot, and the cached word is compared in full to detect collisions.
    """

    def __init__(self, words: int):
        self.data = np.zeros(32 * words, np.uint8)
        self.offsets = np.zeros(2 * words + 3, np.int32)
        # The first two strings are empty and serve as the sentinel entry for unused slots.
        self.slots = np.zeros(4 * words, np.int32)
        self.count = 2

    def _fits(self, strings: pa.Array) -> bool:
        free_bytes = len(self.data) - self.offsets[self.count]
        return (
            self.count + len(strings) < len(self.offsets)
            and strings.total_values_length <= free_bytes
        )

    def _add(self, slots: np.ndarray, strings: pa.Array) -> None:
        if not self._fits(strings):
            self.slots[:], self.count = 0, 2
        if self._fits(strings):
            (data, offsets), start, end = (
                flatten_text_bytes(strings),
                self.offsets[self.count],
                self.count + len(strings),
            )
            self.data[start : start + len(data)], self.offsets[self.count : end + 1] = (
                data,
                start + offsets,
            )
            self.slots[slots], self.count = np.arange(self.count, end, 2), end

    def ids_of(self, words: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return the token ids of distinct ``words``, calling ``encode`` on cache misses."""
        slots = TokenizedTexts(words, CASE_SENSITIVE_TABLE).hashes() % len(self.slots)
        cached = pa.Array.from_buffers(
            pa.binary(),
            self.count,
            [None, *map(pa.py_buffer, (self.offsets, self.data))],
        )
        entries = self.slots[slots]
        is_miss = pc.not_equal(cached.take(entries), words.cast(pa.binary()))
        pairs = (
            (word, encode(word))
            for word in words.filter(is_miss).to_numpy(zero_copy_only=False)
        )
        new_entries = pa.array([item for pair in pairs for item in pair], pa.binary())
        ids = pc.replace_with_mask(cached.take(entries + 1), is_miss, new_entries[1::2])
        self._add(slots[is_miss.to_numpy(zero_copy_only=False)], new_entries)
        return ids


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when the tokenizer ignores whitespace and case.

    Other tokenizers fall back to encoding whole texts. In both cases the ids match the underlying tokenizer's.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = WORD_CACHE_SIZE):
        self.definition = tokenizer_json
        self.cached_words = cached_words

    @cached_property
    def cache(self) -> WordCache:
        return WordCache(self.cached_words)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def wordwise(self) -> bool:
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            token[0].isalpha() or token[-1] in ".," or token.split() != [token]
            for token in added_tokens
        ):
            return False
        probe = pa.array([PROBE_TEXT])
        return np.array_equal(self._by_word(probe)[0], self._by_text(probe)[0])

    @cached_property
    def spelling(self) -> dict[int, str]:
        """Translation table from each letter to its normalized form; empty unless plain words reach the model unsplit."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}

        def normalize_and_split(word: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(word)
                )
            ]

        table = {
            ord(letter): "".join(normalize_and_split(letter)) for letter in LETTERS
        }
        return (
            table if normalize_and_split(LETTERS) == [LETTERS.translate(table)] else {}
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ]
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Encode an uncached word. Plain words go directly to the tokenizer's model, at a fifth of the cost."""
        text = word.decode(errors="replace")
        if self.spelling and PLAIN_WORD_PATTERN.fullmatch(text):
            ids = [
                token.id
                for token in self.tokenizer.model.tokenize(
                    text.translate(self.spelling)
                )
            ]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens, offsets = _pre_tokenize(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        data, byte_offsets = flatten_text_bytes(
            self.cache.ids_of(dict_encoded.dictionary, self._encode_word).take(
                dict_encoded.indices
            )
        )
        return data.view("<u4"), byte_offsets[offsets] // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return self._by_word(texts) if self.wordwise else self._by_text(texts)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the result into pieces of at most ``max_length`` ids.

    Returns ``doc_id, piece, start, length`` and the ``ids`` as little-endian unsigned 32-bit integers. A null
    or empty text yields only ``end_id``. Every row is treated as a document, even if its id is null or
    duplicated. The tokenizer file is read on the driver and sent to the executors.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    encoder = share(
        docs.sparkSession,
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_batch(batch: pa.RecordBatch) -> ColumnDict:
        ids, offsets = encoder.value.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_length)
        row = sizes_to_segment_ids(piece_counts)
        piece = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[row] - piece * max_length, max_length)
        return {
            "doc_id": batch["doc_id"].take(row),
            "piece": piece,
            "start": piece * max_length,
            "length": lengths,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], end_id), sizes_to_offsets(lengths)
            ),
        }

    texts = docs.select(
        col(quoted(id_col)).cast("long"), col(quoted(text_col)).cast("string")
    )
    return map_text_batches(
        texts.toDF("doc_id", "text"),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )
