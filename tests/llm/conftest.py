"""Fixtures that provide small synthetic corpora."""

import os
import random

import pytest

from tests.llm.texts import replace_random_words, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string"


@pytest.fixture
def pick():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    """Return a factory for DataFrames with up to three partitions, using the document schema by default."""
    return lambda rows, schema=DOCUMENT_SCHEMA: spark.createDataFrame(
        rows, schema
    ).coalesce(3)


@pytest.fixture
def odd_documents(pick):
    """Return edge cases: duplicates, shared passages, repetitive text, special characters, nulls and a very long text."""
    shared_passage = generate_text(pick, 70)
    duplicate_text = generate_text(pick, 90)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        duplicate_text,
        duplicate_text,
        duplicate_text.replace(" ", "\n \t"),
        duplicate_text.upper(),
        duplicate_text[:-9],
    ]
    texts += [
        replace_random_words(pick, duplicate_text, num_replacements)
        for num_replacements in (1, 2, 5)
    ]
    texts += [
        f"{generate_text(pick, pick.randrange(30))} {shared_passage} {generate_text(pick, pick.randrange(30))}"
        for _ in range(80)
    ]
    texts += [generate_text(pick, 120, vocabulary=2) for _ in range(12)]
    texts += [
        "a" * 700,
        "ab " * 400,
        "ab " * 90,
        "\0" * 230,
        "é😀\0x " * 80,
        "ü" + "é😀\0x " * 50,
        "x" * 30_000 + " y",
    ]
    texts += [f"{generate_text(pick, 200_000)} {shared_passage}"]
    rows = list(zip(pick.sample(range(-500, 500), len(texts)), texts))
    duplicate_row = (900, generate_text(pick, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (900, shared_passage),
        (None, duplicate_text),
        (None, generate_text(pick, 60)),
        (None, None),
    ]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return os.environ["TOKENIZER_DIR"]
