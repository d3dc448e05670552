"""End-to-end tests for the jobs and the pipeline, and contract tests shared by all operators."""

import hashlib
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from mudcast.llm import queries
from mudcast.llm.decontamination import find_contamination
from mudcast.llm.frames import materialize
from mudcast.llm.masked_lm import fit_masked_model, score_pseudo_likelihood
from mudcast.llm.near_duplicates import group_near_duplicates
from mudcast.llm.substrings import remove_earlier_passages
from mudcast.llm.suffix_array import remove_repeated_bytes
from mudcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.texts import replace_random_words, normalise_row_order, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long, score string"
CUSTOM_COLUMN_ARGS = {"id_col": "key.no", "text_col": "Body"}

# Document operators, each keyed by one of its output columns.
OPERATORS = {
    "n_hit": lambda df: find_contamination(
        df, df.selectExpr("1 AS item_id", "Body AS text"), **CUSTOM_COLUMN_ARGS
    ),
    "n_bytes": lambda df: remove_repeated_bytes(df, **CUSTOM_COLUMN_ARGS),
    "n_removed": lambda df: remove_earlier_passages(df, **CUSTOM_COLUMN_ARGS),
    "n_shingles": lambda df: group_near_duplicates(df, **CUSTOM_COLUMN_ARGS),
    "n_tokens": lambda df: score_pseudo_likelihood(
        df, fit_masked_model(df, rounds=1, **CUSTOM_COLUMN_ARGS), **CUSTOM_COLUMN_ARGS
    ),
    "score": lambda df: score_toxicity(
        df,
        fit_toxicity(df, df.selectExpr("*", "1 toxic"), **CUSTOM_COLUMN_ARGS),
        **CUSTOM_COLUMN_ARGS,
    ),
}


def table(data_dir, name):
    return [
        tuple(row.values())[:2]
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def size(spans):
    return sum(end - start for start, end in spans)


@pytest.mark.parametrize("result", OPERATORS)
def test_operators_preserve_passthrough_columns_and_evaluate_udfs_once(
    frame, capsys, result
):
    extra_cols = ["doc", "version", "text", "row", "count", "node", "input_0", "a.`b"]
    docs_df = frame([(1, "two words"), (2, None)]).toDF(*CUSTOM_COLUMN_ARGS.values())
    docs_df = docs_df.select(
        "*", *(lit("mine").alias(name) for name in (*extra_cols, result.upper()))
    )
    actual = OPERATORS[result](docs_df)
    actual.dropna(
        subset=[name for name in actual.columns if name not in docs_df.columns]
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") <= 1
    rows = [row.asDict() for row in actual.collect()]
    assert sorted(row["key.no"] for row in rows) == [1, 2]
    assert all(
        row[name] == "mine" != row[result] and result.upper() not in row
        for row in rows
        for name in extra_cols
    )


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.repeated_bytes, queries.language_model_scores]
)
def test_empty_tables_give_empty_results(spark, frame, tmp_path, tokenizer_dir, job):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        frame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_jobs_match_brute_force_on_sample_data(spark, sample_dir):
    docs = table(sample_dir, "documents")
    benchmark = table(sample_dir, "benchmark")
    vectors = [
        (id_, [math.floor(1024 * x) for x in vector])
        for id_, vector in table(sample_dir, "embeddings")
    ]
    query_rows = [row for row in vectors if row[0] % 100 == 0]
    expected = {
        queries.benchmark_contamination: (
            (
                doc_id,
                n_words,
                size(spans),
                len(item_ids),
                sha256(",".join(item_ids).encode()),
                bool(spans),
            )
            for doc_id, n_words, spans, item_ids in brute_force.compute_contamination(
                docs, benchmark, 10
            )
        ),
        queries.nearest_embeddings: brute_force.top_inner_products(
            query_rows, vectors, 10
        ),
        queries.repeated_bytes: (
            (doc_id, n_bytes, size(spans), len(spans), sha256(remaining_bytes))
            for doc_id, n_bytes, spans, remaining_bytes in brute_force.repeated_bytes(
                docs, 200
            )
        ),
        queries.repeated_passages: (
            (doc_id, n_words, size(spans), sha256(" ".join(remaining_words).encode()))
            for doc_id, n_words, spans, remaining_words in brute_force.remove_duplicate_passages(
                docs, 13
            )
        ),
        queries.near_duplicate_groups: brute_force.compute_near_duplicates(
            docs, 3, 0.85
        ),
    }
    for job, rows in expected.items():
        assert normalise_row_order(job(spark, sample_dir)) == normalise_row_order(
            rows
        ), job.__name__


def test_each_stage_removes_only_its_target_content(
    spark, frame, pick, tmp_path, tokenizer_dir
):
    # "grumblewort" is a made-up stand-in for a toxic word.
    texts = {
        doc_id: generate_text(pick, 150) + 3 * " grumblewort" * (doc_id < 30)
        for doc_id in range(130)
    }
    benchmark_text = generate_text(pick, 30)
    unique_text = generate_text(pick, 100)
    texts |= {
        200: texts[40],
        201: replace_random_words(pick, texts[41], 1),
        202: f"{unique_text} {' '.join(texts[42].split()[:60])}",
    }
    texts |= {
        203: " ".join(texts[43].split()[:50]),
        204: f"{generate_text(pick, 50)} {benchmark_text}",
        205: None,
        206: "",
    }
    rows = {
        doc_id: (doc_id, text, None, text and len(text) or 0, "mine")
        for doc_id, text in texts.items()
    }
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 120)]
    frame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    frame([(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs_df = frame([*rows.values(), rows[44]], DOCUMENT_SCHEMA)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(30), [200, 201], [203], [204]]
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        rows = {
            doc_id: row for doc_id, row in rows.items() if doc_id not in removed_ids
        }
        if name == "substring_dedup":
            rows[202] = (202, f"{unique_text} ", None, len(unique_text) + 1, "mine")
        expected = [*rows.values(), *[rows[44]] * (name == "toxicity")]
        assert docs_df.dtypes == frame(
            [], DOCUMENT_SCHEMA
        ).dtypes and normalise_row_order(docs_df) == normalise_row_order(expected), name
    pieces = {
        row.doc_id: row
        for row in corpus_pipeline.STAGES[-1][1](
            spark, docs_df, str(tmp_path)
        ).collect()
    }
    assert pieces.keys() == rows.keys() and pieces[205].ids_crc32 == zlib.crc32(
        b"\1\0\0\0"
    )


def test_stages_do_not_truncate_long_texts_break_ties_by_id_and_preserve_colliding_columns(
    spark, frame, pick, tmp_path, tokenizer_dir
):
    # "grumblewort" is a made-up stand-in for a toxic word.
    texts = {
        doc_id: generate_text(pick, 50, 300) + 3 * " grumblewort" * (doc_id < 30)
        for doc_id in range(90)
    }
    benchmark_text = generate_text(pick, 30)
    long_texts = [generate_text(pick, 60_000, 300) for _ in range(4)]
    texts |= {
        100: long_texts[0] + 50 * " grumblewort",
        103: long_texts[1],
        101: long_texts[1],
        102: long_texts[1],
    }
    texts |= {
        104: f"{long_texts[2]} end {long_texts[1][-400:].partition(' ')[2]}",
        105: f"{long_texts[3]} {benchmark_text}",
    }
    frame(
        [(n, int(n < 30)) for n in range(90)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    frame([(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    colliding_cols = "doc version row floor evidence count first kept has_text n_removed spans contaminated length ids offset"
    docs_df = frame(list(texts.items())).withColumns(
        dict.fromkeys(colliding_cols.split(), lit("mine"))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    expected_texts = {doc_id: texts[doc_id] for doc_id in (*range(30, 90), 101)} | {
        104: f"{long_texts[2]} end "
    }
    assert sorted(map(tuple, docs_df.collect())) == [
        (*row, *15 * ["mine"]) for row in expected_texts.items()
    ]
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .where("doc_id = 101")
        .collect()
    )
    tokens = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}").encode(
        long_texts[1], add_special_tokens=False
    )
    assert sum(piece.length for piece in pieces) == len(tokens) + 1


def test_training_sequences_can_be_built_from_final_stage_output(
    spark, frame, pick, tokenizer_dir
):
    texts = [generate_text(pick, n_words) for n_words in (0, 5, 300, 700, 4000)]
    pieces = corpus_pipeline.pack_sequences(
        spark, frame(list(enumerate(texts))), ""
    ).collect()
    sequences = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences.setdefault(piece.sequence_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    actual = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: piece.start):
        actual[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, queries.EOS_TOKEN_ID]
        for text in texts
    ]
    assert max(map(len, sequences.values())) == queries.SEQUENCE_LENGTH
