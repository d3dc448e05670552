"""Jobs that run each corpus operator with its production settings on the tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    trim,
    unhex,
    when,
)

from mudcast.llm import warc
from mudcast.llm.collocations import find_frequent_phrases, rank_collocations
from mudcast.llm.decontamination import find_contamination
from mudcast.llm.filter_audit import audit_filters, flag_exact_duplicates
from mudcast.llm.frames import to_string_or_empty, read_table, materialize
from mudcast.llm.html_templates import extract_main_text
from mudcast.llm.masked_lm import fit_masked_model, score_pseudo_likelihood
from mudcast.llm.near_duplicates import group_near_duplicates
from mudcast.llm.neighbours import NeighbourIndex
from mudcast.llm.packing import pack_sequences
from mudcast.llm.search import quantise, top_inner_products
from mudcast.llm.substrings import remove_earlier_passages
from mudcast.llm.suffix_array import remove_repeated_bytes
from mudcast.llm.tokenization import tokenize_into_pieces
from mudcast.llm.toxicity import fit_toxicity, score_toxicity
from mudcast.runtime import new_output_path
from mudcast.sources import files

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096
PIECE_KEY_COLUMNS = ("doc_id", "piece", "ids_crc32")
TOXICITY_THRESHOLD = 0.3


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise which benchmark items matched."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, with components quantised to 1/1024."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise("embedding", 1024).alias("embedding")
    )
    return top_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def archived_pages(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return the archived record details for each page."""
    warc_dir = out_dir or new_output_path(spark)
    warc.write_pages(read_table(spark, sf_dir, "pages"), warc_dir)
    page_id = regexp_extract(
        col("payload").cast("string"), r"^page-id: (-?\d+)", 1
    ).try_cast("long")
    records = warc.read_records(
        spark, files.literal(warc_dir), payloads_of=["metadata"]
    ).withColumn("page_id", page_id)
    captures = materialize(
        warc.assemble_captures(records.drop("payload", "headers", "http_head")).select(
            "capture_id",
            get("metadata", 0)["page_id"].alias("page_id"),
            coalesce("original.payload_bytes", "response.payload_bytes").alias(
                "payload_bytes"
            ),
            coalesce("original.payload_digest", "response.payload_digest").alias(
                "payload_digest"
            ),
            "response.record_type",
            coalesce("original.record_id", "capture_id").alias("holder"),
        )
    )
    page_lookup_df = captures.select(
        col("capture_id").alias("holder"), col("page_id").alias("holder_page")
    )
    refers_to = when(col("record_type") == "revisit", col("holder_page")).alias(
        "refers_to"
    )
    return captures.join(page_lookup_df, "holder").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_LENGTH
    ).withColumn("ids_crc32", crc32("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's token ``ids``, checksum and position in a training sequence."""
    return pack_sequences(
        _tokenize_with_checksums(docs, tokenizer_dir),
        SEQUENCE_LENGTH,
        ties=PIECE_KEY_COLUMNS,
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, returning one row per piece with a checksum instead of its ids."""
    pieces = _tokenize_with_checksums(
        read_table(spark, sf_dir, "documents"), tokenizer_dir
    )
    return pack_sequences(pieces.drop("ids"), SEQUENCE_LENGTH, ties=PIECE_KEY_COLUMNS)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus, and summarise each document."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every word 13-gram that also occurs in an earlier document, and summarise each document."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_earlier_passages(
        read_table(spark, sf_dir, "documents"), length=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.85."""
    groups = group_near_duplicates(
        read_table(spark, sf_dir, "documents"), width=3, similarity=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on all documents."""
    docs = read_table(spark, sf_dir, "documents")
    return score_pseudo_likelihood(docs, fit_masked_model(docs)).select(
        "doc_id", "n_tokens", "log_likelihood", "perplexity"
    )


def is_held_out() -> Column:
    """Return a boolean column that is true for documents in the 25% held-out test split."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model, all_evidence=False)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and labelled documents removed at each step of every ordering of five quality filters, per language.

    The filters reject text that is short (A), repetitive (B), heavily uppercase (C), contains symbols (D) or is an
    exact duplicate (E).
    """
    text = to_string_or_empty(col("text"))
    words = regexp_extract_all(text, lit(r"[^ \t-\r]+"), 0)
    flags_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        (size(words) < 100).alias("A"),
        (
            100 * size(array_distinct(words)).cast("long")
            < 80 * size(words).cast("long")
        ).alias("B"),
        (
            100 * regexp_count(text, lit("[A-Z]")).cast("long")
            > 10 * length(text).cast("long")
        ).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    label_aggs = {
        "good": bool_or(col("quality") == 1),
        "toxic": bool_or(col("toxic") == 1),
    }
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(*(label_aggs[name].alias(name) for name in label_aggs))
    )
    docs = (
        flag_exact_duplicates(flags_df, "digest")
        .withColumnRenamed("is_copy", "E")
        .join(labels, "doc_id", "left")
    )
    filter_cols, label_cols = (
        {name: col(name) for name in names} for names in ("ABCDE", label_aggs)
    )
    return audit_filters(docs, filter_cols, col("lang"), label_cols).drop("filter")


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding, using a hash-based index."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex(vectors, k=20).search(vectors.where(col("vec_id") % 20 == 0))


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations among phrases of two to five words that occur at least 100 times."""
    lang = coalesce("lang", lit("und"))
    phrases = find_frequent_phrases(
        read_table(spark, sf_dir, "documents"), lang, least=100, longest=5
    )
    return rank_collocations(phrases, top=2000).toDF(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
