"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of the other input tables. All but
the last preserve the input columns, regardless of their names. Null and empty texts pass through every stage, and
empty input produces empty output. Texts are evaluated in full regardless of length; only packing splits them. Ties
keep the lowest id, and the second stage deduplicates rows with the same id and text.
Filter-only stages shuffle little more than the rows they drop.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from mudcast.llm.decontamination import filter_contaminated
from mudcast.llm.frames import read_table, materialize
from mudcast.llm.near_duplicates import remove_near_duplicates
from mudcast.llm.queries import TOXICITY_THRESHOLD, is_held_out, pack_documents
from mudcast.llm.substrings import remove_earlier_passages
from mudcast.llm.toxicity import fit_toxicity, filter_toxic

CORE_COLUMNS = ("doc_id", "text")


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias non-core columns so they cannot collide with an operator's output columns."""
    return docs.toDF(
        *(
            name if name in CORE_COLUMNS else f"other_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a nearest-neighbour toxicity score of 0.3 or higher."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    return filter_toxic(docs, model, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return remove_near_duplicates(docs, width=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in an earlier document, and drop documents that lose all their words."""
    deduped_df = remove_earlier_passages(
        _alias_passthrough_columns(docs).withColumn(
            "has_text", col("text").isNotNull()
        ),
        length=13,
    )
    is_modified = col("n_removed") > 0
    result_df = deduped_df.where(~is_modified | (col("n_removed") < col("n_words")))
    result_df = result_df.withColumn("text", when(col("has_text"), col("text")))
    if "n_chars" in docs.columns:
        n_chars_alias = _alias_passthrough_columns(docs).columns[
            docs.columns.index("n_chars")
        ]
        result_df = result_df.withColumn(
            n_chars_alias,
            when(is_modified, length("text")).otherwise(col(n_chars_alias)),
        )
    return _restore_input_columns(result_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return filter_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 4,096-token sequences.

    A sequence is the concatenation of its chunks' ``ids`` (little-endian uint32), ordered by ``offset``.
    Equal-length chunks are ordered by document and chunk number, so the result is independent of partitioning.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
