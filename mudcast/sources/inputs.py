"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from mudcast.schemas import SCHEMAS
from mudcast.sources import files


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether ``table`` exists in ``data_dir``."""
    return files.exists(spark, f"{data_dir}/{table}.parquet")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a batch DataFrame with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, at most ``files_per_batch`` per micro-batch (default: all new files)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files last modified more than a week before the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_input_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
    return read_parquet_stream(
        spark, f"{data_dir}/{{{table}.parquet}}", SCHEMAS[table], files_per_batch
    )
