"""Lossless CSV I/O with headers, preserving surrounding whitespace, quotes, line breaks and empty strings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from mudcast.functions.text import csv_fields
from mudcast.runtime import materialise

WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unquoted empty fields are read as null. The sentinel nullValue keeps quoted empty fields as empty strings.
READ_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, path: str, *, header: bool = True) -> None:
    """Write ``rows`` as a new folder of CSV files."""
    rows.write.options(
        header=header, maxRecordsPerFile=ROWS_PER_FILE, **WRITE_OPTIONS
    ).csv(path)


def read_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Return the column names from the CSV header. An unnamed first column is called ``_c0``."""
    return spark.read.options(header=True, **READ_OPTIONS).csv(path).columns


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str | StructType | None = None
) -> DataFrame:
    """Read CSV files that share the same header, dropping any unnamed leading index column.

    Columns in ``schema`` are matched by name and the rest are ignored. Without a schema, all
    named columns are kept and their types are inferred, which takes an extra pass.
    """
    reader = spark.read.options(header=True, **READ_OPTIONS)
    if schema is None:
        return reader.csv(path, inferSchema=True).drop("_c0")
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = read_header(spark, path)
    if missing_columns := [name for name in target_schema.names if name not in header]:
        raise ValueError(f"The CSV files at {path} lack the columns {missing_columns}.")
    file_fields = [
        (
            target_schema[name]
            if name in target_schema.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    return reader.schema(StructType(file_fields)).csv(path).select(*target_schema.names)


def read_lines_with_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the non-blank data lines of CSV files whose headers may differ. Fields must not contain line breaks.

    Each ``line`` comes with its file's ``path``, its ``line_no`` in that file, and the file's parsed ``header``. Large
    files are read in parallel splits. Only one summary row per split is sorted to find the header and each split's
    line offset.
    """
    split_cols = {
        "path": col("_metadata.file_path"),
        "start": col("_metadata.file_block_start"),
    }
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).withColumns(
        split_cols
    )
    # The generated IDs are consecutive within a split.
    line = regexp_replace("value", r"\r\z", "").alias("line")
    row_id = monotonically_increasing_id().alias("serial")
    lines_df = materialise(raw_df.select(*split_cols, line, row_id))
    splits_df = lines_df.groupBy(*split_cols).agg(
        count("*").alias("lines"), F.min(struct("serial", "line")).alias("first")
    )
    running_window = Window.partitionBy("path").orderBy("start")
    line_offset = (
        F.sum("lines").over(running_window) - col("lines") - col("first.serial") + 1
    )
    headers_df = splits_df.select(
        *split_cols,
        line_offset.alias("shift"),
        first("first.line").over(running_window).alias("header"),
    )
    joined_df = lines_df.join(
        headers_df.withColumn("header", csv_fields(col("header"))), list(split_cols)
    )
    numbered_df = joined_df.select(
        "path", (col("serial") + col("shift")).alias("line_no"), "line", "header"
    )
    return numbered_df.where((col("line_no") > 1) & (col("line") != ""))
