"""Landing zone for station downloads, stored as one file per download."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract

from mudcast.runtime import materialise
from mudcast.sources import files
from mudcast.sources.csv_files import read_lines_with_headers
from mudcast.sources.named_files import write_named_files
from mudcast.sources.tables import Table


def read_downloads(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the data lines of files named ``<file_id>.csv`` (e.g. 17.csv), each with its file's ``header``."""
    file_id = (
        regexp_extract("path", r"/(-?\d+)\.csv$", 1).cast("bigint").alias("file_id")
    )
    return read_lines_with_headers(spark, list(folders)).select(
        file_id, "line_no", "line", "header"
    )


class DownloadFolder(Table):
    """Table that writes each (``file_id``, ``body``) row verbatim as a CSV file and reads back the data lines.

    Each load also writes its file IDs to Parquet, so new downloads can be identified without opening any CSV file.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "file_id bigint, line_no bigint, line string, header array<string>",
        )

    def land(self, downloads_df: DataFrame) -> "DownloadFolder":
        """Append the downloads that are not yet stored as a single load, labelled with its sequence number."""
        id_paths = [files.literal(f"{folder}/ids") for folder in self.folders()]
        existing_df = (
            self.spark.read.schema("file_id bigint").parquet(*id_paths)
            if id_paths
            else self._no_rows()
        )
        new_df = materialise(
            downloads_df.select("file_id", "body").join(
                existing_df, "file_id", "left_anti"
            )
        )
        if not new_df.isEmpty():
            self.append(new_df, f"delivery-{len(self.loads()) + 1}")
        return self

    def _write(self, df: DataFrame, folder: str) -> None:
        files_df = df.select(
            format_string("%d.csv", "file_id").alias("name"), col("body").alias("text")
        )
        write_named_files(files_df, f"{folder}/csv")
        df.select("file_id").write.parquet(f"{folder}/ids")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._no_rows()
        return read_downloads(
            self.spark, *(files.literal(f"{folder}/csv") for folder in folders)
        )
