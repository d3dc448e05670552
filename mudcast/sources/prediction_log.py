"""Prediction history: the internal log used by the jobs, and its CSV export for external consumers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, substring_index

from mudcast.functions.bands import nan_to_null
from mudcast.operators.predictions import with_band
from mudcast.schemas import SCHEMAS
from mudcast.sources import files
from mudcast.sources.compaction import CompactableTable
from mudcast.sources.run_log import format_run_name
from mudcast.sources.tables import CsvTable

# Maps log columns to CSV export headers, in export column order.
HISTORY_HEADERS = {
    "forecast_date": "Date",
    "trail": "Trail",
    "chance": "Chance of Being Open",
    "band": "Classification",
    "run_ts": "execution_date_long",
    "run_date": "execution_date",
}


def _add_derived_columns(entries_df: DataFrame) -> DataFrame:
    return with_band(entries_df).withColumn("run_date", col("run_ts").cast("date"))


class PredictionLog(CompactableTable):
    """Append-only log of all predictions, partitioned by run date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{SCHEMAS['prediction_log']}, band string, run_date date"
        )

    def append(self, df: DataFrame, label: str) -> bool:
        """Append log entries with derived ``band`` and ``run_date`` columns. Idempotent per label."""
        return super().append(_add_derived_columns(df), label)

    def append_run(self, entries_df: DataFrame, run_ts: datetime) -> bool:
        """Idempotently log a run and return whether it is logged. An empty run is not, so it can be retried."""
        if not self.has(format_run_name(run_ts)):
            folder = self._write_next(_add_derived_columns(entries_df))
            if not files.find(self.spark, f"{self.path}/{folder}", "run_date=*"):
                return False
            self._mark(folder, format_run_name(run_ts), "appended")
        return True

    def require_unused(self, run_ts: datetime) -> None:
        """Raise if ``run_ts`` is already logged, since predictions from new models could not be logged under it."""
        if self.has(format_run_name(run_ts)):
            raise ValueError(
                f"The run of {run_ts} is already logged with the present models; give a later run time."
            )


class PredictionHistory(CsvTable):
    """Export of the prediction log, stored as CSV with headers but written and read with the log's schema.

    Timestamps are truncated to whole seconds. An empty forecast date or a NaN chance is read back as null.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            ", ".join(f"`{header}` string" for header in HISTORY_HEADERS.values()),
        )

    def follow(self, log: PredictionLog) -> None:
        """Incrementally export new log entries. Each load is labelled with the last log load it includes."""
        last_exported = max((load.label for load in self.loads()), default="")
        self.append(log.read_after(last_exported), log.newest())

    def _write(self, df: DataFrame, folder: str) -> None:
        truncated_ts = substring_index(col("run_ts").cast("string"), ".", 1)
        export_df = df.withColumns(
            {"chance": nan_to_null(col("chance")), "run_ts": truncated_ts}
        )
        super()._write(
            export_df.select(*HISTORY_HEADERS).toDF(*HISTORY_HEADERS.values()), folder
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        column_types = {
            "chance": "double",
            "run_ts": "timestamp_ntz",
            "run_date": "date",
        }
        cast_columns = {
            name: col(name).cast(data_type) for name, data_type in column_types.items()
        }
        raw_df = super()._read(folders).toDF(*HISTORY_HEADERS)
        return raw_df.withColumns(
            {**cast_columns, "forecast_date": nullif("forecast_date", lit(""))}
        )
