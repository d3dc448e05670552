"""Jobs that ingest and process weather station readings and profile input data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mudcast.defaults import MAIN_STATION
from mudcast.functions.dates import to_year_month
from mudcast.operators import stations
from mudcast.operators.features import with_trailing_weather
from mudcast.operators.profiles import time_column_spans
from mudcast.operators.station_csv import (
    explode_data_lines,
    parse_lines,
    valid_revisions,
)
from mudcast.runtime import materialise
from mudcast.schemas import MEASURES, SCHEMAS
from mudcast.sources.downloads import DownloadFolder
from mudcast.sources.inputs import read_input
from mudcast.sources.store import Store
from mudcast.sources.tables import MergedTable

# Measures used to derive the model features.
FEATURE_MEASURES = ("awnd", "prcp", "snow", "tmax")

# Input tables with date- or timestamp-typed columns.
DATED_INPUTS = (
    "station_days",
    "station_files",
    "forecast_replies",
    "summary_replies",
    "prediction_log",
)


def station_csv_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Land the downloaded CSV files, store valid lines as typed readings and quarantine malformed lines.

    Ingestion is incremental: only downloads not already in ``out_dir`` are landed and parsed.
    """
    store = Store(spark, out_dir)
    landing_folder = DownloadFolder(spark, store.path("downloads")).land(
        read_input(spark, data_dir, "station_files")
    )
    readings = store.table(
        "downloaded_readings", f"file_id bigint, {SCHEMAS['station_days']}"
    )
    for load in landing_folder.loads()[len(readings.loads()) :]:
        parsed_lines = materialise(parse_lines(landing_folder.read_load(load.label)))
        invalid_df = parsed_lines.where(col("reason").isNotNull()).select(
            "file_id", "line_no", "line", "reason"
        )
        store.quarantine("station_files").append(invalid_df, load.label)
        valid_df = parsed_lines.where(col("reason").isNull()).select(
            "file_id", "station", "station_name", "obs_date", *MEASURES
        )
        readings.append(valid_df, load.label)
    return readings.read()


def stored_readings(store: Store, history: DataFrame) -> MergedTable:
    """Return the store's readings table, seeding it with deduplicated ``history`` if it does not exist."""
    revision_types = {
        "received_at": "timestamp_ntz",
        "file_id": "bigint",
        "line_no": "int",
    }
    schema = ", ".join(
        [SCHEMAS["station_days"], *map(" ".join, revision_types.items())]
    )
    readings = store.merged("station_days", schema, to_year_month("obs_date"))
    if not readings.exists():
        null_revision_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in revision_types.items()
        }
        readings.upsert(history.withColumns(null_revision_columns), valid_revisions)
    return readings


def merge_downloads(readings: MergedTable, downloads: DataFrame) -> None:
    """Upsert new and revised readings. The merge is idempotent and independent of file order and batching."""
    valid_df = parse_lines(explode_data_lines(downloads)).where(col("reason").isNull())
    readings.upsert(valid_df.drop("reason", "line"), valid_revisions)


def station_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the downloads into the stored readings and return one row per station and day."""
    readings = stored_readings(
        Store(spark, out_dir), read_input(spark, data_dir, "station_days")
    )
    merge_downloads(readings, read_input(spark, data_dir, "station_files"))
    return readings.read().select(
        "station", "obs_date", "station_name", *MEASURES, "file_id"
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range of every date and timestamp input column, to check freshness and completeness."""
    return time_column_spans(
        {name: read_input(spark, data_dir, name) for name in DATED_INPUTS}
    )


def weather_null_profile(
    spark: SparkSession, data_dir: str, *, station: str = MAIN_STATION
) -> DataFrame:
    """Count nulls per measure, across all stations and for the main station."""
    return stations.null_profile(
        read_input(spark, data_dir, "station_days"), MEASURES, station
    )


def station_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per station name and measure, to show which stations are usable."""
    return stations.null_profile_by_name(
        read_input(spark, data_dir, "station_days"), MEASURES
    )


def best_station_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history for the station name with the fewest null feature measures on the latest date."""
    readings = read_input(spark, data_dir, "station_days")
    best_station = stations.find_most_complete_station(
        stations.filter_latest_date(readings), FEATURE_MEASURES
    ).select("station_name")
    history = readings.where(col("station_name") == best_station.scalar())
    return history.select("station", "obs_date", "station_name", *MEASURES).distinct()


def best_station_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station name with the fewest null wind readings. The count is not normalised, so it favours short histories."""
    best_station = stations.find_most_complete_station(
        read_input(spark, data_dir, "station_days"), ["awnd"]
    )
    return best_station.withColumnRenamed("missing", "missing_awnd")


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's date ranges with no readings, since those days are dropped from the training data."""
    return stations.find_gaps(read_input(spark, data_dir, "station_days"))


def station_gap_fill(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Impute missing days and measures from the other stations, then store and return the readings."""
    imputed_df = stations.impute_gaps(
        read_input(spark, data_dir, "station_days"), MEASURES
    )
    return (
        Store(spark, out_dir).table("repaired_station_days").replace(imputed_df).read()
    )


def _compute_rolling_weather(
    spark: SparkSession, data_dir: str, *, by_rows: bool
) -> DataFrame:
    weather = stations.daily_weather(read_input(spark, data_dir, "station_days"))
    return with_trailing_weather(weather, ["station"], by_rows=by_rows).drop(
        "awnd", "tmax"
    )


def station_rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling rain totals and mean temperatures over the last 2, 3 and 5 calendar days."""
    return _compute_rolling_weather(spark, data_dir, by_rows=False).drop("span_days")


def station_rolling_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling weather over the last 2, 3 and 5 rows, plus the longest window's span in days."""
    return _compute_rolling_weather(spark, data_dir, by_rows=True)
