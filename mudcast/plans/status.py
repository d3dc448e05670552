"""Jobs that ingest and analyse the trail status updates posted by stewards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from mudcast.defaults import MAIN_STATION
from mudcast.functions.labels import CLOSED
from mudcast.operators import stations, status
from mudcast.runtime import run_concurrently
from mudcast.sources.inputs import read_input
from mudcast.sources.store import Store


def read_valid_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status updates that have a trail, a valid date and a known status."""
    return status.valid_updates(read_input(spark, data_dir, "status_updates"))


def status_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Store valid updates with their day and label, quarantine invalid ones, and return the union of both tables.

    With ``strict``, an unknown status fails the job and leaves the stored updates unchanged.
    """
    store = Store(spark, out_dir)
    validated_df = status.validate_updates(
        read_input(spark, data_dir, "status_updates"), strict=strict
    )
    is_valid = col("verdict") == status.VALID
    accepted_df, quarantined_df = run_concurrently(
        spark,
        lambda: store.table("status_updates")
        .replace(validated_df.where(is_valid))
        .read(),
        lambda: store.quarantine("status_updates")
        .replace(validated_df.where(~is_valid))
        .read(),
    )
    return accepted_df.unionByName(quarantined_df).select(
        "update_id", "trail", "day", "status", "label", "verdict"
    )


def status_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trail and day, forward-filling the status from the trail's latest update."""
    return status.dense_panel(read_valid_updates(spark, data_dir))


def last_update_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null status and note for each trail and day."""
    return status.get_latest_non_null_values(
        status.dated_updates(read_input(spark, data_dir, "status_updates")),
        "status",
        "note",
    )


def same_day_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trail's days with intraday status changes, flagging those whose first and last open/closed labels differ."""
    status_changes = status.summarise_status_changes(
        read_valid_updates(spark, data_dir)
    ).where(col("changes") > 0)
    label_differs = (col("first_status") == CLOSED) != (col("last_status") == CLOSED)
    return status_changes.select(
        "trail",
        "day",
        "first_status",
        "last_status",
        "updates",
        "changes",
        label_differs.alias("label_differs"),
    )


def closure_spells(
    spark: SparkSession, data_dir: str, *, station: str = MAIN_STATION
) -> DataFrame:
    """List each period of consecutive closed days, with the station's trailing three-day rainfall on its first day."""
    weather = stations.daily_weather(
        stations.filter_by_station(read_input(spark, data_dir, "station_days"), station)
    )
    # Small enough to broadcast: a single station has one row per calendar day.
    trailing_rain = broadcast(
        stations.compute_trailing_rain(weather, 3).withColumnRenamed("day", "first_day")
    )
    closure_periods = status.find_closure_periods(
        read_valid_updates(spark, data_dir)
    ).join(trailing_rain, "first_day", "left")
    return closure_periods.select(
        "trail", "first_day", "last_day", "days", "reopened_as", "prcp_3d"
    ).fillna({"prcp_3d": 0.0})


def approx_closed_trails(
    spark: SparkSession, data_dir: str, *, days: int = 5
) -> DataFrame:
    """For each day, estimate the number of distinct trails with a closure posted in the last ``days`` days."""
    return status.count_recent_closures(read_valid_updates(spark, data_dir), days)
