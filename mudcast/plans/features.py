"""Jobs that build the training and scoring tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mudcast.defaults import FEATURES, RUN_DATE, TIME_ZONE
from mudcast.operators import features, stations, status
from mudcast.operators.features import (
    DEFAULT_LABELLING,
    WEATHER_FEATURES,
    LabellingConfig,
)
from mudcast.operators.replies import explode_weather_days
from mudcast.plans.stations import FEATURE_MEASURES
from mudcast.plans.status import read_valid_updates
from mudcast.plans.weather import read_replies, extract_usable_days
from mudcast.runtime import run_concurrently
from mudcast.sources.inputs import read_input
from mudcast.sources.store import Store
from mudcast.sources.tables import DatedTable


def build_labelled_days(
    spark: SparkSession,
    data_dir: str,
    labelling: LabellingConfig = DEFAULT_LABELLING,
    fan_out: int = 0,
) -> DataFrame:
    """Build the training rows with their intermediate columns: ``status``, ``rain_rule`` and all weather columns."""
    updates_df = read_valid_updates(spark, data_dir)
    readings_df = read_input(spark, data_dir, "station_days")
    return features.label_with_one_station(
        status.daily_status(updates_df), readings_df, labelling, fan_out=fan_out
    )


def build_unlabelled_days(
    spark: SparkSession, data_dir: str, labelling: LabellingConfig = DEFAULT_LABELLING
) -> DataFrame:
    """Build the training rows with weather features only, which is much cheaper than ``build_labelled_days``."""
    readings_df = read_input(spark, data_dir, "station_days")
    return features.weather_of_training_days(
        read_valid_updates(spark, data_dir), readings_df, labelling
    )


def build_home_station_labelled_days(
    spark: SparkSession,
    data_dir: str,
    labelling: LabellingConfig = DEFAULT_LABELLING,
    *,
    any_order: bool = False,
) -> DataFrame:
    """Build training rows like ``build_labelled_days``, using weather from each trail's home ``station``."""
    updates_df = read_valid_updates(spark, data_dir)
    readings_df, locations_df = (
        read_input(spark, data_dir, table)
        for table in ("station_days", "trail_locations")
    )
    return features.label_with_home_stations(
        status.daily_status(updates_df),
        readings_df,
        locations_df,
        labelling,
        any_order=any_order,
    )


def build_scoring_days(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] | None,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Build the scoring rows, with all weather columns, for ``run_dates`` (all runs if None)."""
    return features.scoring_features(
        explode_weather_days(
            read_replies(spark, data_dir, run_dates=run_dates, zone=zone)
        )
    )


def quarantine_updates(store: Store, data_dir: str) -> None:
    """Overwrite the quarantine table with the invalid status updates and their rejection reasons."""
    updates_df = read_input(store.spark, data_dir, "status_updates")
    store.quarantine("status_updates").replace(status.invalid_updates(updates_df))


def _store_training_rows(
    store: Store, data_dir: str, labelling: LabellingConfig, *extra_columns: str
) -> DataFrame:
    def write_table() -> DataFrame:
        training_df = build_labelled_days(store.spark, data_dir, labelling).select(
            "trail", "day", *extra_columns, "target", *FEATURES
        )
        return store.table("training_table").replace(training_df).read()

    return run_concurrently(
        store.spark, write_table, lambda: quarantine_updates(store, data_dir)
    )[0]


def training_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Write and return the training table: one labelled row of weather features per trail and historical day.

    ``labelling`` configures the station, cutoff and rain thresholds.
    """
    return _store_training_rows(Store(spark, out_dir), data_dir, labelling)


def select_station_and_label(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    station_name: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Write and return the training table using weather from a named station, across station code changes.

    ``station_name`` defaults to the station with the most complete readings on the latest date.
    """
    if station_name is None:
        latest_df = stations.filter_latest_date(
            read_input(spark, data_dir, "station_days")
        )
        best_station = stations.find_most_complete_station(
            latest_df, FEATURE_MEASURES
        ).first()
        station_name = best_station.station_name if best_station else ""
    station_labelling = labelling._replace(station_name=station_name)
    return _store_training_rows(
        Store(spark, out_dir), data_dir, station_labelling, "station_name", "station"
    )


def training_table_home_station(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Write and return the training table for geographically dispersed trails, using each trail's home station."""
    labelled_df = build_home_station_labelled_days(
        spark, data_dir, labelling, any_order=True
    )
    training_df = labelled_df.select("trail", "day", "station", "target", *FEATURES)
    return (
        Store(spark, out_dir)
        .table("training_table_home_station")
        .replace(training_df)
        .read()
    )


def scoring_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Write and return features for ``run_date`` onwards, built from the past week's observations and the forecast."""
    store = Store(spark, out_dir)
    weather_df = extract_usable_days(
        store, "replies", read_replies(spark, data_dir, run_dates=[run_date], zone=zone)
    )
    scoring_df = features.scoring_features(weather_df).select("trail", "day", *FEATURES)
    return store.table("scoring_table").replace(scoring_df).read()


def scoring_history(store: Store) -> DatedTable:
    """Return the table that holds every run's scoring rows, with all features available to a model."""
    feature_schema = ", ".join(f"{name} double" for name in WEATHER_FEATURES)
    return store.dated(
        "scoring_history", f"trail string, day date, {feature_schema}, run_date date"
    )


def scoring_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Backfill point-in-time scoring features for ``run_dates`` (default: all) and return all stored runs."""
    scoring_df = build_scoring_days(spark, data_dir, run_dates, zone).select(
        "run_date", "trail", "day", *WEATHER_FEATURES
    )
    history_table = scoring_history(Store(spark, out_dir)).replace_dates(scoring_df)
    return history_table.read().select("run_date", "trail", "day", *FEATURES)
