"""Jobs that fetch, parse and validate replies from the weather service."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from mudcast.defaults import MAIN_STATION, RUN_DATE, RUN_TIME_OF_DAY, RUN_TS, TIME_ZONE
from mudcast.operators import replies, stations
from mudcast.operators.columns import union_all
from mudcast.operators.replies import FORECAST, OBSERVED
from mudcast.operators.timeseries import DAY_AND_TRAIL
from mudcast.runtime import materialise, run_concurrently
from mudcast.sources import weather_service
from mudcast.sources.inputs import read_input
from mudcast.sources.store import Store
from mudcast.sources.weather_service import REQUESTS_PER_COMMIT, BulkSource, Source

# Input table name for each kind of reply.
REPLY_TABLES = {FORECAST: "forecast_replies", OBSERVED: "summary_replies"}


def read_replies(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] = (FORECAST, OBSERVED),
    run_dates: Sequence[date] | None = None,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Read and parse the replies for the given kinds and run dates (default: all)."""
    date_filter = (
        lit(True) if run_dates is None else col("run_date").isin(list(run_dates))
    )
    raw_by_kind = {
        kind: read_input(spark, data_dir, REPLY_TABLES[kind]).where(date_filter)
        for kind in kinds
    }
    return union_all(
        replies.parse(kind, raw_df, zone) for kind, raw_df in raw_by_kind.items()
    )


def create_replay_source(
    spark: SparkSession, data_dir: str, run_date: date, attempt: int = 1
) -> Source:
    """Create a source that replays the replies recorded in the input tables for the given attempt."""

    def replay(kind: str, requests_df: DataFrame) -> DataFrame:
        archive = {kind: read_input(spark, data_dir, REPLY_TABLES[kind])}
        return weather_service.replaying(archive, run_date, attempt)(kind, requests_df)

    return BulkSource(replay)


def extract_usable_days(
    store: Store, table_name: str, parsed_df: DataFrame
) -> DataFrame:
    """Quarantine unusable replies under ``table_name`` and explode the rest into days, parsing each reply only once."""
    parsed_df = materialise(parsed_df)
    store.quarantine(table_name).replace(replies.get_unusable_replies(parsed_df))
    return replies.explode_weather_days(parsed_df)


class IngestionResult(NamedTuple):
    """Stored replies for a run date, with counts of this attempt's sent (``asked``) and ``failed`` requests."""

    replies: DataFrame
    asked: int = 0
    failed: int = 0


def _ingest_replies_for_kind(
    store: Store,
    source: Source,
    kind: str,
    locations_df: DataFrame,
    run_date: date,
    retry: bool,
    chunk_size: int,
) -> IngestionResult:
    raw_table = store.raw_replies(REPLY_TABLES[kind], run_date)
    request_keys = ["trail", *weather_service.REQUEST_KEYS[kind]]
    load_labels = [load.label for load in raw_table.loads()]
    if load_labels and load_labels[-1] and not retry:
        return IngestionResult(raw_table.read())
    # Only the final load of an attempt is labelled, so an interrupted attempt resumes with the same attempt number.
    attempt = 1 + sum(map(bool, load_labels))
    requests_df, last_reply_id = (
        weather_service.build_requests(locations_df, kind, run_date),
        0,
    )
    if load_labels:
        existing_df = raw_table.read()
        requests_df = requests_df.join(
            existing_df.where(col("usable") | (col("attempt") == attempt)),
            request_keys,
            "left_anti",
        )
        last_reply_id = existing_df.agg(F.max("reply_id")).first()[0] or 0

    def fetch_chunk(chunk_df: DataFrame) -> DataFrame:
        replies_df = weather_service.ask_service(
            source, kind, chunk_df, last_reply_id + col("unit_no").cast("bigint")
        )
        status_columns = {"attempt": lit(attempt), "usable": replies.is_usable()}
        return (
            replies.with_days(kind, replies_df, TIME_ZONE)
            .withColumns(status_columns)
            .drop("days", "unit_no")
        )

    raw_table.work_off(
        requests_df,
        request_keys,
        fetch_chunk,
        None if isinstance(source, BulkSource) else chunk_size,
        f"attempt-{attempt}",
    )
    ingested_df = raw_table.read()
    counts = (
        ingested_df.where(col("attempt") == attempt)
        .agg(count("*"), count_if(~col("usable")))
        .first()
    )
    return IngestionResult(ingested_df, *counts)


def ingest_replies(
    store: Store,
    source: Source,
    kinds: Sequence[str],
    locations_df: DataFrame,
    run_ts: datetime,
    *,
    retry: bool = False,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
) -> dict[str, DataFrame]:
    """Ingest the run date's raw replies and return them by kind, with ``attempt`` and ``usable`` columns.

    Each request is sent once per run date. With ``retry``, requests that have no usable reply yet are sent again.
    Writes are append-only and committed in chunks, and an interrupted attempt resumes after its last committed chunk.
    Reply IDs are assigned in coordinate order, so a trail with multiple locations always resolves to the same one.
    Counts of sent and failed requests are written to the run log. A ``BulkSource`` receives all requests in one chunk.
    """
    jobs = (
        partial(
            _ingest_replies_for_kind,
            store,
            source,
            kind,
            locations_df,
            run_ts.date(),
            retry,
            requests_per_commit,
        )
        for kind in kinds
    )
    results_by_kind = dict(zip(kinds, run_concurrently(store.spark, *jobs)))
    for kind, (_, sent_count, failed_count) in results_by_kind.items():
        if sent_count or retry:
            store.run_log.record_requests(run_ts, kind, sent_count, failed_count)
    return {kind: result.replies for kind, result in results_by_kind.items()}


def report_missing_coordinates(store: Store, locations_df: DataFrame) -> None:
    """Report listed trails that cannot be queried because they have no coordinates."""
    store.csv("reports/trails_without_coordinates").replace(
        weather_service.unlocated_trails(locations_df)
    )


def _fetch_replies(
    store: Store,
    data_dir: str,
    kind: str,
    run_date: date,
    source: Source | None,
    requests_per_commit: int,
) -> DataFrame:
    spark = store.spark
    run_ts = datetime.combine(run_date, RUN_TIME_OF_DAY)
    locations_df = read_input(spark, data_dir, "trail_locations")
    source = source or create_replay_source(spark, data_dir, run_date)
    ingested_df, _ = run_concurrently(
        spark,
        lambda: ingest_replies(
            store,
            source,
            [kind],
            locations_df,
            run_ts,
            requests_per_commit=requests_per_commit,
        )[kind],
        lambda: report_missing_coordinates(store, locations_df),
    )
    is_answered = col("error").isNull().alias("answered")
    return ingested_df.select(
        "trail", *weather_service.REQUEST_KEYS[kind], is_answered, "payload", "error"
    )


def fetch_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    source: Source | None = None,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
) -> DataFrame:
    """Fetch each trail's forecast from ``source`` and store the raw replies. The default source replays the archive."""
    return _fetch_replies(
        Store(spark, out_dir), data_dir, FORECAST, run_date, source, requests_per_commit
    )


def fetch_day_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    source: Source | None = None,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
) -> DataFrame:
    """Fetch and store the observed weather for the seven days before the run. See ``fetch_forecasts``."""
    return _fetch_replies(
        Store(spark, out_dir), data_dir, OBSERVED, run_date, source, requests_per_commit
    )


def retry_failed_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_ts: datetime = RUN_TS,
    runs: int = 3,
    source: Source | None = None,
) -> DataFrame:
    """Send the run date's requests that have no usable reply up to ``runs`` times, and return each request's outcome.

    The default source replays the archive, returning the next recorded reply on each attempt.
    """
    store = Store(spark, out_dir)
    locations_df = read_input(spark, data_dir, "trail_locations")
    for attempt in range(1, max(runs, 1) + 1):
        attempt_source = source or create_replay_source(
            spark, data_dir, run_ts.date(), attempt
        )
        replies_by_kind = ingest_replies(
            store, attempt_source, list(REPLY_TABLES), locations_df, run_ts, retry=True
        )
    attempts_df = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in replies_by_kind.items()
    )
    requested_date = coalesce("asked_date", "run_date").alias("asked_date")
    return attempts_df.groupBy(
        "kind", "trail", "latitude", "longitude", requested_date
    ).agg(
        count("*").cast("int").alias("attempts"),
        bool_or("usable").alias("usable"),
        F.max(when(col("usable"), col("payload"))).alias("payload"),
    )


def get_or_create_weather_snapshots(
    store: Store,
    kind: str,
    raw_df: DataFrame,
    run_dates: Sequence[date] | None = None,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Return parsed weather snapshots for ``run_dates`` (default: all), so all runs on a date use the same data.

    Existing snapshots are reused; only dates without one are built from the replies in ``raw_df``.
    """
    days_df = replies.explode_weather_days(replies.parse(kind, raw_df, zone)).distinct()
    return store.dated(f"snapshots/{kind}", days_df.schema).snapshot(days_df, run_dates)


def forecast_days(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Flatten the forecasts into daily rows, with raw and probability-weighted precipitation in inches."""
    parsed_df = read_replies(spark, data_dir, [FORECAST], zone=zone)
    return (
        extract_usable_days(Store(spark, out_dir), REPLY_TABLES[FORECAST], parsed_df)
        .drop("kind")
        .distinct()
    )


def observed_days(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flatten the day summaries into daily rows of observed weather, with precipitation in inches."""
    days_df = extract_usable_days(
        Store(spark, out_dir),
        REPLY_TABLES[OBSERVED],
        read_replies(spark, data_dir, [OBSERVED]),
    )
    return days_df.select(
        "reply_id", "trail", "run_date", "day", "tmax", "awnd", "prcp"
    ).distinct()


def reply_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the failed replies by kind, run and error message."""
    return replies.summarise_errors(read_replies(spark, data_dir))


def scoring_input_check(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Check that every listed trail has the run's seven observed and eight forecast days."""
    trails_df = (
        read_input(spark, data_dir, "trail_locations").select("trail").distinct()
    )
    days_df = replies.explode_weather_days(
        read_replies(spark, data_dir, run_dates=[run_date], zone=zone)
    )
    return replies.compute_completeness(trails_df, days_df, run_date)


def _get_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    observed_df = replies.deduplicate_by_priority(
        replies.explode_weather_days(read_replies(spark, data_dir, [OBSERVED])),
        DAY_AND_TRAIL,
    )
    return observed_df.select(
        "trail",
        "day",
        col("tmax").alias("observed_tmax"),
        col("prcp").alias("observed_prcp"),
    )


def forecast_error_by_lead(
    spark: SparkSession, data_dir: str, *, zone: str = TIME_ZONE
) -> DataFrame:
    """Compute the mean absolute forecast error by lead time, for temperature and for weighted and raw precipitation."""
    days_df = replies.explode_weather_days(
        read_replies(spark, data_dir, [FORECAST], zone=zone)
    )
    forecasts_df = replies.deduplicate_by_priority(
        days_df.where(col("day") >= col("run_date")), ["day", "run_date", "trail"]
    )
    joined_df = forecasts_df.join(
        _get_latest_observations(spark, data_dir), list(DAY_AND_TRAIL)
    )
    return joined_df.groupBy(datediff("day", "run_date").alias("lead_days")).agg(
        count("*").alias("pairs"),
        avg(F.abs(col("tmax") - col("observed_tmax"))).alias("tmax_error"),
        avg(F.abs(col("prcp") - col("observed_prcp"))).alias("prcp_error"),
        avg(F.abs(col("prcp_raw") - col("observed_prcp"))).alias("prcp_raw_error"),
    )


def station_service_bias(
    spark: SparkSession, data_dir: str, *, station: str = MAIN_STATION
) -> DataFrame:
    """Compute the per-trail bias of service observations (used for scoring) vs. station data (used for training)."""
    weather_df = stations.daily_weather(
        stations.filter_by_station(read_input(spark, data_dir, "station_days"), station)
    )
    # A single station has one row per calendar day, so it is small enough to broadcast.
    station_df = broadcast(weather_df.select("day", "tmax", "prcp").dropna())
    prcp_diff = col("observed_prcp") - col("prcp")
    joined_df = _get_latest_observations(spark, data_dir).join(station_df, "day")
    return joined_df.groupBy("trail").agg(
        count("*").alias("pairs"),
        avg(prcp_diff).alias("prcp_bias"),
        avg(F.abs(prcp_diff)).alias("prcp_error"),
        avg(col("observed_tmax") - col("tmax")).alias("tmax_bias"),
    )
