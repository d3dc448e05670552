"""Streaming weather jobs: merged weather per trail and day, rain alerts, and weather API health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hour,
    lit,
    timestamp_add,
    unix_date,
    when,
)

from mudcast.defaults import TIME_ZONE
from mudcast.functions.dates import to_year_month
from mudcast.functions.labels import RAIN_LIMITS, RainLimits, match_rain_rule
from mudcast.functions.weather import total_precipitation
from mudcast.operators import replies
from mudcast.operators.columns import union_all
from mudcast.operators.timeseries import DAY_AND_TRAIL
from mudcast.plans.weather import REPLY_TABLES
from mudcast.sources.inputs import read_input_stream
from mudcast.streaming.runner import StreamJob

# The rain rules cover the current day and the two preceding days.
ALERT_LAG_DAYS = (0, 1, 2)

HOURLY_KEYS = ("kind", "hour_start")


def _stream_parsed_replies(
    spark: SparkSession, data_dir: str, files_per_batch: int | None, zone: str
) -> DataFrame:
    raw_streams = {
        kind: read_input_stream(spark, data_dir, table, files_per_batch)
        for kind, table in REPLY_TABLES.items()
    }
    return union_all(
        replies.parse(kind, stream, zone) for kind, stream in raw_streams.items()
    )


def stream_weather_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Merge forecasts and observations, keeping the highest-priority record for each trail and day."""
    parsed_stream = _stream_parsed_replies(spark, data_dir, files_per_batch, zone)
    daily_stream = replies.explode_weather_days(parsed_stream).drop("pop", "prcp_raw")
    with StreamJob(spark, out_dir, "weather_merge") as job:
        table = job.upsert(
            "weather",
            daily_stream,
            to_year_month("day"),
            lambda df: replies.deduplicate_by_priority(df, DAY_AND_TRAIL),
        )
        job.quarantine("replies", replies.get_unusable_replies(parsed_stream))
    return table.read().select(
        "trail", "day", "kind", "run_date", "tmax", "awnd", "prcp"
    )


def stream_rain_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    rain_limits: RainLimits = RAIN_LIMITS,
) -> DataFrame:
    """Emit an alert for each station and day whose readings match a rain rule.

    Each reading is exploded to its own day and the next two, and stored in the corresponding lag column.
    A late reading therefore updates all three days, and reprocessing a duplicate is idempotent.
    """
    readings_stream = read_input_stream(
        spark, data_dir, "station_days", files_per_batch
    )
    precipitation = total_precipitation(col("prcp"), col("snow"))
    lag_columns = [f"amount_{lag}" for lag in ALERT_LAG_DAYS]
    lagged_stream = readings_stream.withColumn(
        "age", explode(lit(list(ALERT_LAG_DAYS)))
    ).select(
        "station",
        date_add("obs_date", "age").alias("day"),
        (col("age") == 0).alias("has_reading"),
        *(
            when(col("age") == lag, precipitation).alias(name)
            for lag, name in zip(ALERT_LAG_DAYS, lag_columns)
        ),
    )

    def merge_lag_columns(df: DataFrame) -> DataFrame:
        return df.groupBy("station", "day").agg(
            *(F.max(name).alias(name) for name in ("has_reading", *lag_columns))
        )

    def compute_alerts(daily_df: DataFrame) -> DataFrame:
        today, yesterday, two_days_ago = (
            coalesce(name, lit(0.0)) for name in lag_columns
        )
        rolling_totals = {
            "prcp": today,
            "prcp_2d": yesterday + today,
            "prcp_3d": two_days_ago + yesterday + today,
        }
        evaluated_df = (
            daily_df.where("has_reading")
            .withColumns(rolling_totals)
            .withColumn("rule", match_rain_rule(rain_limits))
        )
        return evaluated_df.dropna(subset="rule").select(
            "station", "day", "rule", *rolling_totals
        )

    with StreamJob(spark, out_dir, "rain_alerts") as job:
        alerts_table = job.store.merged(
            "alerts", compute_alerts(lagged_stream).schema, to_year_month("day")
        )
        job.upsert(
            "rain",
            lagged_stream,
            alerts_table.part,
            merge_lag_columns,
            alerts_table.follow(compute_alerts),
        )
    return alerts_table.read()


def _aggregate_hourly_counts(replies_df: DataFrame) -> DataFrame:
    hourly_df = replies_df.groupBy(*HOURLY_KEYS).agg(
        count("*").alias("replies"), count_if("failed").alias("failures")
    )
    return hourly_df.withColumn("failure_share", col("failures") / col("replies"))


def stream_reply_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count distinct weather API replies and failures by kind and clock hour.

    Replies are stored for deduplication across batches, and each batch re-aggregates the daily partitions it affects.
    """
    midnight = col("fetched_at").cast("date").cast("timestamp_ntz")
    replies_stream = _stream_parsed_replies(
        spark, data_dir, files_per_batch, TIME_ZONE
    ).select(
        "kind",
        timestamp_add("HOUR", hour("fetched_at"), midnight).alias("hour_start"),
        "reply_id",
        (~replies.is_usable()).alias("failed"),
    )
    with StreamJob(spark, out_dir, "reply_health") as job:
        day_partition = unix_date(col("hour_start").cast("date"))
        hourly_table = job.store.merged(
            "hourly_counts",
            _aggregate_hourly_counts(replies_stream).schema,
            day_partition,
        )
        job.upsert(
            "replies",
            replies_stream,
            day_partition,
            lambda df: df.distinct(),
            hourly_table.follow(_aggregate_hourly_counts),
        )
    return hourly_table.read()
