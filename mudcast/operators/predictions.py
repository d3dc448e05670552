"""Prediction log transformations: timestamping entries, deduplicating across runs and joining to outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    lit,
)

from mudcast.functions.bands import confidence_band, nan_to_null, to_percent
from mudcast.functions.dates import leading_date
from mudcast.functions.labels import status_label
from mudcast.operators.columns import with_column_evaluated_once
from mudcast.operators.ranking import first_per_key, summarise_sequences, top_per_key
from mudcast.operators.status import daily_status
from mudcast.operators.timeseries import DAY_AND_TRAIL, asof_join, day_span


def _newest_first() -> list[Column]:
    return [desc("run_ts"), desc_nulls_last("chance")]


def with_band(df: DataFrame) -> DataFrame:
    """Add the confidence ``band`` derived from ``chance``."""
    return df.withColumn("band", confidence_band(col("chance")))


def to_log_entries(scored_df: DataFrame, run_ts: Column) -> DataFrame:
    """Convert scored rows to the prediction log schema, timestamped with ``run_ts``."""
    return scored_df.select(
        "trail",
        col("day").cast("string").alias("forecast_date"),
        "chance",
        run_ts.alias("run_ts"),
    )


def clean_log_entries(log_df: DataFrame) -> DataFrame:
    """Parse ``forecast_date`` into ``day``, drop entries with invalid dates and convert NaN probabilities to null."""
    valid_df = with_column_evaluated_once(
        log_df, "day", leading_date(col("forecast_date"))
    ).where(col("day").isNotNull())
    return valid_df.select(
        "trail", "day", "run_ts", nan_to_null(col("chance")).alias("chance")
    )


def latest(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry per trail and day with its band, breaking timestamp ties by highest ``chance``."""
    return with_band(first_per_key(entries_df, DAY_AND_TRAIL, _newest_first()))


def _deduplicate_per_run(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy(*DAY_AND_TRAIL, "run_ts").agg(
        F.max("chance").alias("chance")
    )


def average_recent_runs(entries_df: DataFrame, num_runs: int) -> DataFrame:
    """Average the latest ``num_runs`` runs per trail and day as ``percent``. Older runs never replace nulls."""
    recent_df = top_per_key(
        _deduplicate_per_run(entries_df), DAY_AND_TRAIL, [desc("run_ts")], num_runs
    )
    return recent_df.groupBy("trail", "day").agg(
        F.max("run_ts").alias("run_ts"),
        count("chance").cast("int").alias("runs"),
        to_percent(avg("chance")).alias("percent"),
    )


def summarise_revisions(entries_df: DataFrame) -> DataFrame:
    """Summarise how ``chance`` changed across runs for each trail and day, ignoring nulls."""
    runs_df = _deduplicate_per_run(entries_df.where(col("chance").isNotNull()))
    return summarise_sequences(
        runs_df, DAY_AND_TRAIL, ["run_ts"], "chance", kind_of=confidence_band
    ).select(
        "trail",
        "day",
        col("count").alias("runs"),
        col("first").alias("first_chance"),
        col("last").alias("last_chance"),
        "largest_step",
        col("changes").alias("band_changes"),
    )


def with_outcomes(entries_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Join predictions to the status in effect on their day, according to the valid updates in ``updates_df``.

    Only the latest entry per trail, day and ``lead_days`` is used. ``target`` is the posted outcome,
    without rain overrides. Days after the feed's last day have no outcome yet and are dropped.
    """
    with_lead_df = entries_df.withColumn(
        "lead_days", datediff("day", col("run_ts").cast("date"))
    )
    latest_df = first_per_key(
        with_lead_df.where(col("lead_days") >= 0),
        [*DAY_AND_TRAIL, "lead_days"],
        _newest_first(),
    )
    non_null_df = latest_df.where(col("chance").isNotNull()).select(
        "trail", "day", "lead_days", "chance"
    )
    return with_posted_target(non_null_df, updates_df)


def with_posted_target(df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Add ``target`` via an as-of join to the valid updates in ``updates_df``, dropping rows with no known status."""
    past_df = df.where(col("day") <= day_span(updates_df)["last_day"])
    matched_df = asof_join(past_df, daily_status(updates_df), ["trail"]).where(
        col("status").isNotNull()
    )
    return matched_df.withColumn("target", status_label(col("status"))).drop("status")


def summarise_log(log_df: DataFrame) -> DataFrame:
    """Count the rows, distinct trails and distinct runs in a stored log per run date and band."""
    return log_df.groupBy("run_date", "band").agg(
        count("*").alias("row_count"),
        count_distinct("trail").alias("trails"),
        count_distinct("run_ts").alias("runs"),
    )


def summarise_log_by_trail(log_df: DataFrame) -> DataFrame:
    """Count rows, runs and null or NaN probabilities per run date and trail, and sum the remaining probabilities."""
    chance = nan_to_null(col("chance"))
    return log_df.groupBy("run_date", "trail").agg(
        count("*").alias("row_count"),
        count_distinct("run_ts").alias("runs"),
        count_if(chance.isNull()).alias("errors"),
        coalesce(F.sum(chance), lit(0.0)).alias("chance_total"),
    )
