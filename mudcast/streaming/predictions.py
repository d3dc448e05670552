"""Streaming prediction jobs: incremental scoring, latest predictions, and live log loss per trail."""

from datetime import date, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, unix_date

from mudcast.defaults import BOARD_DATE, RUN_TIME_OF_DAY
from mudcast.functions.bands import grade
from mudcast.functions.dates import combine_date_and_time, to_year_month
from mudcast.functions.labels import status_label
from mudcast.functions.probability import log_loss
from mudcast.models.scoring import score
from mudcast.operators import predictions
from mudcast.operators.board import coming_entries
from mudcast.operators.columns import union_all
from mudcast.operators.status import valid_updates
from mudcast.operators.timeseries import DAY_AND_TRAIL
from mudcast.plans.features import scoring_backfill, scoring_history
from mudcast.plans.weather import REPLY_TABLES
from mudcast.schemas import FEATURE_FIELDS
from mudcast.sources.inputs import read_parquet_stream, read_input_stream
from mudcast.sources.store import PredictionLog, Store
from mudcast.sources.tables import MergedTable, Table, trail_bucket
from mudcast.streaming.runner import StreamJob
from mudcast.streaming.status import sortable_post

SCORING_FILE_SCHEMA = f"trail string, day date, {FEATURE_FIELDS}, run_date date"
SCORED_RUN_SCHEMA = "run_date date, trail string, day date, run_ts timestamp_ntz, chance double, band string"

# Losses are added and retracted as decimals so that rounding errors do not accumulate across batches.
LOSS_TYPE = "decimal(30, 20)"


def _sortable_log_entry() -> Column:
    """Return a log entry as a struct that sorts by ``run_ts``, then by ``chance``."""
    return struct("run_ts", "chance")


def score_new_files(
    models: DataFrame,
    scoring_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    run_time: time = RUN_TIME_OF_DAY,
) -> PredictionLog:
    """Score new Parquet files in ``scoring_dir``, append the results to the prediction log, and return the log.

    Entries are deduplicated by run date, trail and day, even if a file is redelivered under another name.
    """
    spark = models.sparkSession
    features_stream = read_parquet_stream(
        spark, scoring_dir, SCORING_FILE_SCHEMA, files_per_batch
    )
    with StreamJob(spark, out_dir, "scoring") as job:
        log = job.store.prediction_log

        def score_batch(batch_df: DataFrame, batch_label: str) -> None:
            new_df = batch_df.dropDuplicates(["run_date", "trail", "day"])
            if log.exists():
                min_run_date, max_run_date = batch_df.agg(
                    F.min("run_date"), F.max("run_date")
                ).first()
                logged_df = log.read().where(
                    col("run_date").between(min_run_date, max_run_date)
                )
                logged_keys_df = logged_df.select(
                    "run_date", "trail", col("forecast_date").cast("date").alias("day")
                )
                new_df = new_df.join(
                    logged_keys_df, ["run_date", "trail", "day"], "left_anti"
                )
            entries_df = predictions.to_log_entries(
                score(new_df, models), combine_date_and_time(col("run_date"), run_time)
            )
            log.append(entries_df, batch_label)

        job.for_each_batch("scoring", features_stream, score_batch)
    return log


def _rebuild_runs_with_new_replies(store: Store, data_dir: str) -> None:
    def backfill_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Safe to collect: there is at most one distinct run date per calendar day.
        run_dates = [run_date for (run_date,) in batch_df.distinct().collect()]
        scoring_backfill(store.spark, data_dir, out_dir=store.root, run_dates=run_dates)

    run_date_streams = (
        read_input_stream(store.spark, data_dir, table).select("run_date")
        for table in REPLY_TABLES.values()
    )
    with StreamJob(store.spark, store.root, "scored_runs") as job:
        job.for_each_batch("replies", union_all(run_date_streams), backfill_batch)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rebuild and score the features of runs with new weather replies, and return the prediction log.

    Only files from a run's current committed load are scored. Each entry records that load as its
    ``version``, so the entries of a rebuilt run supersede the previous ones.
    """
    store = Store(spark, out_dir)
    _rebuild_runs_with_new_replies(store, data_dir)
    history, (models, manifest) = scoring_history(store), store.current_models(data_dir)
    features_stream = read_parquet_stream(
        spark, history.path, f"{history.schema}, load int", files_per_batch
    )
    is_current = history.is_current(col("version"))
    with StreamJob(spark, store.root, "scored_runs") as job:
        log = Table(
            spark,
            job.store.path("prediction_log"),
            f"{SCORED_RUN_SCHEMA}, version int",
            ["run_date"],
        )

        def score_batch(batch_df: DataFrame, batch_label: str) -> None:
            inputs_df = manifest.inputs(
                batch_df.withColumnRenamed("load", "version").where(is_current),
                "run_date",
                "version",
            )
            scored_df = predictions.with_band(
                score(inputs_df, models, manifest.features)
            )
            entries_df = scored_df.withColumn(
                "run_ts", combine_date_and_time(col("run_date"), RUN_TIME_OF_DAY)
            )
            log.append(entries_df.select(log.fields.names), batch_label)

        job.for_each_batch("scoring", features_stream, score_batch)
    return log.read().where(is_current).select(log.fields.names).drop("version")


def stream_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    first_day: date = BOARD_DATE,
) -> DataFrame:
    """Upsert the latest prediction for each trail and upcoming day as runs arrive.

    Partitions before ``first_day`` expire permanently, so the table size is bounded by the forecast horizon. Late
    entries for upcoming days are never dropped. To reprocess from an earlier day, use a new ``out_dir``.
    """
    log_stream = read_input_stream(spark, data_dir, "prediction_log", files_per_batch)
    entries_stream = predictions.with_band(coming_entries(log_stream, first_day))
    first_partition = (first_day - date(1970, 1, 1)).days
    with StreamJob(spark, out_dir, "latest_predictions") as job:
        retention_cutoff = job.store.merged(
            "current", entries_stream.schema, unix_date("day")
        ).horizon()
        if retention_cutoff is not None and first_partition < retention_cutoff:
            raise ValueError(
                f"The predictions for {first_day} have already expired from {job.store.root}."
            )
        table = job.upsert(
            "current", entries_stream, unix_date("day"), predictions.latest
        )
    table.expire_before(first_partition)
    return table.read()


def _get_latest_entry_and_post(df: DataFrame) -> DataFrame:
    return df.groupBy(*DAY_AND_TRAIL).agg(
        F.max("entry").alias("entry"), F.max("post").alias("post")
    )


def _compute_loss_contributions(daily_df: DataFrame, sign: int) -> DataFrame:
    """Return signed ``pairs`` and ``loss`` contributions for days with both a probability and a status update."""
    pairs_df = daily_df.where(col("entry.chance").isNotNull() & col("post").isNotNull())
    loss = log_loss(status_label(col("post.status")), col("entry.chance"))
    return pairs_df.select(
        "trail", lit(sign).alias("pairs"), (sign * loss).cast(LOSS_TYPE).alias("loss")
    )


def _compute_graded_totals(parts: DataFrame) -> DataFrame:
    totals_df = parts.groupBy("trail").agg(
        F.sum("pairs").alias("pairs"), F.sum("loss").cast(LOSS_TYPE).alias("loss")
    )
    mean_loss_df = totals_df.withColumn(
        "log_loss", try_divide(col("loss").cast("double"), "pairs")
    )
    return mean_loss_df.withColumn("grade", grade(col("log_loss")))


def stream_live_log_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each trail's log loss and grade over the days with both a prediction and a status update.

    A stream-stream join would keep every row of both inputs in state and could not retract a match. Instead,
    a table stores only the latest row from each input per trail and day. Each batch retracts the previous
    contributions of the monthly partitions it rewrites and adds their new contributions.
    """
    entries_stream = predictions.clean_log_entries(
        read_input_stream(spark, data_dir, "prediction_log", files_per_batch)
    )
    updates_stream = valid_updates(
        read_input_stream(spark, data_dir, "status_updates", files_per_batch)
    )
    combined_stream = union_all(
        [
            entries_stream.select(*DAY_AND_TRAIL, _sortable_log_entry().alias("entry")),
            updates_stream.select(*DAY_AND_TRAIL, sortable_post().alias("post")),
        ]
    )
    with StreamJob(spark, out_dir, "live_log_loss") as job:
        grades_table = job.store.merged(
            "grades",
            _compute_graded_totals(
                _compute_loss_contributions(combined_stream, 1)
            ).schema,
            trail_bucket(),
        )

        def update_grades(daily_table: MergedTable, batch_label: str) -> None:
            before_df, after_df = daily_table.rewritten_by(batch_label)
            grades_table.upsert(
                _compute_loss_contributions(after_df, 1).union(
                    _compute_loss_contributions(before_df, -1)
                ),
                _compute_graded_totals,
                batch_label,
            )

        job.upsert(
            "days",
            combined_stream,
            to_year_month("day"),
            _get_latest_entry_and_post,
            update_grades,
        )
    # A newer prediction with a null probability can retract a trail's only remaining pair.
    return grades_table.read().where(col("pairs") > 0).drop("loss")
