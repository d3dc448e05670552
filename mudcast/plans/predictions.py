"""Prediction log jobs that build the current board and evaluate past predictions.

The log is read from ``out_dir`` if it exists there, and from the input data otherwise.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, desc, row_number

from mudcast.defaults import BOARD_DATE, EXPORTED_TRAILS, TIME_ZONE
from mudcast.functions.bands import confidence_band
from mudcast.functions.probability import for_ranking
from mudcast.functions.weather import RAIN_WEIGHTINGS, RainWeighting
from mudcast.models.recalibration import fit_corrections, with_corrected_chance
from mudcast.models.scoring import score
from mudcast.operators import board, predictions
from mudcast.operators.features import reweighted_scoring_features
from mudcast.operators.metrics import mean_log_loss, pooled_auc
from mudcast.operators.ranking import top_per_key
from mudcast.operators.replies import FORECAST_DAYS, explode_weather_days
from mudcast.operators.status import get_effective_updates
from mudcast.operators.timeseries import Span
from mudcast.plans.status import read_valid_updates
from mudcast.plans.weather import read_replies
from mudcast.runtime import materialise, run_concurrently
from mudcast.sources.board_export import BoardExport
from mudcast.sources.compaction import TARGET_FILE_BYTES
from mudcast.sources.store import Store


def _read_prediction_log(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return Store(spark, out_dir).current_log(data_dir)


def _read_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    entries = predictions.clean_log_entries(
        _read_prediction_log(spark, data_dir, out_dir)
    )
    return predictions.with_outcomes(entries, read_valid_updates(spark, data_dir))


def latest_predictions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the latest logged prediction for each trail and day, with its confidence band."""
    return predictions.latest(
        predictions.clean_log_entries(_read_prediction_log(spark, data_dir, out_dir))
    )


def blended_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = BOARD_DATE,
    runs: int = 2,
) -> DataFrame:
    """Smooth the board by averaging the most recent runs for each trail and upcoming day."""
    return predictions.average_recent_runs(
        board.coming_entries(_read_prediction_log(spark, data_dir, out_dir), first_day),
        runs,
    )


def board_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = BOARD_DATE,
    exported_trails: Sequence[str] = EXPORTED_TRAILS,
) -> DataFrame:
    """Pivot the next eight days into columns, with one row per trail.

    Also exports ``exported_trails`` to a spreadsheet with one column per trail, then reads it back
    to verify each cell.
    """
    current_board = board.current_board(
        _read_prediction_log(spark, data_dir, out_dir), first_day
    ).select("day", "trail", "percent")
    cells = materialise(
        current_board.where(col("day") < first_day + timedelta(days=FORECAST_DAYS))
    )

    def export_and_verify() -> None:
        sheet = BoardExport(
            spark, Store(spark, out_dir).path("published/board"), exported_trails
        ).replace(cells)
        expected = cells.where(col("trail").isin(sheet.trails)).dropna()
        if not expected.exceptAll(sheet.read()).isEmpty():
            raise RuntimeError(
                f"The board at {sheet.path} does not read back as it was written."
            )

    wide_df, _ = run_concurrently(
        spark,
        lambda: board.days_as_columns(cells, first_day, FORECAST_DAYS),
        export_and_verify,
    )
    return wide_df


def best_trails_per_day(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = BOARD_DATE,
    count: int = 15,
) -> DataFrame:
    """Return the ``count`` trails most likely to be open on each upcoming day."""
    latest_df = predictions.latest(
        board.coming_entries(_read_prediction_log(spark, data_dir, out_dir), first_day)
    ).dropna(subset="chance")
    top_trails = top_per_key(latest_df, ["day"], [desc("chance"), "trail"], count)
    return top_trails.select("day", "place", "trail", "chance", "band")


def prediction_revisions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Summarise how the prediction for each trail and day changed across runs."""
    return predictions.summarise_revisions(
        predictions.clean_log_entries(_read_prediction_log(spark, data_dir, out_dir))
    )


def _backtest_metrics() -> list[Column]:
    is_correct = (col("chance") >= 0.5) == (col("target") == 1)
    return [
        F.count("*").alias("pairs"),
        mean_log_loss().alias("log_loss"),
        avg(is_correct.cast("int")).alias("accuracy"),
    ]


def backtest_by_lead(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Evaluate logged predictions against the statuses stewards later posted, by trail and lead time."""
    return (
        _read_outcomes(spark, data_dir, out_dir)
        .groupBy("trail", "lead_days")
        .agg(*_backtest_metrics())
    )


def rain_weighting_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    weightings: Mapping[str, RainWeighting] = RAIN_WEIGHTINGS,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Replay all archived runs with each forecast rain weighting and evaluate them against the statuses later posted.

    All weightings are evaluated on the same days with the same models. For each lead time, ``best`` flags the
    weighting with the lowest log loss, with ties broken by name.
    """
    models, manifest = Store(spark, out_dir).current_models(data_dir)
    weather = materialise(
        explode_weather_days(read_replies(spark, data_dir, zone=zone))
    )
    features_df = reweighted_scoring_features(weather, weightings)
    model_inputs = manifest.inputs(
        features_df.withColumn("lead_days", datediff("day", "run_date")),
        "weighting",
        "lead_days",
    )
    updates = get_effective_updates(
        read_valid_updates(spark, data_dir), Span.of(weather, "run_date").first
    )
    scored_df = score(
        predictions.with_posted_target(model_inputs, updates), models, manifest.features
    )
    rank_window = Window.partitionBy("lead_days").orderBy(
        for_ranking(col("log_loss")), "weighting"
    )
    metrics_df = scored_df.groupBy("weighting", "lead_days").agg(*_backtest_metrics())
    return metrics_df.withColumn("best", row_number().over(rank_window) == 1)


def compact_prediction_log(
    spark: SparkSession, out_dir: str, before: date, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the stored log's loads dated earlier than ``before`` and return a log summary by run date and trail.

    Rows are unchanged. ``Store.prediction_log.compactions`` reports the file counts before and after compaction.
    """
    prediction_log = Store(spark, out_dir).prediction_log
    prediction_log.compact(before, file_bytes)
    return predictions.summarise_log_by_trail(prediction_log.read())


def band_calibration(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compare the mean predicted probability with the observed open rate, by lead time and confidence band."""
    outcomes = predictions.with_band(_read_outcomes(spark, data_dir, out_dir))
    return outcomes.groupBy("lead_days", "band").agg(
        F.count("*").alias("pairs"),
        avg("chance").alias("mean_chance"),
        avg("target").alias("open_share"),
    )


def approx_pooled_auc(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute the AUC of the logged predictions by lead time, pooled across all trails.

    An approximation would suffice, but joining predictions to outcomes costs far more than computing the exact AUC.
    """
    return pooled_auc(_read_outcomes(spark, data_dir, out_dir), ["lead_days"])


def chance_recalibration(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit and store a per-trail correction that maps class-weighted predictions to calibrated probabilities."""
    corrections = fit_corrections(_read_outcomes(spark, data_dir, out_dir))
    return Store(spark, out_dir).corrections.replace(corrections).read()


def recalibrated_board(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = BOARD_DATE,
) -> DataFrame:
    """Add a calibrated probability and band to each current prediction, using its trail's stored correction.

    The corrections are fitted first if the store has none.
    """
    store = Store(spark, out_dir)
    if not store.corrections.exists():
        chance_recalibration(spark, data_dir, out_dir=store.root)
    latest_df = predictions.latest(
        board.coming_entries(store.current_log(data_dir), first_day)
    ).drop("run_ts")
    corrected_df = with_corrected_chance(latest_df, store.corrections.read())
    return corrected_df.withColumn(
        "corrected_band", confidence_band(col("corrected_chance"))
    )
