"""Jobs that score, evaluate and explain existing models without retraining.

Jobs use the models stored under ``out_dir`` with the features listed in their manifest. If no models are stored, they
fall back to the input models and the default features.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    posexplode,
    transform,
    when,
)

from mudcast.defaults import RUN_DATE
from mudcast.functions.bands import grade, grade_colour, rounded_loss
from mudcast.functions.probability import for_ranking
from mudcast.models import inspection, scoring
from mudcast.operators.features import DEFAULT_LABELLING, LabellingConfig
from mudcast.operators.metrics import (
    mean_log_loss,
    model_quality,
    evaluate_validation_and_test,
)
from mudcast.operators.predictions import with_band
from mudcast.operators.ranking import number_rows
from mudcast.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATION,
    filter_by_split,
    with_split,
)
from mudcast.plans.features import (
    build_scoring_days,
    build_labelled_days,
    build_unlabelled_days,
)
from mudcast.runtime import materialise
from mudcast.sources.inputs import read_input
from mudcast.sources.model_store import ModelSet
from mudcast.sources.store import Store


class _ScoringInputs(NamedTuple):
    """Positional arguments shared by the functions in ``scoring``."""

    rows: DataFrame
    models: DataFrame
    features: Sequence[str]


def _load_historical_inputs(
    model_set: ModelSet, data_dir: str, labelling: LabellingConfig, *splits: str
) -> _ScoringInputs:
    models_df, manifest = model_set
    days_df = manifest.inputs(
        build_labelled_days(models_df.sparkSession, data_dir, labelling), "target"
    )
    return _ScoringInputs(
        filter_by_split(with_split(days_df), *splits), models_df, manifest.features
    )


def _load_forecast_inputs(
    model_set: ModelSet, data_dir: str, run_date: date
) -> _ScoringInputs:
    models_df, manifest = model_set
    return _ScoringInputs(
        manifest.inputs(
            build_scoring_days(models_df.sparkSession, data_dir, [run_date])
        ),
        models_df,
        manifest.features,
    )


def model_store_reload(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save the input models, reload them through a new store instance, and summarise each model."""
    store = Store(spark, out_dir)
    store.models.replace(read_input(spark, data_dir, "trail_models"))
    return inspection.describe(Store(spark, store.root).models.read())


def score_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Predict a probability and band for each trail's forecast days, and report trails without a usable model."""
    store = Store(spark, out_dir)
    scoring_df, *model_args = _load_forecast_inputs(
        store.current_models(data_dir), data_dir, run_date
    )
    scoring_df = materialise(scoring_df)
    store.csv("reports/skipped_trails").replace(
        scoring.skipped_trails(scoring_df, *model_args)
    )
    return with_band(
        scoring.score(scoring_df, *model_args).select("trail", "day", "chance")
    )


def forecast_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the most influential feature for each of the run's predictions, attributed in log-odds of being open."""
    model_set = Store(spark, out_dir).current_models(data_dir)
    explained_df = scoring.explain(
        *_load_forecast_inputs(model_set, data_dir, run_date)
    )
    return explained_df.withColumn("reason", scoring.top_attribution()).select(
        "trail", "day", "chance", "reason.*"
    )


def model_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Report which trails can be scored, which have no usable model, and which models have no test rows."""
    scoring_df, *model_args = _load_forecast_inputs(
        Store(spark, out_dir).current_models(data_dir), data_dir, run_date
    )
    scoring_counts_df = scoring_df.groupBy("trail").agg(
        count("*").alias("scoring_rows")
    )
    days_df = with_split(build_unlabelled_days(spark, data_dir, labelling))
    test_counts_df = days_df.groupBy("trail").agg(
        count_if(col("split") == TEST).alias("test_rows")
    )
    coverage_df = test_counts_df.join(scoring_counts_df, "trail", "full").join(
        scoring.check_model_features(*model_args), "trail", "full"
    )
    scoring_status = when(col("scoring_rows") == 0, "no_scoring_rows").otherwise(
        "scored"
    )
    return coverage_df.fillna(0).select(
        "trail",
        "scoring_rows",
        "test_rows",
        coalesce(scoring.skip_reason(), scoring_status).alias("verdict"),
        (col("usable").isNotNull() & (col("test_rows") == 0)).alias("untested"),
    )


def missing_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List the features that each model requires but that are missing from the scoring table."""
    models_df, manifest = Store(spark, out_dir).current_models(data_dir)
    return inspection.unmet_features(models_df, ["trail", "day", *manifest.features])


def validation_log_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Store each model's log loss on its trail's validation rows, and return it with its grade and chart colour."""
    store = Store(spark, out_dir)
    scored_df = scoring.score(
        *_load_historical_inputs(
            store.current_models(data_dir), data_dir, labelling, VALIDATION
        )
    )
    losses_df = scored_df.groupBy("trail").agg(
        count("*").alias("validation_rows"), mean_log_loss().alias("log_loss")
    )
    stored_df = store.csv("reports/validation_log_loss").replace(losses_df).read()
    graded_df = stored_df.withColumns(
        {"rounded_loss": rounded_loss(col("log_loss")), "grade": grade(col("log_loss"))}
    )
    return graded_df.withColumn("colour", grade_colour(col("grade")))


def holdout_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Compute each model's exact ROC AUC on its trail's test rows, and report usable models without test rows."""
    store = Store(spark, out_dir)
    test_df, models_df, features = _load_historical_inputs(
        store.current_models(data_dir), data_dir, labelling, TEST
    )
    metrics_df = model_quality(scoring.score(test_df, models_df, features))
    auc_df = materialise(metrics_df.select("trail", "positives", "negatives", "auc"))
    untested_df = (
        models_df.where(scoring.is_usable(features))
        .select("trail")
        .join(auc_df, "trail", "left_anti")
    )
    store.csv("reports/models_without_test_rows").replace(untested_df)
    return auc_df


def model_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Rank the models from worst to best by validation loss, with their grade and test AUC."""
    model_set = Store(spark, out_dir).current_models(data_dir)
    metrics_df = evaluate_validation_and_test(
        scoring.score(
            *_load_historical_inputs(model_set, data_dir, labelling, VALIDATION, TEST)
        )
    )
    complete_df = metrics_df.dropna(subset=["validation_rows", "test_rows"])
    scorecard_df = complete_df.select(
        "trail", rounded_loss(col("log_loss")).alias("rounded_loss"), "grade", "auc"
    )
    return number_rows(
        materialise(scorecard_df), [desc("rounded_loss"), "trail"], "place"
    )


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Compute each model's validation loss per boosting round, and flag the best round for early stopping."""
    model_set = Store(spark, out_dir).current_models(data_dir)
    curves_df = scoring.loss_curves(
        *_load_historical_inputs(model_set, data_dir, labelling, VALIDATION)
    )
    ranking_losses = transform("losses", for_ranking)
    with_best_df = curves_df.withColumn(
        "best_trees", array_position(ranking_losses, array_min(ranking_losses)) - 1
    )
    points_df = with_best_df.select(
        "trail", "best_trees", posexplode("losses").alias("trees", "log_loss")
    )
    return points_df.select(
        "trail", "trees", "log_loss", (col("trees") == col("best_trees")).alias("best")
    )


def feature_importance(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store and return each model's features ranked by their mean split gain."""
    store = Store(spark, out_dir)
    importances_df = inspection.importances(store.current_models(data_dir).table)
    return store.csv("reports/feature_importance").replace(importances_df).read()


def training_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Store and return each feature's Shapley contribution to the log-odds of every training row."""
    store = Store(spark, out_dir)
    attributions_df = scoring.attributions(
        *_load_historical_inputs(
            store.current_models(data_dir), data_dir, labelling, TRAIN
        )
    )
    return store.table("reports/attributions").replace(attributions_df).read()


def attributions_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Export the training rows' attributions to CSV with one column per feature, and return the reloaded export."""
    store = Store(spark, out_dir)
    wide_df = scoring.compute_wide_attributions(
        *_load_historical_inputs(
            store.current_models(data_dir), data_dir, labelling, TRAIN
        )
    )
    return store.csv("published/attributions").replace(wide_df).read()


def attribution_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Rank each trail's features by mean absolute attribution, and include the minimum and maximum attribution."""
    model_set = Store(spark, out_dir).current_models(data_dir)
    return scoring.summarise_attributions(
        scoring.attributions(
            *_load_historical_inputs(model_set, data_dir, labelling, TRAIN)
        )
    )
