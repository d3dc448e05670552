"""Jobs that fit new models."""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lit, row_number

from mudcast.defaults import FEATURES, RUN_DATE, RUN_TS
from mudcast.functions.dates import timestamp_ntz_literal
from mudcast.functions.probability import for_ranking
from mudcast.models import fitting, pooled, tuning
from mudcast.models.boosting import BoostingParams
from mudcast.models.fitting import DEFAULT_PARAMS, TrainingSet
from mudcast.models.scoring import is_usable, check_model_features, score
from mudcast.operators import components
from mudcast.operators.columns import union_all
from mudcast.operators.components import (
    COMPONENTS,
    Loading,
    source_columns,
    with_components,
)
from mudcast.operators.features import DEFAULT_LABELLING, LabellingConfig
from mudcast.operators.metrics import mean_log_loss, model_quality
from mudcast.operators.predictions import clean_log_entries, to_log_entries, with_band
from mudcast.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATION,
    is_train_split,
    filter_by_split,
    with_split,
)
from mudcast.plans.datasets import split_days
from mudcast.plans.features import (
    build_scoring_days,
    build_labelled_days,
    build_home_station_labelled_days,
)
from mudcast.runtime import materialise, run_concurrently
from mudcast.sources.run_log import format_run_name
from mudcast.sources.store import Store

FeatureSets = Mapping[str, Sequence[str]]

# Candidate feature sets for model comparison.
FEATURE_SETS = {
    "current": FEATURES,
    "components": ("prcp", "prcp_2d", "prcp_3d", "prcp_5d", "pc1_1d", "pc1_5d"),
    "wide": (
        "awnd",
        "prcp",
        "tmax",
        "prcp_2d",
        "tmax_2d",
        "prcp_3d",
        "tmax_3d",
        "prcp_5d",
        "tmax_5d",
    ),
}

# First day excluded from training in the time-based holdout evaluation.
HOLDOUT_START_DATE = date(2022, 9, 1)

HELD_OUT_COLUMNS = ("trail", "day", "split", "target", "chance")


def report_untrainable_trails(store: Store, training_set: TrainingSet) -> None:
    """Report trails with too few training rows in either class to fit a model."""
    store.csv("reports/trails_without_model").replace(training_set.untrainable)


def get_all_features(feature_sets: FeatureSets) -> list[str]:
    """Return the distinct features across all feature sets, in first-seen order."""
    return list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )


def fit_required_components(
    days_df: DataFrame, features: Sequence[str]
) -> list[Loading]:
    """Fit the principal components listed in ``features`` and return their loadings."""
    required_components = {
        name: columns for name, columns in COMPONENTS.items() if name in features
    }
    return (
        components.fit_components(days_df, required_components)
        if required_components
        else []
    )


def compare_feature_sets(
    training_set: TrainingSet,
    validation_df: DataFrame,
    feature_sets: FeatureSets,
    setting: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Fit one model per trail and ``feature_set``, and return each with its validation loss and a ``best`` flag.

    A trail without validation rows has null losses, and its first feature set by name is flagged as best.
    """
    models_by_set = {
        name: materialise(fitting.fit_models(training_set, setting, features))
        for name, features in feature_sets.items()
    }

    def compute_validation_loss(name: str, features: Sequence[str]) -> DataFrame:
        scored_df = score(
            validation_df.select("trail", "target", *features),
            models_by_set[name],
            features,
        )
        # Feature sets that produce the same model must tie, regardless of floating-point summation order.
        losses_df = scored_df.groupBy("trail").agg(
            count("*").alias("validation_rows"),
            for_ranking(mean_log_loss()).alias("log_loss"),
        )
        return (
            models_by_set[name]
            .select("trail")
            .join(losses_df, "trail", "left")
            .withColumn("feature_set", lit(name))
        )

    is_best = (
        row_number().over(
            Window.partitionBy("trail").orderBy("log_loss", "feature_set")
        )
        == 1
    )
    ranked_df = union_all(
        compute_validation_loss(name, features)
        for name, features in feature_sets.items()
    ).withColumn("best", is_best)
    # Rank the losses before joining the models to avoid an extra shuffle and sort of the tree data.
    models_df = union_all(
        df.withColumn("feature_set", lit(name)) for name, df in models_by_set.items()
    )
    return models_df.join(ranked_df, ["trail", "feature_set"])


def search_and_refit(
    store: Store,
    trail_groups: Sequence[tuple[TrainingSet, Sequence[str]]],
    num_candidates: int,
) -> tuple[DataFrame, DataFrame]:
    """Run and store the hyperparameter search; return its results and models refitted with each trail's best params.

    Each item in ``trail_groups`` pairs the training set of a group of trails with their features. Stored results from
    a completed or interrupted search on the same rows are reused.
    """
    searches = [
        tuning.Search(training_set, tuning.draw_candidates(num_candidates), features)
        for training_set, features in trail_groups
    ]
    results_df = union_all(
        search.resume(store.path("search_ledgers")) for search in searches
    )
    version = hashlib.sha256(
        " ".join(search.version for search in searches).encode()
    ).hexdigest()
    search_df = store.table("reports/search").replace(results_df, version).read()
    best_params_df = search_df.where("chosen")
    return search_df, union_all(
        fitting.fit_models(training_set, best_params_df, features)
        for training_set, features in trail_groups
    )


def fit_trail_models(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    setting: BoostingParams = DEFAULT_PARAMS,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Fit and store one model per trail with the given hyperparameters, then score the held-out days."""
    store = Store(spark, out_dir)
    days_df = materialise(split_days(spark, data_dir, labelling))
    training_set = TrainingSet.of(days_df, is_train_split())
    models_df = fitting.fit_models(training_set, setting)
    run_concurrently(
        spark,
        lambda: store.models.replace(models_df),
        lambda: report_untrainable_trails(store, training_set),
    )
    return score(
        filter_by_split(days_df, VALIDATION, TEST), store.models.read()
    ).select(*HELD_OUT_COLUMNS)


def tune_trail_models(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    candidates: int = tuning.CANDIDATES,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Run a cross-validated random search per trail, and store the model refitted with the best hyperparameters."""
    store = Store(spark, out_dir)
    training_set = TrainingSet.of(
        split_days(spark, data_dir, labelling), is_train_split()
    )
    search_df, models_df = search_and_refit(
        store, [(training_set, FEATURES)], candidates
    )
    store.models.replace(models_df)
    # These hyperparameters only take integer values in the search space.
    int_columns = {
        name: col(name).cast("int") for name in ("min_child_weight", "l2", "l1")
    }
    return search_df.select(
        "trail", "candidate", "setting.*", "cv_log_loss", "chosen"
    ).withColumns(int_columns)


def _split_home_station_days(
    spark: SparkSession, data_dir: str, labelling: LabellingConfig
) -> DataFrame:
    return with_split(
        build_home_station_labelled_days(spark, data_dir, labelling).select(
            "trail", "day", "target", *FEATURES
        )
    )


def _fit_and_save_pooled_model(
    store: Store,
    days_df: DataFrame,
    setting: BoostingParams = DEFAULT_PARAMS,
    bins: int = pooled.MAX_BINS,
) -> None:
    if model := pooled.fit_pooled(filter_by_split(days_df, TRAIN), setting, bins=bins):
        store.pooled_model.save(model)


def fit_pooled_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    setting: BoostingParams = DEFAULT_PARAMS,
    bins: int = pooled.MAX_BINS,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Fit and store a single model across all trails, then reload it and score the held-out days."""
    store = Store(spark, out_dir)
    days_df = materialise(_split_home_station_days(spark, data_dir, labelling))
    _fit_and_save_pooled_model(store, days_df, setting, bins)
    return pooled.score_pooled(
        filter_by_split(days_df, VALIDATION, TEST), store.pooled_model.load()
    ).select(*HELD_OUT_COLUMNS)


def score_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Score each trail's forecast days with its ``own`` stored model if usable, falling back to the ``pooled`` model.

    The pooled model is fitted first if it is not in the store.
    """
    store = Store(spark, out_dir)
    if not store.pooled_model.exists():
        _fit_and_save_pooled_model(
            store, _split_home_station_days(spark, data_dir, labelling)
        )
    models_df, manifest = store.current_models(data_dir)
    scoring_df = materialise(
        manifest.inputs(build_scoring_days(spark, data_dir, [run_date]))
    )
    fallback_df = scoring_df.join(
        models_df.where(is_usable(manifest.features)), "trail", "left_anti"
    )
    scored_by_model = {
        "own": score(scoring_df, models_df, manifest.features),
        "pooled": pooled.score_pooled(fallback_df, store.pooled_model.load()),
    }
    prediction_dfs = (
        df.select("trail", "day", lit(name).alias("model"), "chance")
        for name, df in scored_by_model.items()
    )
    return with_band(union_all(prediction_dfs))


def time_holdout_models(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_from: date = HOLDOUT_START_DATE,
    setting: BoostingParams = DEFAULT_PARAMS,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Train on days before ``holdout_from`` and test on later days whose lookback windows do not overlap them.

    A random split overestimates performance because adjacent days share most of their weather data.
    """
    days_df = materialise(
        build_labelled_days(spark, data_dir, labelling).select(
            "trail", "day", "target", *FEATURES
        )
    )
    training_set = TrainingSet.of(days_df, col("day") < holdout_from)
    test_df = days_df.where(
        col("day") >= holdout_from + timedelta(days=max(labelling.lookbacks) - 1)
    )
    metrics_df = model_quality(
        score(test_df, fitting.fit_models(training_set, setting))
    )
    return metrics_df.join(training_set.row_counts, "trail").select(
        "trail", "train_rows", col("row_count").alias("test_rows"), "log_loss", "auc"
    )


def _run_feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    feature_sets: FeatureSets,
    setting: BoostingParams,
    labelling: LabellingConfig,
) -> tuple[list[Loading], TrainingSet, DataFrame]:
    features = get_all_features(feature_sets)
    labelled_df = build_labelled_days(spark, data_dir, labelling).select(
        "trail", "day", "target", *source_columns(features)
    )
    days_df = materialise(with_split(labelled_df))
    loadings = fit_required_components(days_df, features)
    days_df = with_components(days_df, loadings)
    training_set = TrainingSet.of(days_df, is_train_split(), features)
    comparison_df = compare_feature_sets(
        training_set, filter_by_split(days_df, VALIDATION), feature_sets, setting
    )
    return loadings, training_set, comparison_df.dropna(subset="log_loss")


def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_sets: FeatureSets = FEATURE_SETS,
    setting: BoostingParams = DEFAULT_PARAMS,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Fit one model per trail and feature set, and flag each trail's feature set with the lowest validation loss."""
    _, training_set, comparison_df = _run_feature_set_comparison(
        spark, data_dir, feature_sets, setting, labelling
    )
    return comparison_df.join(training_set.row_counts, "trail").select(
        "trail", "feature_set", "train_rows", "validation_rows", "log_loss", "best"
    )


def select_features_and_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_ts: datetime = RUN_TS,
    feature_sets: FeatureSets = FEATURE_SETS,
    setting: BoostingParams = DEFAULT_PARAMS,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Store each trail's model for its best feature set, then log and return the predictions.

    Forecast days are scored using only the stored models and loadings. The job is idempotent: once the run is
    logged, rerunning it returns the same rows without refitting.
    """
    store = Store(spark, out_dir)
    run_name = format_run_name(run_ts)
    selection_table = store.table("reports/chosen_features")
    if not selection_table.has(run_name):
        store.prediction_log.require_unused(run_ts)
        loadings, training_set, comparison_df = _run_feature_set_comparison(
            spark, data_dir, feature_sets, setting, labelling
        )
        best_df = materialise(comparison_df.where("best"))
        skipped_trails_df = training_set.trails.join(
            best_df, "trail", "left_anti"
        ).drop("days")
        run_concurrently(
            spark,
            lambda: store.models.save(
                best_df.drop("feature_set", "validation_rows", "log_loss", "best"),
                loadings,
            ),
            lambda: store.csv("reports/trails_without_model").replace(
                skipped_trails_df
            ),
        )
        selection_table.replace(
            best_df.select("trail", "feature_set", "log_loss"), run_name
        )
    models_df, manifest = store.models.current()
    scored_df = score(
        manifest.inputs(build_scoring_days(spark, data_dir, [run_ts.date()])),
        models_df,
        manifest.features,
    )
    store.prediction_log.append(
        to_log_entries(scored_df, timestamp_ntz_literal(run_ts)), run_name
    )
    logged_df = with_band(
        clean_log_entries(store.prediction_log.read_load(run_name))
    ).join(selection_table.read_load(run_name), "trail")
    return logged_df.select(
        "trail", "day", "run_ts", "feature_set", "log_loss", "chance", "band"
    )


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    setting: BoostingParams = DEFAULT_PARAMS,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Fit new models and promote those that outperform the trail's stored model on the same validation rows.

    Each stored model is evaluated on its own features, as provided by its manifest. A new model is also promoted if
    the trail has no usable stored model. The store is initialised from the input models and updated atomically after
    the comparison; ``final_loss`` is computed from the reloaded models.
    """
    store = Store(spark, out_dir)
    store.adopt_models(data_dir)
    stored_models_df = store.models.read()
    manifest = store.models.manifest()
    days_df = materialise(
        with_split(
            manifest.inputs(build_labelled_days(spark, data_dir, labelling), "target")
        )
    )
    validation_df = filter_by_split(days_df, VALIDATION)
    new_models_df = materialise(
        fitting.fit_models(TrainingSet.of(days_df, is_train_split()), setting)
    )

    def compute_validation_loss(models_df: DataFrame, output_col: str) -> DataFrame:
        return (
            score(validation_df, models_df, manifest.features)
            .groupBy("trail")
            .agg(mean_log_loss().alias(output_col))
        )

    has_new = col("setting").isNotNull()
    should_replace = ~col("usable").eqNullSafe(True) | (
        col("stored_loss") > col("new_loss")
    ).eqNullSafe(True)
    comparison_df = materialise(
        check_model_features(stored_models_df, manifest.features)
        .join(new_models_df.select("trail", "setting"), "trail", "full")
        .join(validation_df.groupBy("trail").count(), "trail", "left")
        .join(compute_validation_loss(stored_models_df, "stored_loss"), "trail", "left")
        .join(compute_validation_loss(new_models_df, "new_loss"), "trail", "left")
        .select(
            "trail",
            col("usable").isNotNull().alias("has_stored"),
            has_new.alias("has_new"),
            coalesce("count", lit(0)).alias("validation_rows"),
            "stored_loss",
            "new_loss",
            (has_new & should_replace).alias("promoted"),
        )
    )
    promoted_df = comparison_df.where("promoted")
    best_models_df = union_all(
        [
            stored_models_df.join(promoted_df, "trail", "anti"),
            new_models_df.join(promoted_df, "trail", "semi"),
        ]
    )
    reloaded_model_set = store.models.save(
        best_models_df, manifest.loadings, offered=manifest.features
    )
    return comparison_df.join(
        compute_validation_loss(reloaded_model_set.table, "final_loss"), "trail", "left"
    )
