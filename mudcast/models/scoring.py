"""Batch scoring and feature attribution with per-trail models.

Rows and models are cogrouped by trail, so each model is transferred once rather than once per row,
and the model table can be arbitrarily large. Rows without a usable model are dropped.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    avg,
    col,
    count,
    forall,
    inline,
    lit,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mudcast.defaults import FEATURES
from mudcast.functions.probability import LOG_LOSS_EPSILON, for_ranking, sigmoid
from mudcast.models.ensemble import Ensemble


def is_usable(features: Sequence[str] = FEATURES) -> Column:
    """Return whether all features a model requires are in ``features``."""
    return forall("features", lambda name: name.isin(*features))


def check_model_features(
    models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each model's ``trail``, ``usable`` flag and comma-separated ``missing_features``."""
    missing_features = array_join(array_except("features", lit(list(features))), ",")
    return models_df.select(
        "trail",
        is_usable(features).alias("usable"),
        missing_features.alias("missing_features"),
    )


def skip_reason() -> Column:
    """Return why a trail cannot be scored, or null if it can. Expects an outer join to ``check_model_features``."""
    return when(col("usable").isNull(), "no_model").when(
        ~col("usable"), "unusable_model"
    )


def skipped_trails(
    df: DataFrame, models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the trails in ``df`` that cannot be scored, with their ``reason`` and ``missing_features``."""
    trails_df = (
        df.select("trail")
        .distinct()
        .join(check_model_features(models_df, features), "trail", "left")
    )
    return trails_df.select(
        "trail", skip_reason().alias("reason"), "missing_features"
    ).dropna(subset="reason")


def _apply_models(
    df: DataFrame,
    models_df: DataFrame,
    features: Sequence[str],
    compute_fn: Callable[[Ensemble, pa.Table], list],
    schema: StructType,
) -> DataFrame:
    """Apply ``compute_fn`` to each trail with rows and a usable model. It must return columns matching ``schema``."""
    arrow_schema = to_arrow_schema(schema.toNullable())

    def apply_trail_model(trail_table: pa.Table, model_table: pa.Table) -> pa.Table:
        if not len(trail_table) or not len(model_table):
            return arrow_schema.empty_table()
        return pa.table(
            compute_fn(Ensemble.of(model_table), trail_table), schema=arrow_schema
        )

    usable_df = models_df.where(is_usable(features)).select(
        "trail", "features", "base_margin", "nodes"
    )
    return (
        df.groupBy("trail")
        .cogroup(usable_df.groupBy("trail"))
        .applyInArrow(apply_trail_model, schema.toNullable())
    )


def _schema_with_doubles(df: DataFrame, *column_names: str) -> StructType:
    schema = StructType(list(df.schema))
    for name in column_names:
        schema.add(name, "double")
    return schema


def score(
    df: DataFrame, models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``margin`` (log-odds) and ``chance`` (the probability that the trail is open) to each row."""

    def add_margin(model: Ensemble, trail_table: pa.Table) -> list:
        return [*trail_table.columns, model.margins(trail_table)]

    scored_df = _apply_models(
        df, models_df, features, add_margin, _schema_with_doubles(df, "margin")
    )
    return scored_df.withColumn("chance", sigmoid(col("margin")))


def _attribution_column_name(feature: str) -> str:
    return f"_attribution_{feature}"


def _with_attributions(
    df: DataFrame, models_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``margin``, ``base`` and one attribution column per feature, null if the model lacks that feature."""

    def add_attributions(model: Ensemble, trail_table: pa.Table) -> list:
        by_feature = dict(zip(model.features, model.attributions(trail_table)))
        attribution_arrays = (
            by_feature.get(name, pa.nulls(len(trail_table), pa.float64()))
            for name in features
        )
        base_values = np.full(len(trail_table), model.expected_margin())
        return [
            *trail_table.columns,
            model.margins(trail_table),
            base_values,
            *attribution_arrays,
        ]

    schema = _schema_with_doubles(
        df, "margin", "base", *map(_attribution_column_name, features)
    )
    return _apply_models(df, models_df, features, add_attributions, schema)


def explain(
    df: DataFrame, models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Score rows like ``score``, also adding the ``base`` value and a ``reasons`` array.

    Each element holds a model ``feature``, its ``value`` and its Shapley ``attribution``.
    The base value and the attributions sum to the margin.
    """
    reasons = [
        struct(
            lit(name).alias("feature"),
            col(name).alias("value"),
            col(_attribution_column_name(name)).alias("attribution"),
        )
        for name in features
    ]
    return _with_attributions(df, models_df, features).select(
        *df.columns,
        "margin",
        sigmoid(col("margin")).alias("chance"),
        "base",
        F.filter(
            array(*reasons), lambda reason: reason["attribution"].isNotNull()
        ).alias("reasons"),
    )


def compute_wide_attributions(
    df: DataFrame, models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return attributions in wide format: one row per trail and day, with ``base`` and one column per feature.

    An attribution is 0 if the model lists the feature but never splits on it, and null if it does not list it.
    """
    explained_df = _with_attributions(
        df.select("trail", "day", *features), models_df, features
    )
    return explained_df.select(
        "trail",
        "day",
        "base",
        *(col(_attribution_column_name(name)).alias(name) for name in features),
    )


def attributions(
    df: DataFrame, models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the attributions from ``explain`` in long format: one row per trail, day and feature."""
    explained_df = explain(df.select("trail", "day", *features), models_df, features)
    return explained_df.select("trail", "day", inline("reasons"), "base")


def summarise_attributions(attributions_df: DataFrame) -> DataFrame:
    """Aggregate long-format attributions per trail and feature, ranking features by mean absolute attribution."""
    stats_df = attributions_df.groupBy("trail", "feature").agg(
        count("*").alias("row_count"),
        avg(F.abs("attribution")).alias("mean_abs"),
        F.min("attribution").alias("lowest"),
        F.max("attribution").alias("highest"),
    )
    rank_window = Window.partitionBy("trail").orderBy(
        for_ranking(col("mean_abs")).desc(), "feature"
    )
    return stats_df.withColumn("place", row_number().over(rank_window))


def top_attribution() -> Column:
    """Return the element of ``reasons`` with the largest absolute attribution, breaking ties by feature name."""
    keyed_reasons = transform(
        "reasons",
        lambda r: struct(-for_ranking(F.abs(r["attribution"])), r.alias("reason")),
    )
    return array_min(keyed_reasons)["reason"]


def loss_curves(
    df: DataFrame, models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return a ``losses`` array per trail, where element ``n`` is the mean log loss after ``n`` trees, from 0."""

    def compute_loss_curve(model: Ensemble, trail_table: pa.Table) -> list:
        probs = np.clip(
            1 / (1 + np.exp(-model.staged_margins(trail_table))),
            LOG_LOSS_EPSILON,
            1 - LOG_LOSS_EPSILON,
        )
        is_open = trail_table["target"].to_numpy()[:, None] == 1
        return [
            trail_table["trail"][:1],
            [-np.log(np.where(is_open, probs, 1 - probs)).mean(axis=0)],
        ]

    schema = StructType.fromDDL("trail string, losses array<double>")
    return _apply_models(
        df.select("trail", "target", *features),
        models_df,
        features,
        compute_loss_curve,
        schema,
    )
