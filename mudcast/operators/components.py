"""Standardisation (z-scores) and principal component analysis (PCA) of weather columns.

All moments are computed in a single aggregation. Only those statistics are collected to the driver,
and they are then applied as literals in native column expressions.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

# Maps each principal component to its input columns.
COMPONENTS = {"pc1_1d": ("awnd", "tmax", "prcp"), "pc1_5d": ("tmax_5d", "prcp_5d")}

LOADING_FIELDS = "component string, feature string, mean double, deviation double, loading double, explained_ratio double"

# Loadings smaller than this are floating-point noise and are ignored when choosing a component's sign.
_EPSILON = 1e-12


class ScalerStats(NamedTuple):
    """A column's mean and population standard deviation."""

    mean: float
    deviation: float


class Loading(NamedTuple):
    """A feature's loading on a principal component, with the statistics used to standardise it."""

    component: str
    feature: str
    mean: float
    deviation: float
    loading: float
    explained_ratio: float | None


def _scaler_stats_column(name: str) -> Column:
    # Compare min and max to detect constant columns, whose stddev can be non-zero due to rounding error.
    stddev = when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
    return array(coalesce(avg(name), lit(0.0)), stddev).alias(name)


def _z_score(name: str, mean: float, stddev: float) -> Column:
    return (col(name) - mean) / stddev if stddev else lit(0.0)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute the mean and population standard deviation of each of ``columns``."""
    moments = df.agg(*map(_scaler_stats_column, columns)).first()
    return {name: ScalerStats(*moments[name]) for name in columns}


def with_z_scores(df: DataFrame, scaler_stats: Mapping[str, ScalerStats]) -> DataFrame:
    """Add ``z_<column>`` for each column in ``scaler_stats``. Constant columns get a z-score of 0."""
    return df.withColumns(
        {f"z_{name}": _z_score(name, *stats) for name, stats in scaler_stats.items()}
    )


def _leading_eigenvector(covariance: np.ndarray) -> tuple[list[float], float | None]:
    """Return the leading unit eigenvector (first non-zero entry positive) and its explained variance ratio."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvector = eigenvectors[:, -1]
    eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector) > _EPSILON][0])
    total_variance = covariance.trace()
    return eigenvector.tolist(), (
        float(eigenvalues[-1] / total_variance) if total_variance else None
    )


def fit_components(
    df: DataFrame, components: Mapping[str, Sequence[str]] = COMPONENTS
) -> list[Loading]:
    """Fit the first principal component of each group of standardised columns in a single pass over ``df``."""
    columns = list(
        dict.fromkeys(name for group in components.values() for name in group)
    )
    pairs = list(
        dict.fromkeys(
            pair for group in components.values() for pair in combinations(group, 2)
        )
    )
    moments = df.agg(
        *map(_scaler_stats_column, columns), *(covar_pop(*pair) for pair in pairs)
    ).first()
    stats = {name: ScalerStats(*moments[name]) for name in columns}
    covariances = dict(zip(pairs, moments[len(columns) :]))

    def correlation(col_a: str, col_b: str) -> float:
        stddev_product = stats[col_a].deviation * stats[col_b].deviation
        if not stddev_product or col_a == col_b:
            return float(stddev_product > 0)
        return (
            covariances.get((col_a, col_b), covariances.get((col_b, col_a)))
            / stddev_product
        )

    loadings = []
    for component, group in components.items():
        eigenvector, explained_ratio = _leading_eigenvector(
            np.array([[correlation(a, b) for b in group] for a in group])
        )
        loadings += [
            Loading(component, name, *stats[name], weight, explained_ratio)
            for name, weight in zip(group, eigenvector)
        ]
    return loadings


def source_columns(features: Iterable[str]) -> list[str]:
    """Return the distinct weather columns that ``features`` require, expanding components to their inputs."""
    return list(
        dict.fromkeys(
            column for name in features for column in COMPONENTS.get(name, [name])
        )
    )


def loading_table(spark: SparkSession, loadings: Sequence[Loading]) -> DataFrame:
    """Convert ``loadings`` to a DataFrame for storage. Its rows can be passed directly to ``with_components``."""
    structs = array(*(struct(*map(lit, loading)) for loading in loadings))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{LOADING_FIELDS}>>"))
    )


def with_components(df: DataFrame, loadings: Sequence[Loading]) -> DataFrame:
    """Add a column for each fitted principal component."""
    columns: dict[str, Column] = {}
    for entry in loadings:
        term = entry.loading * _z_score(entry.feature, entry.mean, entry.deviation)
        columns[entry.component] = columns.get(entry.component, 0.0) + term
    return df.withColumns(columns)
