"""Data profiling for inputs and features: date coverage, percentiles and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    percentile_approx,
    posexplode,
    rint,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from mudcast.functions.dates import count_days_inclusive
from mudcast.operators.columns import select_by_type, union_all
from mudcast.operators.ranking import with_running_total
from mudcast.runtime import materialise

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# Values are rounded to this precision for drift, so a 0.01-wide bucket holds at most 10,000 distinct values.
DRIFT_DECIMALS = 6
DRIFT_SLICE_WIDTH = 0.01


def time_column_spans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the date range and the distinct and missing day counts of each date or timestamp column in ``tables``."""

    def unpivot_time_columns(table_name: str, df: DataFrame) -> DataFrame:
        time_df = select_by_type(df, DateType, TimestampType, TimestampNTZType)
        column_dates = array(
            *(struct(lit(name), col(name).cast("date")) for name in time_df.columns)
        )
        # Add a placeholder row with null dates and zero weight so that empty tables still appear in the report.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("weight")
        )
        return union_all([time_df.withColumn("weight", lit(1)), placeholder_df]).select(
            lit(table_name).alias("table_name"),
            inline(column_dates.cast("array<struct<column_name string, day date>>")),
            "weight",
        )

    unpivoted_df = union_all(
        unpivot_time_columns(name, df) for name, df in tables.items()
    )
    daily_counts_df = unpivoted_df.groupBy("table_name", "column_name", "day").agg(
        F.sum("weight").alias("count")
    )
    return daily_counts_df.groupBy("table_name", "column_name").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("day").alias("distinct_days"),
        (count_days_inclusive(F.min("day"), F.max("day")) - count("day")).alias(
            "missing_days"
        ),
        F.sum("count").alias("row_count"),
    )


def approx_percentiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature in a single pass using mergeable sketches."""
    quantiles = [percentile / 100 for percentile in range(1, 100)]
    summary_df = df.agg(
        count("*").alias("row_count"),
        *(
            percentile_approx(name, quantiles, PERCENTILE_ACCURACY).alias(name)
            for name in features
        ),
    )
    exploded_df = summary_df.unpivot(
        "row_count", list(features), "feature", "values"
    ).select("*", posexplode("values"))
    return exploded_df.select(
        "feature",
        (col("pos") + 1).alias("percentile"),
        "row_count",
        col("col").alias("value"),
    )


def _value_counts(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows per key, feature and rounded value as ``count_col``, and sum raw values as ``<count_col>_sum``."""
    exact_counts_df = (
        df.unpivot(list(keys), list(features), "feature", "exact")
        .groupBy(*keys, "feature", "exact")
        .count()
    )
    return exact_counts_df.groupBy(
        *keys, "feature", F.round("exact", DRIFT_DECIMALS).alias("value")
    ).agg(
        F.sum("count").alias(count_col),
        F.sum(col("exact") * col("count")).alias(f"{count_col}_sum"),
    )


def compute_feature_drift(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the training and scoring means, the Kolmogorov-Smirnov ``distance`` and the number of
    values ``outside`` the training range, per scoring ``run_date`` and feature.

    The difference between two empirical CDFs is largest at, or just before, a step of either one, so the
    training CDF only needs to be evaluated at each run's own values.
    """
    counts_df = materialise(
        union_all(
            [
                _value_counts(training_df, [], features, "trained"),
                _value_counts(scoring_df, ["run_date"], features, "scored"),
            ]
        ).fillna(0)
    )
    bucket = rint(col("value") / DRIFT_SLICE_WIDTH)
    all_values_df = counts_df.groupBy("feature", "value").agg(
        F.sum("trained").alias("trained")
    )
    training_cumulative_df = with_running_total(
        all_values_df, ["feature"], "value", "trained", bucket
    )
    run_values_df = counts_df.where(col("scored") > 0).drop("trained", "trained_sum")
    scoring_cumulative_df = with_running_total(
        run_values_df, ["run_date", "feature"], "value", "scored", bucket
    )

    def cdf_distance(training_count: Column, scoring_count: Column) -> Column:
        return F.abs(
            try_divide(training_count, "trained_total")
            - scoring_count / col("scored_total")
        )

    training_up_to = col("trained_so_far")
    scoring_up_to = col("scored_so_far")
    training_below = training_up_to - col("trained")
    scoring_below = scoring_up_to - col("scored")
    out_of_range = (training_up_to == 0) | (training_below == col("trained_total"))
    drift_df = (
        scoring_cumulative_df.join(training_cumulative_df, ["feature", "value"])
        .groupBy("run_date", "feature")
        .agg(
            (F.sum("scored_sum") / F.sum("scored")).alias("scoring_mean"),
            F.max(
                greatest(
                    cdf_distance(training_up_to, scoring_up_to),
                    cdf_distance(training_below, scoring_below),
                )
            ).alias("distance"),
            F.sum(when(out_of_range, col("scored")).otherwise(0)).alias("outside"),
        )
    )
    training_means_df = counts_df.groupBy("feature").agg(
        try_divide(F.sum("trained_sum"), F.sum("trained")).alias("training_mean")
    )
    return drift_df.join(training_means_df, "feature").select(
        "run_date", "feature", "training_mean", "scoring_mean", "distance", "outside"
    )
