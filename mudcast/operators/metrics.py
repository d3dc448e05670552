"""Evaluation metrics for predicted probabilities against the binary ``target``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when

from mudcast.functions.bands import grade
from mudcast.functions.probability import for_ranking, log_loss
from mudcast.operators.ranking import with_range_slices
from mudcast.operators.sampling import TEST, VALIDATION, class_counts


def mean_log_loss() -> Column:
    """Return an aggregate expression for the unweighted mean log loss of ``chance``."""
    return avg(log_loss(col("target"), col("chance")))


def _merge_score_groups(
    groups_df: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's score groups in ascending order, totalling ``positives``, ``negatives`` and ``wins``.

    ``wins`` is the Mann-Whitney U statistic: the number of pairs in which a positive outscores a negative,
    both within a group and against the negatives of all lower-scoring groups.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast(
        "double"
    )
    return (
        groups_df.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")),
            *extra_aggs
        )
    )


def _group_tied_scores(
    df: DataFrame, keys: Sequence[str], score: Column, *extra_aggs: Column
) -> DataFrame:
    ties_df = df.groupBy(*keys, score.alias("score")).agg(*class_counts(), *extra_aggs)
    return ties_df.withColumn("wins", 0.5 * col("positives") * col("negatives"))


def _with_auc(totals_df: DataFrame) -> DataFrame:
    num_pairs = col("positives").cast("double") * col("negatives")
    return totals_df.withColumn("auc", try_divide("wins", num_pairs)).drop("wins")


def model_quality(scored_df: DataFrame, keys: Sequence[str] = ("trail",)) -> DataFrame:
    """Compute ``row_count``, ``positives``, ``negatives``, ``log_loss`` and the exact ``auc`` of ``margin`` per key.

    Tied pairs count as 0.5, and the AUC is null if only one class is present. ``keys`` must include the
    trail, so that group size is bounded by the number of days. Use ``pooled_auc`` for unbounded groups.
    """
    total_loss = F.sum(log_loss(col("target"), col("chance"))).alias("loss")
    ties_df = _group_tied_scores(
        scored_df.repartition("trail"), keys, for_ranking(col("margin")), total_loss
    )
    totals_df = _with_auc(
        _merge_score_groups(ties_df, keys, "score", F.sum("loss").alias("loss"))
    )
    row_count = col("positives") + col("negatives")
    return totals_df.withColumns(
        {"row_count": row_count, "log_loss": col("loss") / row_count}
    ).drop("loss")


def trail_auc(df: DataFrame, keys: Sequence[str], score: Column) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` of ``score`` per key. Keys must include the trail."""
    return _with_auc(
        _merge_score_groups(_group_tied_scores(df, keys, score), keys, "score")
    )


def evaluate_validation_and_test(scored_df: DataFrame) -> DataFrame:
    """Compute each trail's validation ``log_loss`` and ``grade`` and its test ``auc``. Empty splits give nulls."""

    def split_metric(split: str, metric: str) -> Column:
        return F.max(when(col("split") == split, col(metric)))

    metrics_df = model_quality(scored_df, ["trail", "split"])
    return metrics_df.groupBy("trail").agg(
        split_metric(VALIDATION, "row_count").alias("validation_rows"),
        split_metric(TEST, "row_count").alias("test_rows"),
        split_metric(VALIDATION, "log_loss").alias("log_loss"),
        when(
            split_metric(VALIDATION, "row_count") > 0,
            grade(split_metric(VALIDATION, "log_loss")),
        ).alias("grade"),
        split_metric(TEST, "auc").alias("auc"),
    )


def pooled_auc(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the ``auc`` of ``chance`` per key, for groups of any size.

    Tied probabilities are aggregated, and the distinct values are ranked in balanced range partitions.
    Unlike a fixed-bin histogram, this stays exact when probabilities are concentrated in a narrow range.
    """
    ties_df = with_range_slices(
        _group_tied_scores(df, keys, col("chance")), [*keys, "score"]
    )
    return _with_auc(
        _merge_score_groups(
            _merge_score_groups(ties_df, [*keys, "slice"], "score"), keys, "slice"
        )
    )
