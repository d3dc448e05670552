"""A pooled model for all trails. Its training data does not fit in a single task, so boosting is distributed."""

import pickle
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit, posexplode

from mudcast.defaults import FEATURES, SEED
from mudcast.models.binned_boosting import BinEdges, Tree, bins_of, fit_boosted_trees
from mudcast.models.boosting import BoostingParams
from mudcast.models.fitting import DEFAULT_PARAMS
from mudcast.operators.sampling import positive_class_weight, class_counts
from mudcast.runtime import materialise, repartition_for_compute

# Maximum number of equal-weight bins per feature. The bin edges are the candidate split thresholds.
MAX_BINS = 256

# Bin edges are estimated from a sample of bins**2 rows, or this many if larger. The trees are fitted on all rows.
MIN_BINNING_SAMPLE_ROWS = 10_000


def _sample_for_binning(df: DataFrame, fraction: float) -> DataFrame:
    """Sample the same rows that MLlib's trees use to find bin edges. ``DataFrame.sample`` would draw different rows."""
    spark = df.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _equal_frequency_edges(
    weights: dict[float, float], total_weight: float, bins: int
) -> list[float]:
    """Return equal-frequency bin edges from the ``weights`` of non-zero values. Zero gets the remaining weight."""
    zero_weight = total_weight - sum(weights.values())
    sorted_weights = sorted(
        (
            weights | {0.0: zero_weight}
            if zero_weight > total_weight * 1e-12
            else weights
        ).items()
    )
    edges = []
    cum_weight = 0.0
    target_weight = total_weight / bins
    for (value, weight), (next_value, next_weight) in pairwise(sorted_weights):
        cum_weight += weight
        if len(sorted_weights) <= bins or abs(cum_weight - target_weight) < abs(
            cum_weight + next_weight - target_weight
        ):
            edges.append((value + next_value) / 2)
            target_weight += total_weight / bins
    return edges


def _compute_bin_edges(
    counts_df: DataFrame, features: Sequence[str], bins: int
) -> BinEdges:
    weighted_df = counts_df.select(
        *features, explode(array("negatives", "positives")).alias("weight")
    ).where("weight > 0")
    num_rows, total_weight = weighted_df.agg(count("*"), F.sum("weight")).first()
    bins = min(bins, num_rows)
    fraction = min(max(bins**2, MIN_BINNING_SAMPLE_ROWS) / num_rows, 1.0)
    values_df = _sample_for_binning(weighted_df, fraction).select(
        "weight", posexplode(array(*features)).alias("feature", "value")
    )
    weights = [{} for _ in features]
    for feature, value, weight in (
        values_df.where("value <> 0")
        .groupBy("feature", "value")
        .sum("weight")
        .collect()
    ):
        weights[feature][float(value)] = weight
    return [
        _equal_frequency_edges(feature_weights, fraction * total_weight, bins)
        for feature_weights in weights
    ]


def _build_binned_blocks(
    counts_df: DataFrame, features: Sequence[str], edges: BinEdges
) -> RDD:
    """Bin the rows of ``counts_df`` and pack them into blocks, coalesced to one partition per core."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            negatives, positives, *values = np.array(
                [col.to_numpy(zero_copy_only=False) for col in batch], float
            )
            if not np.isfinite(values).all():
                raise ValueError("The features of the pooled model must be finite.")
            binned = np.array(list(map(bins_of, edges, values)))
            block = (
                binned,
                positives + negatives,
                positives - negatives,
                np.zeros(len(batch)),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    blocks_df = counts_df.select("negatives", "positives", *features).mapInArrow(
        pack_batches, "block binary"
    )
    return blocks_df.coalesce(
        counts_df.sparkSession.sparkContext.defaultParallelism
    ).rdd.map(lambda row: pickle.loads(row[0]))


def _to_pipeline_model(
    trees: Sequence[Tree], features: Sequence[str], edges: BinEdges
) -> PipelineModel:
    """Compile the trees to a SQL-based pipeline that adds a ``probability`` vector, like MLlib's classifiers."""

    def tree_to_sql(tree: Tree) -> str:
        exprs = [f"{value}D" for value in tree.values.tolist()]
        for leaf, feature, split_bin in reversed(tree.splits):
            right_expr = exprs.pop()
            exprs[leaf] = (
                f"if(`{features[feature]}` <= {edges[feature][split_bin]}D, {exprs[leaf]}, {right_expr})"
            )
        return exprs[0]

    margin_expr = f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, step) -> total + step)"
    closed_query = (
        f"SELECT *, 1 / (1 + exp(2 * {margin_expr})) AS _closed FROM __THIS__"
    )
    scorer = SQLTransformer(
        statement=f"SELECT *, 1 - _closed AS _open FROM ({closed_query})"
    )
    return PipelineModel(
        [
            scorer,
            VectorAssembler(inputCols=["_closed", "_open"], outputCol="probability"),
        ]
    )


def fit_pooled(
    train_df: DataFrame,
    params: BoostingParams = DEFAULT_PARAMS,
    features: Sequence[str] = FEATURES,
    bins: int = MAX_BINS,
) -> PipelineModel | None:
    """Fit one model on all of ``train_df`` with balanced class weights. Returns None if there are no rows.

    Only ``trees``, ``depth`` and ``learning_rate`` are used from ``params``. Rows with identical features, such as
    those of trails that share a station, are aggregated into one row with a weight for each class.
    """
    if (
        bins < 2
        or params.trees < 1
        or params.depth < 0
        or not 0 < params.learning_rate <= 1
    ):
        raise ValueError(
            "Boosting needs two bins, a tree, a depth from 0 and a learning rate above 0 and up to 1."
        )
    counts_df = train_df.groupBy(*features).agg(*class_counts())
    counts_df = materialise(
        repartition_for_compute(counts_df, *features).sortWithinPartitions(*features)
    )
    totals_df = counts_df.agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )
    weight, positives = totals_df.select(positive_class_weight(), "positives").first()
    if positives is None:
        return None
    counts_df = counts_df.withColumn("positives", weight * F.col("positives"))
    edges = _compute_bin_edges(counts_df, features, bins)
    trees = fit_boosted_trees(
        _build_binned_blocks(counts_df, features, edges), edges, params
    )
    return _to_pipeline_model(trees, features, edges)


def score_pooled(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted probability as ``chance``, without a shuffle. Returns no rows if ``model`` is None."""
    if model is None:
        return df.limit(0).withColumn("chance", lit(None).cast("double"))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("chance")
    )
