"""Test that the pooled model matches MLlib's GBT probabilities using one pass over packed rows per tree level."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import array, col, posexplode

from mudcast.defaults import SEED
from mudcast.models import binned_boosting
from mudcast.models.boosting import BoostingParams
from mudcast.models.pooled import fit_pooled, score_pooled
from mudcast.operators.sampling import positive_class_weight, class_counts
from mudcast.runtime import materialise, repartition_for_compute
from mudcast.sources.store import Store
from tests.helpers import collect_column

FEATURE_NAMES = ["rain", "warmth"]


def generate_noisy_days(spark, num_rows):
    """Generate daily rows where rain is a floating-point sum, so nominally equal totals can differ in the last bit."""
    rng = np.random.default_rng(7)
    rain = (rng.integers(0, 5, (4, num_rows)) / 10).sum(axis=0)
    warmth = rng.normal(size=num_rows).round(3)
    target = (rng.random(num_rows) < 1 / (1 + np.exp(4 * rain - warmth - 4))).astype(
        int
    )
    return spark.createDataFrame(
        pa.table({"rain": rain, "warmth": warmth, "target": target})
    )


def fit_with_mllib(df, params, max_bins):
    pos_weight = df.agg(*class_counts()).select(positive_class_weight()).first()[0]
    counts_df = materialise(
        repartition_for_compute(
            df.groupBy(*FEATURE_NAMES).agg(*class_counts()), *FEATURE_NAMES
        ).sortWithinPartitions(*FEATURE_NAMES)
    )
    label_weights = posexplode(array("negatives", pos_weight * col("positives"))).alias(
        "label", "weight"
    )
    assembler = VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features")
    gbt = GBTClassifier(
        maxIter=params.trees, maxDepth=params.depth, stepSize=params.learning_rate
    )
    gbt.setParams(maxBins=max_bins, weightCol="weight", seed=SEED)
    weighted_df = assembler.transform(
        counts_df.select(*FEATURE_NAMES, label_weights).where("weight > 0")
    )
    return PipelineModel([assembler, gbt.fit(weighted_df)])


def predict_chances(df, model):
    return collect_column(score_pooled(df, model), "chance", *FEATURE_NAMES)


@pytest.mark.parametrize(
    ("count", "bins"), [(3_000, 256), (30_000, 64)], ids=["all rows", "drawn rows"]
)
def test_probabilities_match_mllib_with_exact_or_sampled_bin_edges(
    spark, monkeypatch, count, bins
):
    monkeypatch.setattr(binned_boosting, "TREES_PER_CACHE", 2)
    df = generate_noisy_days(spark, count)
    params = BoostingParams(trees=5, learning_rate=0.3)
    expected = predict_chances(df, fit_with_mllib(df, params, bins))
    np.testing.assert_allclose(
        predict_chances(df, fit_pooled(df, params, FEATURE_NAMES, bins)),
        expected,
        rtol=0,
        atol=1e-12,
    )


def test_split_on_duplicate_bin_edge_matches_saved_mllib_model(spark, out_dir):
    rng = np.random.default_rng(1)
    rain = rng.choice(
        [0.1, np.nextafter(0.75, 0), 0.75, np.nextafter(0.75, 1), 0.9, 1.0], 2_000
    )
    target = (rng.random(2_000) < np.where(rain < 0.75, 0.9, 0.2)).astype(int)
    df = spark.createDataFrame(
        pa.table({"rain": rain, "warmth": rng.random(2_000).round(1), "target": target})
    )
    params = BoostingParams(trees=3, depth=2)
    model_store = Store(spark, out_dir).pooled_model
    model_store.save(fit_with_mllib(df, params, 32))
    expected = predict_chances(df, model_store.load())
    np.testing.assert_allclose(
        predict_chances(df, fit_pooled(df, params, FEATURE_NAMES, 32)),
        expected,
        rtol=0,
        atol=1e-12,
    )


def test_each_tree_level_runs_in_one_stage_without_shuffle(spark):
    df = generate_noisy_days(spark, 500)
    sc = spark.sparkContext

    def count_stages(num_trees):
        job_group = f"pooled fit of {num_trees} trees"
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            fit_pooled(df, BoostingParams(trees=num_trees, depth=2), FEATURE_NAMES)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sum(
            len(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(job_group)
        )

    assert count_stages(4) - count_stages(1) == 3 * 2


def test_constant_features_predict_probability_of_one_half(spark):
    df = spark.createDataFrame(
        [(0.0, 5.0, target) for target in (0, 1, 1)], [*FEATURE_NAMES, "target"]
    )
    assert predict_chances(
        df, fit_pooled(df, BoostingParams(trees=2), FEATURE_NAMES)
    ) == pytest.approx(3 * [0.5])
