"""Test approximate and nondeterministic jobs against exact NumPy and pandas implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from mudcast.defaults import FEATURES
from mudcast.functions.labels import RainLimits
from mudcast.operators import components
from mudcast.operators.features import LabellingConfig
from mudcast.operators.sampling import with_folds
from mudcast.plans import features, features_sql, predictions, status
from mudcast.plans.predictions_sql import UPCOMING_PREDICTIONS, OUTCOME_PAIRS
from mudcast.plans.status_sql import EXACT_CLOSED_TRAILS
from mudcast.sources.store import Store
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import to_multiset, collect_column, day, append_input_files


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_training_table_respects_labelling_config(spark, awkward_dir):
    labelling = LabellingConfig("WX2", date(2023, 2, 10), RainLimits(0.4, 0.7, 0.9))
    sql = features_sql.TRAINING_TABLE
    overrides = {
        "WX0000000": "WX2",
        "2023-03-17": "2023-02-10",
        ">= 0.5": ">= 0.4",
        "1.25": "0.7",
        "2.25": "0.9",
    }
    for default, value in overrides.items():
        sql = sql.replace(default, value)
    assert_same_rows(
        features.training_table(spark, awkward_dir, labelling=labelling),
        run_sql(sql, awkward_dir),
    )


def test_folds_are_shuffled_and_independent_of_other_trails(spark):
    records = [(trail, day(i), 1) for trail in "AB" for i in range(1, 101)]
    df = spark.createDataFrame(records, "trail string, day date, target int")
    single_trail_df = with_folds(df.where("trail = 'A'"))
    assert to_multiset(single_trail_df) == to_multiset(
        with_folds(df.repartition(5)).where("trail = 'A'")
    )
    fold_diffs = np.diff(collect_column(single_trail_df, "fold", "day")) % 5
    assert np.bincount(fold_diffs).max() < 40


def test_constant_columns_do_not_contribute_to_principal_components(spark):
    df = spark.createDataFrame(
        [(0.1, 0.0, 4.0), (0.1, 2.0, 0.0)] * 7, "flat double, x double, y double"
    )
    loadings = components.fit_components(
        df, {"mixed": ["flat", "x", "y"], "none": ["flat"]}
    )
    assert [entry.loading for entry in loadings] == pytest.approx(
        [0, 0.5**0.5, -(0.5**0.5), 1]
    )
    assert [entry.explained_ratio for entry in loadings] == pytest.approx(
        [1, 1, 1, None]
    )
    reloaded = components.loading_table(spark, loadings).collect()
    scored_df = components.with_components(df.distinct(), reloaded)
    assert collect_column(scored_df, "mixed", "x") == pytest.approx([-(2**0.5), 2**0.5])
    assert collect_column(scored_df, "none") == [0, 0]


def test_approx_closed_trails_is_exact_at_low_cardinality(spark, data_dir):
    assert_same_rows(
        status.approx_closed_trails(spark, data_dir),
        run_sql(EXACT_CLOSED_TRAILS, data_dir),
    )


def test_approx_closed_trails_is_within_five_percent_at_high_cardinality(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    day_trail_pairs = zip(
        rng.choice([1, 2, 3, 15], 40_000).tolist(), rng.integers(0, 30_000, 40_000)
    )
    updates = [
        (i, str(day(day_num)), f"Trail {trail}", "closed", None)
        for i, (day_num, trail) in enumerate(day_trail_pairs)
    ]
    data_dir = append_input_files(tmp_path, status_updates=updates)
    expected = run_sql(f"{EXACT_CLOSED_TRAILS} ORDER BY 1", data_dir).to_pydict()
    actual = (
        status.approx_closed_trails(spark, data_dir)
        .orderBy("day")
        .toArrow()
        .to_pydict()
    )
    assert actual["closed_updates"] == expected["closed_updates"]
    assert actual["closed_trails"] == pytest.approx(expected["closed_trails"], rel=0.05)


def log_odds(probability):
    clipped = np.clip(probability, 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


def test_recalibration_minimises_regularised_loss(spark, data_dir):
    pairs_by_trail = run_sql(OUTCOME_PAIRS, data_dir).to_pandas().groupby("trail")
    corrections = predictions.chance_recalibration(spark, data_dir).collect()
    assert {
        fit.trail: fit.pairs for fit in corrections
    } == pairs_by_trail.size().to_dict()
    for fit in corrections:
        trail_pdf = pairs_by_trail.get_group(fit.trail)
        raw_logits = log_odds(trail_pdf.chance)
        sign = 1 - 2 * trail_pdf.target
        calibrated_logits = fit.intercept + fit.slope * raw_logits
        residuals = 1 / (1 + np.exp(-calibrated_logits)) - trail_pdf.target
        # The L2 penalty has curvature 1, so the gradient norm bounds the distance to the minimum.
        assert (
            np.hypot(
                residuals.sum() + fit.intercept, residuals @ raw_logits + fit.slope - 1
            )
            < 1e-4
        )
        assert fit.loss_before == pytest.approx(
            np.logaddexp(0, sign * raw_logits).mean()
        )
        assert fit.loss_after == pytest.approx(
            np.logaddexp(0, sign * calibrated_logits).mean()
        )
        assert fit.loss_after <= fit.loss_before


def test_recalibration_corrects_confidently_wrong_predictions(spark, tmp_path):
    log_entries = [("A", str(day(i)), 1.0, pd.Timestamp(day(1))) for i in range(1, 200)]
    updates = [(i, str(day(i)), "A", "closed", None) for i in (1, 200)]
    data_dir = append_input_files(
        tmp_path, prediction_log=log_entries, status_updates=updates
    )
    (fit,) = predictions.chance_recalibration(spark, data_dir).collect()
    assert fit.loss_before > 13 and fit.loss_after < 0.01


def test_recalibrated_board_applies_per_trail_corrections(spark, awkward_dir, out_dir):
    board_df = predictions.recalibrated_board(spark, awkward_dir, out_dir=out_dir)
    upcoming = run_sql(
        f"SELECT trail, day, chance, band {UPCOMING_PREDICTIONS}", awkward_dir
    )
    assert_same_rows(board_df.select(upcoming.column_names), upcoming)
    pdf = board_df.join(
        Store(spark, out_dir).table("corrections").read(), "trail", "left"
    ).toPandas()
    assert set(pdf.trail[pdf.slope.isna()]) == {"Never Posted"}
    expected = (
        1 / (1 + np.exp(-pdf.intercept - pdf.slope * log_odds(pdf.chance)))
    ).fillna(pdf.chance)
    np.testing.assert_allclose(pdf.corrected_chance, expected)
    assert all((pdf.corrected_band == "ERROR") == pdf.chance.isna())
