"""Test that stored models determine which features are prepared and are versioned with their PCA loadings."""

import math
from datetime import datetime

import pytest

from mudcast.defaults import FEATURES
from mudcast.operators.components import Loading
from mudcast.plans import training
from mudcast.sources.inputs import read_input
from mudcast.sources.model_store import Manifest
from mudcast.sources.store import Store
from mudcast.streaming.predictions import stream_scoring
from tests.helpers import (
    collect_column,
    append_input_files,
    make_input_table,
    make_leaf_node,
    make_split_node,
    stopped_before_marking,
)

RAW_INPUTS = ("status_updates", "station_days", "forecast_replies", "summary_replies")
NOON_TS = datetime(2023, 4, 30, 12)


def make_stump_model(trail, features, threshold):
    """Build a decision stump with log-odds 1 if its last feature is below the threshold and -1 otherwise."""
    split = make_split_node(0, 0, len(features) - 1, threshold, 1, 2, 1.0, 2.0)
    return (
        trail,
        features,
        0.0,
        [split, make_leaf_node(0, 1, 1.0, 1.0), make_leaf_node(0, 2, -1.0, 1.0)],
    )


@pytest.fixture
def models_of(spark):
    return lambda *models: spark.createDataFrame(
        make_input_table("trail_models", models)
    )


@pytest.fixture
def raw_dir(spark, awkward_dir, tmp_path):
    return append_input_files(
        tmp_path / "raw",
        **{name: read_input(spark, awkward_dir, name).toArrow() for name in RAW_INPUTS}
    )


def test_save_updates_models_loadings_and_features_atomically(
    spark, out_dir, models_of
):
    model_store = Store(spark, out_dir).models
    old_loadings, new_loadings = (
        [Loading("pc1_5d", "tmax_5d", mean, 2.0, 1.0, None)]
        for mean in (0.1 + 0.2, 50.0)
    )
    v1 = model_store.save(
        models_of(
            make_stump_model("A", ["pc1_5d"], 0.0),
            make_stump_model("B", ["awnd", "pc1_1d"], 0.0),
        ),
        old_loadings,
    )
    assert v1.manifest == Manifest((*FEATURES, "pc1_5d"), old_loadings)
    with stopped_before_marking("models"):
        model_store.save(
            models_of(make_stump_model("C", ["tmax_2d"], 0.0)), new_loadings
        )
    assert (
        collect_column(model_store.current().table, "trail"),
        model_store.manifest(),
    ) == (["A", "B"], v1.manifest)
    v2 = model_store.save(
        models_of(make_stump_model("C", ["tmax_2d"], 0.0)), new_loadings
    )
    assert (collect_column(v2.table, "trail"), v2.manifest) == (
        ["C"],
        Manifest((*FEATURES, "tmax_2d"), new_loadings),
    )
    assert collect_column(v1.table, "trail") == ["A", "B"]
