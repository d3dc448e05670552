"""End-to-end tests for the daily run: reruns, interruptions, retraining and the CLI."""

from pathlib import Path

import pytest

from mudcast.__main__ import main
from mudcast.defaults import FEATURES
from mudcast.plans import features
from mudcast.plans.daily_sql import DAILY_RUN
from mudcast.plans.status_sql import STATUS_INGEST
from mudcast.plans.stored_models_sql import SCORE_FORECASTS
from mudcast.sources.board_export import BoardExport
from mudcast.sources.store import Store
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import to_multiset, collect_column, day

RAW_INPUTS = ("status_updates", "station_days", "forecast_replies", "summary_replies")


def get_stage_outcomes(store):
    entries = (
        store.run_log.read().where("outcome <> 'started'").orderBy("entry_no").collect()
    )
    return [f"{entry.stage} {entry.outcome}" for entry in entries]


def expected_log_row_count(data_dir):
    return len(run_sql("FROM prediction_log", data_dir)) + len(
        run_sql(SCORE_FORECASTS, data_dir)
    )


def test_cli_runs_stages_individually(spark, awkward_dir, out_dir, capsys):
    for command in ("prepare", "predict", "publish"):
        main(
            [
                command,
                "--data-dir",
                awkward_dir,
                "--out-dir",
                out_dir,
                "--run-ts",
                "2023-04-30T06:30",
            ],
            spark,
        )
    published_df = spark.read.parquet(capsys.readouterr().out.splitlines()[-1])
    assert_same_rows(
        published_df.drop("row_no", "column_no"), run_sql(DAILY_RUN, awkward_dir)
    )


def test_cli_accepts_feature_station_name_and_export_options(
    spark, awkward_dir, out_dir
):
    feature_sets = [["awnd", "prcp_2d"], ["pc1_5d", "prcp"]]
    exported_trails = ["ridge", "Quillfern Hollow"]
    options = [
        "--retrain",
        "--candidates",
        "2",
        "--station-name",
        "TWIN",
        "--regional-boards",
        "--export",
        *exported_trails,
    ]
    options += [
        "--features",
        *feature_sets[0],
        "--features",
        *feature_sets[1],
        "--history-csv",
        "--attributions-csv",
    ]
    main(
        [
            "daily",
            "--data-dir",
            awkward_dir,
            "--out-dir",
            out_dir,
            "--run-ts",
            "2023-04-30T06:30",
            *options,
        ],
        spark,
    )

    store = Store(spark, out_dir)
    expected_training_df = features.select_station_and_label(
        spark, awkward_dir, station_name="TWIN"
    )
    assert set(collect_column(expected_training_df, "station")) == {"WX1", "WX2"}
    assert to_multiset(store.training.read()) == to_multiset(
        expected_training_df.select(store.training.read().columns)
    )
    models = (
        store.models.read()
        .join(store.table("reports/chosen_features").read(), "trail")
        .collect()
    )
    assert models and all(
        model.features == model.feature_set.split() in feature_sets for model in models
    )
    assert "unusable_model" not in collect_column(
        store.csv("reports/skipped_trails").read(), "reason"
    )
    board_df = store.board.read().select("day", "trail", "percent").dropna()
    assert to_multiset(
        BoardExport(spark, store.path("published/board")).read()
    ) == to_multiset(board_df.where(board_df.trail.isin(exported_trails)))
    assert to_multiset(
        store.regional_boards.read().select(board_df.columns).dropna()
    ) == to_multiset(board_df)
    history_csv_exprs = (
        "nullif(forecast_date, '')",
        "trail",
        "nanvl(chance, NULL)",
        "band",
        "run_ts",
        "run_date",
    )
    assert to_multiset(store.prediction_history.read()) == to_multiset(
        store.prediction_log.read().selectExpr(*history_csv_exprs)
    )
    attributions_df = store.csv("published/attributions").read()
    assert attributions_df.columns == [
        "trail",
        "day",
        "base",
        *feature_sets[0],
        *feature_sets[1],
    ]
    unpivoted_df = attributions_df.unpivot(
        attributions_df.columns[:3], None, "feature", "attribution"
    ).dropna(subset="attribution")
    assert to_multiset(unpivoted_df) == to_multiset(
        store.table("reports/attributions").read().select(unpivoted_df.columns)
    )
