"""Model training tests: holdout accuracy, absence of data leakage, and reproducibility."""

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, explode, lit, sequence

from mudcast.defaults import FEATURES, RUN_DATE
from mudcast.models import fitting, pooled
from mudcast.models.boosting import BoostingParams
from mudcast.models.fitting import TrainingSet, fit_models
from mudcast.models.scoring import score
from mudcast.operators.components import with_components
from mudcast.operators.sampling import with_split
from mudcast.plans import stored_models_sql, training
from mudcast.plans.datasets_sql import SPLIT_DAYS
from mudcast.plans.features import build_scoring_days
from mudcast.plans.features_sql import SCORING_TABLE, TRAINING_TABLE
from mudcast.schemas import SETTING_TYPE
from mudcast.sources.inputs import read_input
from mudcast.sources.store import Store
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import pairwise_auc, to_multiset, collect_column, day, mean_log_loss

TRAINABLE_TRAILS_SQL = f"""
SELECT trail FROM ({SPLIT_DAYS}) WHERE split = 'train' GROUP BY trail HAVING least(sum(target), sum(1 - target)) >= 5
"""


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data for three trails: one closes in rain, one in cold, and one too rarely to fit a model."""
    rng = np.random.default_rng(5)
    records = []
    for n in range(1, 701):
        feature_values = rng.random(4).round(2).tolist()
        targets = {
            "Clay": feature_values[0] < 0.4,
            "Alpine": feature_values[3] > 0.6,
            "Gravel": n > 4,
        }
        records += [
            (day(n), trail, int(target), *feature_values)
            for trail, target in targets.items()
        ]
    return spark.createDataFrame(records, Store(spark).training.schema)


def test_each_trail_model_learns_its_own_closure_rule(planted):
    split_df = with_split(planted)
    models_df = fit_models(TrainingSet.of(split_df.where("split = 'train'")))
    scored_pdf = score(split_df.where("split = 'test'"), models_df).toPandas()
    assert set(scored_pdf.trail) == {"Clay", "Alpine"}
    assert ((scored_pdf.chance > 0.5) == scored_pdf.target).groupby(
        scored_pdf.trail
    ).mean().min() > 0.95


def test_trails_in_the_same_task_use_their_own_rows_and_hyperparameters(spark, planted):
    replicated_df = planted.where("trail <> 'Gravel'").withColumn(
        "copy", explode(sequence(lit(1), lit(150)))
    )
    training_set = TrainingSet.of(
        replicated_df.withColumn("trail", concat_ws(" ", "trail", "copy"))
    )
    params_by_trail = {
        f"{name} {copy}": BoostingParams(trees=1 + copy % 3, depth=1 + copy % 2)
        for name in ("Clay", "Alpine")
        for copy in range(1, 151)
    }
    params_df = spark.createDataFrame(
        list(params_by_trail.items()), f"trail string, setting {SETTING_TYPE}"
    )
    models = fit_models(training_set, params_df).collect()
    assert {
        model.trail: BoostingParams(*model.setting) for model in models
    } == params_by_trail
    for model in models:
        assert model.nodes[-1].tree + 1 == model.setting.trees
        assert model.features[model.nodes[0].feature] == (
            "prcp" if model.trail.startswith("Clay") else "tmax_5d"
        )


def test_trail_models_are_accurate_on_held_out_days(spark, sample_dir):
    trail_pdfs = [
        pdf
        for _, pdf in training.fit_trail_models(spark, sample_dir)
        .toPandas()
        .groupby("trail")
    ]
    assert (
        np.nanmean([pairwise_auc(pdf.target, pdf.chance) for pdf in trail_pdfs]) >= 0.78
    )
    assert (
        np.mean([mean_log_loss(pdf.target, pdf.chance) for pdf in trail_pdfs]) <= 0.55
    )


def test_fits_models_only_for_trails_with_enough_samples_per_class(
    spark, awkward_dir, out_dir
):
    scored_df = training.fit_trail_models(spark, awkward_dir, out_dir=out_dir)
    holdout_sql = f"SELECT trail, day, split, target FROM ({SPLIT_DAYS}) WHERE split <> 'train' AND trail IN ({TRAINABLE_TRAILS_SQL})"
    assert_same_rows(
        scored_df.where("chance > 0 AND chance < 1").drop("chance"),
        run_sql(holdout_sql, awkward_dir),
    )
    store = Store(spark, out_dir)
    skipped_trails = run_sql(
        f"SELECT trail FROM ({SPLIT_DAYS}) EXCEPT {TRAINABLE_TRAILS_SQL}", awkward_dir
    )
    assert_same_rows(
        store.csv("reports/trails_without_model", "trail string").read(), skipped_trails
    )
    saved_model = store.models.read().first()
    assert (tuple(saved_model.features), BoostingParams(*saved_model.setting)) == (
        FEATURES,
        BoostingParams(100, 3, 10, 0.05, 2, 1),
    )


def test_pooled_model_learns_rain_threshold_and_scores_identically_after_reload(
    spark, planted, out_dir
):
    train_df = planted.withColumn("target", (col("prcp") < 0.5).cast("int"))
    model = pooled.fit_pooled(train_df, BoostingParams(trees=5))
    model_store = Store(spark, out_dir).pooled_model
    scored_df = pooled.score_pooled(train_df, model)
    assert scored_df.where("(chance > 0.5) <> (target = 1)").isEmpty()
    model_store.save(model)
    assert to_multiset(
        pooled.score_pooled(train_df, model_store.load())
    ) == to_multiset(scored_df)


def test_pooled_model_uses_balanced_class_weights(spark):
    sample_counts = {(0.0, 1): 8, (0.0, 0): 1, (1.0, 1): 2, (1.0, 0): 1}
    records = [sample for sample, count in sample_counts.items() for _ in range(count)]
    df = spark.createDataFrame(records, "prcp double, target int")
    chances = collect_column(
        pooled.score_pooled(
            df, pooled.fit_pooled(df, BoostingParams(trees=1), ["prcp"])
        ),
        "chance",
        "prcp",
    )
    # Open days have weight 0.2. Each leaf of the first tree gives a margin of twice its weighted mean label (1 or -1).
    margins = 2 * np.array([(1.6 - 1) / (1.6 + 1), (0.4 - 1) / (0.4 + 1)])
    assert [chances[0], chances[-1]] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_pooled_model_is_accurate_and_trail_agnostic(spark, sample_dir):
    scored_pdf = training.fit_pooled_model(spark, sample_dir).toPandas()
    assert (
        set(scored_pdf.split) == {"validation", "test"}
        and scored_pdf.chance.between(0, 1, inclusive="neither").all()
    )
    assert pairwise_auc(scored_pdf.target, scored_pdf.chance) >= 0.72
    assert mean_log_loss(scored_pdf.target, scored_pdf.chance) <= 0.62
    home_stations = run_sql(
        "SELECT trail, min(station) AS station FROM trail_locations GROUP BY trail",
        sample_dir,
    )
    assert (
        scored_pdf.merge(home_stations.to_pandas())
        .groupby(["station", "day"])
        .chance.nunique()
        .max()
        == 1
    )


def test_falls_back_to_pooled_model_only_for_trails_without_a_model(
    spark, awkward_dir, out_dir
):
    train_df = spark.createDataFrame([(0.0, 1), (1.0, 0)], "prcp double, target int")
    Store(spark, out_dir).pooled_model.save(
        pooled.fit_pooled(train_df, BoostingParams(trees=1), ["prcp"])
    )
    scored_df = training.score_with_fallback(spark, awkward_dir, out_dir=out_dir)
    assert_same_rows(
        scored_df.select("trail", "day"),
        run_sql(f"SELECT trail, day FROM ({SCORING_TABLE})", awkward_dir),
    )
    per_trail_scores_df = scored_df.where("model = 'own'").drop("model")
    assert_same_rows(
        per_trail_scores_df, run_sql(stored_models_sql.SCORE_FORECASTS, awkward_dir)
    )
    expected_sql = f"""
    SELECT trail, day, 1 / (1 + exp(CASE WHEN prcp <= 0.5 THEN -2 ELSE 2 END)) AS chance
    FROM ({SCORING_TABLE}) WHERE trail IN ('ridge', 'RIDGE', '￮ Loop')
    """
    assert_same_rows(
        scored_df.where("model = 'pooled'").drop("model", "band"),
        run_sql(expected_sql, awkward_dir),
    )


@pytest.mark.parametrize(
    ("inputs", "least_auc"), [("sample_dir", 0.72), ("awkward_dir", 0.5)]
)
def test_time_holdout_evaluates_on_later_days_after_a_gap(
    spark, request, inputs, least_auc
):
    data_dir = request.getfixturevalue(inputs)
    start = training.HOLDOUT_START_DATE if inputs == "sample_dir" else day(55)
    report = training.time_holdout_models(spark, data_dir, holdout_from=start).toArrow()
    counts_sql = f"""
    SELECT trail, count(*) FILTER (day < '{start}') AS train_rows, count(*) FILTER (day - 4 >= '{start}') AS test_rows
    FROM ({TRAINING_TABLE}) GROUP BY trail
    HAVING test_rows > 0 AND sum(target) FILTER (day < '{start}') BETWEEN 5 AND train_rows - 5
    """
    assert_same_rows(
        report.select(["trail", "train_rows", "test_rows"]),
        run_sql(counts_sql, data_dir),
    )
    assert report.to_pandas().auc.mean() >= least_auc


def test_feature_sets_are_compared_on_the_same_rows(spark, sample_dir):
    report_pdf = training.feature_set_comparison(spark, sample_dir).toPandas()
    losses = report_pdf.pivot(index="trail", columns="feature_set", values="log_loss")
    assert (
        list(losses) == ["components", "current", "wide"]
        and losses.mean().max() <= 0.55
    )
    assert (
        report_pdf[report_pdf.best].set_index("trail").feature_set.to_dict()
        == losses.idxmin(axis=1).to_dict()
    )
    assert len(
        report_pdf[["trail", "train_rows", "validation_rows"]].drop_duplicates()
    ) == len(losses)
    validation_pdf = (
        training.fit_trail_models(spark, sample_dir)
        .where("split = 'validation'")
        .toPandas()
    )
    expected_losses = {
        trail: mean_log_loss(pdf.target, pdf.chance)
        for trail, pdf in validation_pdf.groupby("trail")
    }
    assert losses.current.to_dict() == pytest.approx(expected_losses)


def test_predictions_use_stored_model_with_best_feature_set_per_trail(
    spark, sample_dir, out_dir
):
    logged_df = training.select_features_and_predict(spark, sample_dir, out_dir=out_dir)
    store = Store(spark, out_dir)
    best_df = (
        training.feature_set_comparison(spark, sample_dir)
        .where("best")
        .join(logged_df, "trail", "left_semi")
    )
    selection_cols = ["trail", "feature_set", "log_loss"]
    assert to_multiset(logged_df.select(selection_cols).distinct()) == to_multiset(
        best_df.select(selection_cols)
    )
    for model in store.models.read().join(best_df, "trail").collect():
        assert tuple(model.features) == training.FEATURE_SETS[model.feature_set]
    features_df = with_components(
        build_scoring_days(spark, sample_dir, [RUN_DATE]),
        store.models.manifest().loadings,
    )
    rescored_df = score(
        features_df,
        store.models.read(),
        training.get_all_features(training.FEATURE_SETS),
    ).cache()
    assert_same_rows(
        logged_df.select("trail", "day", "chance"),
        rescored_df.select("trail", "day", "chance").toArrow(),
    )
    assert rescored_df.corr("chance", "prcp_3d") < -0.3
    assert to_multiset(
        training.select_features_and_predict(spark, sample_dir, out_dir=out_dir)
    ) == to_multiset(logged_df)
    assert len(store.models.loads()) == len(store.prediction_log.loads()) == 1


def test_promotes_model_only_if_better_or_no_usable_model_is_stored(
    spark, awkward_dir, out_dir
):
    report_df = training.model_promotion(
        spark, awkward_dir, out_dir=out_dir, setting=BoostingParams(min_child_weight=1)
    ).cache()
    expected = run_sql(
        f"SELECT trail, log_loss AS loss FROM ({stored_models_sql.VALIDATION_LOG_LOSS})",
        awkward_dir,
    )
    assert_same_rows(
        report_df.selectExpr("trail", "stored_loss AS loss").dropna(), expected
    )
    previous_models = {
        model.trail: model
        for model in read_input(spark, awkward_dir, "trail_models").collect()
    }
    current_models = (
        Store(spark, out_dir).models.read().join(report_df, "trail").collect()
    )
    assert len(current_models) == report_df.count() and {
        row.promoted for row in current_models
    } == {True, False}
    for row in current_models:
        has_usable_model = row.has_stored and set(
            previous_models[row.trail].features
        ) <= set(FEATURES)
        assert row.promoted == (
            row.has_new and (not has_usable_model or row.stored_loss > row.new_loss)
        )
        assert row.final_loss == pytest.approx(
            row.new_loss if row.promoted else row.stored_loss
        )
        assert (
            row.setting is not None
            if row.promoted
            else row.nodes == previous_models[row.trail].nodes
        )


@pytest.mark.parametrize(("stations", "blocks"), [(1, [40]), (40, 8 * [5])])
def test_large_training_blocks_require_shared_weather_and_do_not_change_models(
    spark, monkeypatch, tmp_path, stations, blocks
):
    weather = np.random.default_rng(6).random((stations, 120, 4)).round(3).tolist()
    records = [
        (
            day(n),
            str(trail),
            int(feature_values[0] < feature_values[3] + trail / 200),
            *feature_values,
        )
        for trail in range(40)
        for n, feature_values in enumerate(weather[trail % stations])
    ]
    training_set = TrainingSet.of(
        spark.createDataFrame(records, Store(spark).training.schema)
    )
    training_set = training_set._replace(trails=training_set.trails.coalesce(1))
    params = BoostingParams(5, 3, 3)
    original_fit_nodes = fitting.fit_nodes

    def get_all_cuts(rows, counts, weight, settings):
        return rows.cuts

    def spy_fit_nodes(rows, counts, weight, settings):
        with open(tmp_path / "blocks", "a") as sizes_file:
            print(len(settings), file=sizes_file)
        return original_fit_nodes(rows, counts, weight, settings)

    with monkeypatch.context() as patch:
        patch.setattr(fitting, "fit_nodes", spy_fit_nodes)
        batched_models = sorted(fit_models(training_set, params).collect())
    assert list(map(int, (tmp_path / "blocks").read_text().split())) == blocks
    monkeypatch.setattr(fitting, "TRAILS_PER_BLOCK", 1)
    monkeypatch.setattr(fitting, "usable_cuts", get_all_cuts)
    assert sorted(fit_models(training_set, params).collect()) == batched_models


def test_feature_set_ranking_window_excludes_tree_nodes(planted, capsys):
    feature_sets = {"rain": ["prcp"], "warmth": ["tmax_5d"]}
    comparison_df = training.compare_feature_sets(
        TrainingSet.of(planted), planted, feature_sets, BoostingParams(trees=3)
    )
    comparison_df.explain("formatted")
    window_operators = [
        operator
        for operator in capsys.readouterr().out.split("\n\n")
        if ") Window\n" in operator
    ]
    assert window_operators and not any(
        "nodes" in operator for operator in window_operators
    )
    best_df = comparison_df.where("best").select(
        "trail", "feature_set", col("features")[0]
    )
    assert sorted(best_df.collect()) == [
        ("Alpine", "warmth", "tmax_5d"),
        ("Clay", "rain", "prcp"),
    ]
