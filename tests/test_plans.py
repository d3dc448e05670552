"""Test physical plan and runtime properties that matter on a cluster but do not affect results on small data."""

import re
from types import SimpleNamespace

import pytest

from mudcast import runtime
from mudcast.defaults import RUN_DATE
from mudcast.operators.status import daily_status, valid_updates
from mudcast.plans import features, predictions, status, stored_models
from mudcast.schemas import SCHEMAS
from tests.helpers import to_multiset, day


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def steps(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}$", plan_text, re.MULTILINE))


def test_daily_status_pushes_down_filters_and_applies_group_limit_before_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(daily_status(status.read_valid_updates(spark, sample_dir)))
    assert "In(status" in plan_text and "note" not in plan_text
    assert "row_number(), 1, Partial" in plan_text and steps(plan_text, "Window") == 1


def test_daily_status_ranks_compactly_encoded_updates(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        "mudcast.operators.status.last_posts", lambda df: captured_dfs.append(df) or df
    )
    updates_df = spark.createDataFrame(
        [(7, "2023-01-01T08:00", "A", "closed", "Mud")], SCHEMAS["status_updates"]
    )
    assert to_multiset(daily_status(valid_updates(updates_df))) == {
        ("A", day(1), "closed"): 1
    }
    assert captured_dfs[0].first().asDict() == {
        "trail": "A",
        "day": day(1),
        "posted": "T08:00",
        "update_id": 7,
        "status": 4,
    }


def test_daily_status_is_already_sorted_by_trail_and_day_within_partitions(
    spark, awkward_dir, plan
):
    daily_df = daily_status(status.read_valid_updates(spark, awkward_dir))
    assert steps(plan(daily_df.sortWithinPartitions("trail", "day")), "Sort") == steps(
        plan(daily_df), "Sort"
    )


def test_labelled_days_scan_updates_only_to_build_daily_status(spark, sample_dir, plan):
    plan_text = plan(features.build_labelled_days(spark, sample_dir))
    assert "status_updates" not in plan_text and "status_updates" not in plan(
        status.status_panel(spark, sample_dir)
    )
    assert (
        "EqualTo(station,WX0000000)" in plan_text
        and "LessThan(obs_date,2023-03-17)" in plan_text
        and "tmin" not in plan_text
    )
    assert (
        steps(plan_text, "Window") == 2
    ), "the next post, and all weather windows together"


def test_home_station_join_avoids_broadcast_and_cartesian_product(
    spark, sample_dir, plan
):
    plan_text = plan(features.build_home_station_labelled_days(spark, sample_dir))
    assert "Broadcast" not in plan_text
    assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text


def test_home_station_weather_is_shuffled_once_for_features_and_once_for_trail_join(
    spark, awkward_dir, plan
):
    plan_text = plan(
        features.build_home_station_labelled_days(spark, awkward_dir, any_order=True)
    )
    assert "Broadcast" not in plan_text and "Cartesian" not in plan_text
    shuffles = [
        node for node in plan_text.split("\n\n") if re.match(r"\(\d+\) Exchange", node)
    ]
    assert sum("tmax" in node for node in shuffles) == 2
    assert sum("month" in node for node in shuffles) == 2


def test_scoring_days_filter_responses_by_run_date_and_parse_each_once(
    spark, sample_dir, plan
):
    plan_text = plan(features.build_scoring_days(spark, sample_dir, [RUN_DATE]))
    assert (
        plan_text.count("EqualTo(run_date,2023-04-30)")
        == plan_text.count("from_json(")
        == 2
    )
    assert not any(
        "payload" in node
        for node in plan_text.split("\n\n")
        if re.match(r"\(\d+\) Exchange", node)
    )


def test_best_trails_per_day_pushes_down_date_filter(spark, sample_dir, plan):
    plan_text = plan(predictions.best_trails_per_day(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(forecast_date,2023-04-29)" in plan_text
        and "row_number(), 15, Partial" in plan_text
    )


def test_models_are_never_broadcast(spark, sample_dir, plan):
    assert "Broadcast" not in plan(stored_models.forecast_reasons(spark, sample_dir))


def make_session_stub(master, checkpoint_dir):
    sc = SimpleNamespace(master=master, folder=None)
    sc.getCheckpointDir = lambda: sc.folder
    sc.setCheckpointDir = lambda path: setattr(sc, "folder", path)
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_session_stub("yarn", "hdfs:///shared/")
    assert runtime.new_output_path(session).startswith("hdfs:///shared/mudcast-")
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_session_stub("local[2]", None)
    assert runtime.get_shared_dir(local_session) == runtime.get_shared_dir(
        local_session
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session_stub("yarn", None))
