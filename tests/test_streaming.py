"""Every stream must end like its batch query, whatever the order, batching and restarts."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from mudcast.functions.dates import to_year_month
from mudcast.plans.features import scoring_backfill
from mudcast.plans.features_sql import SCORING_BACKFILL, TRAINING_TABLE
from mudcast.plans.predictions_sql import UPCOMING_PREDICTIONS
from mudcast.plans.status_sql import DAILY_STATUS, STATUS_INGEST
from mudcast.plans.weather_sql import VALIDATED_REPLIES
from mudcast.sources.inputs import read_input
from mudcast.sources.store import Store
from mudcast.streaming import predictions, results_sql, status, weather
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    to_multiset,
    collect_column,
    day,
    append_input_files,
    stopped_before_marking,
    unreadable,
)

REPLY_TABLE_NAMES = ["forecast_replies", "summary_replies"]

# Each job with its batch query, the inputs that it streams, and the last table that it writes in a batch.
STREAM_CASES = {
    status.stream_daily_status: (DAILY_STATUS, ["status_updates"], "daily_status"),
    status.stream_training_table: (
        TRAINING_TABLE,
        ["status_updates"],
        "training_table",
    ),
    weather.stream_weather_merge: (
        results_sql.MERGED_WEATHER,
        REPLY_TABLE_NAMES,
        "weather",
    ),
    weather.stream_rain_alerts: (results_sql.RAIN_ALERTS, ["station_days"], "alerts"),
    weather.stream_reply_health: (
        results_sql.REPLY_HEALTH,
        REPLY_TABLE_NAMES,
        "hourly_counts",
    ),
    predictions.stream_latest_predictions: (
        UPCOMING_PREDICTIONS,
        ["prediction_log"],
        "current",
    ),
    predictions.stream_live_log_loss: (
        results_sql.LIVE_LOG_LOSS,
        ["prediction_log", "status_updates"],
        "grades",
    ),
    predictions.stream_scoring: (
        results_sql.SCORED_RUNS,
        REPLY_TABLE_NAMES,
        "prediction_log",
    ),
}


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_one_batch_matches_the_batch_query(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(STREAM_CASES[job][0], sample_dir))


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_shuffled_repeated_and_interrupted_deliveries_change_nothing(
    spark, awkward_dir, tmp_path, out_dir, job
):
    sql, streamed, last_table = STREAM_CASES[job]
    data_dir = str(tmp_path / "inputs")
    for name in {"station_days", "trail_models"} - set(streamed):
        append_input_files(
            data_dir, **{name: pq.read_table(f"{awkward_dir}/{name}.parquet")}
        )

    def deliver_third(number):
        for name in streamed:
            table = pq.read_table(f"{awkward_dir}/{name}.parquet")
            append_input_files(
                data_dir,
                **{
                    name: table.take(
                        np.random.default_rng(6).permutation(len(table))[number::3]
                    )
                },
            )

    deliver_third(0)
    job(spark, data_dir, out_dir=out_dir)
    deliver_third(1)
    with stopped_before_marking(last_table):
        job(spark, data_dir, out_dir=out_dir)
    deliver_third(2)
    deliver_third(0)
    assert_same_rows(
        job(spark, data_dir, out_dir=out_dir, files_per_batch=1),
        run_sql(sql, awkward_dir),
    )


def test_invalid_updates_are_quarantined_once(spark, awkward_dir, out_dir):
    for _ in range(2):
        status.stream_daily_status(spark, awkward_dir, out_dir=out_dir)
    quarantined = (
        Store(spark, f"{out_dir}/streams/daily_status")
        .quarantine("status_updates")
        .read()
    )
    expected = run_sql(
        f"SELECT update_id, verdict FROM ({STATUS_INGEST}) WHERE verdict <> 'valid'",
        awkward_dir,
    )
    assert_same_rows(quarantined.select("update_id", "verdict"), expected)


def test_a_late_update_relabels_only_the_days_that_it_changes(spark, tmp_path, out_dir):
    readings = [
        ("WX0000000", "MAIN", day(number), 1.0, 0.3, 0.0, None, 1.0 * number, None)
        for number in range(1, 41)
    ]
    data_dir = append_input_files(tmp_path / "inputs", station_days=readings)
    table = Store(spark, f"{out_dir}/streams/training_table").merged(
        "training_table", None, to_year_month("day")
    )

    def rows_written_for(*posts):
        updates = [
            (10 * number + len(trail), str(day(number)), trail, name, None)
            for trail, number, name in posts
        ]
        append_input_files(data_dir, status_updates=updates)
        current = status.stream_training_table(spark, data_dir, out_dir=out_dir)
        assert_same_rows(current, run_sql(TRAINING_TABLE, data_dir))
        return table.read().where(f"version = {len(table.loads()) - 1}").count()

    assert (
        rows_written_for(
            ("A", 10, "open"),
            ("A", 20, "open"),
            ("BB", 10, "open"),
            ("BB", 30, "closed"),
        )
        == 42
    )
    assert rows_written_for(("A", 17, "closed")) == 3
    assert rows_written_for(("A", 25, "muddy")) == 0
    assert rows_written_for(("A", 32, "closed")) == 2 + 2
    assert rows_written_for(("BB", 8, "closed")) == 2 + 4 + 4


def test_a_new_day_of_updates_touches_no_earlier_month(spark, tmp_path, out_dir):
    readings = [
        ("WX0000000", "MAIN", day(number), 1.0, 0.1, 0.0, None, 50.0, None)
        for number in range(1, 71)
    ]
    posts = [
        (number, str(day(number)), trail, "closed", None)
        for number, trail in [(5, "A"), (40, "B"), (62, "B")]
    ]
    data_dir = append_input_files(
        tmp_path / "inputs", station_days=readings, status_updates=posts
    )
    jobs = status.stream_daily_status, status.stream_training_table
    for job in jobs:
        job(spark, data_dir, out_dir=out_dir)
    earlier_months = sorted(Path(out_dir).rglob("part=20230[12]"))
    append_input_files(data_dir, status_updates=[(63, str(day(63)), "B", "open", None)])
    with unreadable(earlier_months):
        results = [job(spark, data_dir, out_dir=out_dir) for job in jobs]
    assert sorted(Path(out_dir).rglob("part=20230[12]")) == earlier_months
    assert not list(Path(out_dir).rglob("state")), "the streams keep no state"
    for job, result in zip(jobs, results):
        assert_same_rows(result, run_sql(STREAM_CASES[job][0], data_dir))


def test_unusable_replies_are_quarantined_once(spark, awkward_dir, out_dir):
    for _ in range(2):
        weather.stream_weather_merge(spark, awkward_dir, out_dir=out_dir)
    quarantined = (
        Store(spark, f"{out_dir}/streams/weather_merge").quarantine("replies").read()
    )
    delivered = "SELECT 'forecast' AS kind, reply_id FROM forecast_replies UNION ALL SELECT 'observed', reply_id"
    expected = f"""
    SELECT kind, reply_id FROM ({delivered} FROM summary_replies) JOIN ({VALIDATED_REPLIES}) USING (kind, reply_id)
    WHERE failed
    """
    assert_same_rows(
        quarantined.select("kind", "reply_id"), run_sql(expected, awkward_dir)
    )


def test_a_late_reading_raises_and_withdraws_alerts_of_later_days(
    spark, tmp_path, out_dir
):
    def alerts_after(*readings):
        rows = [
            ("WX1", "ONE", day(number), None, rain, 0.0, None, None, None)
            for number, rain in readings
        ]
        alerts = weather.stream_rain_alerts(
            spark,
            append_input_files(tmp_path / "inputs", station_days=rows),
            out_dir=out_dir,
        )
        return {alert.day.day: alert.rule for alert in alerts.collect()}

    assert alerts_after((3, 0.25)) == {}
    assert alerts_after((1, 2.0)) == {1: "1d", 3: "3d"}
    assert alerts_after((2, -0.1)) == {1: "1d", 2: "2d"}


def test_a_newer_prediction_without_a_chance_takes_back_its_pair(
    spark, tmp_path, out_dir
):
    data_dir = append_input_files(
        tmp_path / "inputs", status_updates=[(1, "2023-01-05", "A", "closed", None)]
    )
    for hour, chance, grades in [
        (6, 0.9, ["Poor"]),
        (7, 0.1, ["Great"]),
        (8, float("nan"), []),
    ]:
        append_input_files(
            data_dir,
            prediction_log=[("A", "2023-01-05", chance, datetime(2023, 1, 4, hour))],
        )
        assert (
            collect_column(
                predictions.stream_live_log_loss(spark, data_dir, out_dir=out_dir),
                "grade",
            )
            == grades
        )


def test_past_days_expire_from_the_stored_table_and_late_entries_for_coming_days_still_count(
    spark, tmp_path, out_dir
):
    table = Store(spark, f"{out_dir}/streams/latest_predictions").merged(
        "current", None, None
    )

    def current_from(first, *entries):
        log = [
            (trail, str(day(number)), chance, datetime(2023, 1, 1, hour))
            for trail, number, chance, hour in entries
        ]
        data_dir = append_input_files(tmp_path / "inputs", prediction_log=log)
        rows = predictions.stream_latest_predictions(
            spark, data_dir, out_dir=out_dir, first_day=day(first)
        )
        assert to_multiset(rows) == to_multiset(table.read())
        return {(row.trail, row.day.day): row.chance for row in rows.collect()}

    assert (
        len(current_from(1, *(("A", number, 0.5, 8) for number in (1, 2, 3, 4)))) == 4
    )
    past = table.folders()[:2]
    with unreadable(past):
        late = [("A", 2, 0.9, 9), ("A", 3, 0.1, 7), ("B", 3, 0.2, 0), ("A", 4, 0.3, 9)]
        assert current_from(3, *late) == {("A", 3): 0.5, ("B", 3): 0.2, ("A", 4): 0.3}
    assert len(table.folders()) == 2 and set(past) < set(table.superseded())
    with stopped_before_marking("current"):
        current_from(4)
    assert current_from(4) == {("A", 4): 0.3}
    with pytest.raises(ValueError, match="expired"):
        current_from(3)


def test_scoring_files_are_logged_once_despite_stops_and_second_deliveries(
    spark, awkward_dir, tmp_path, out_dir
):
    rows = run_sql(SCORING_BACKFILL, awkward_dir)
    models = read_input(spark, awkward_dir, "trail_models")
    inbox = str(tmp_path / "scoring.parquet")
    append_input_files(tmp_path, scoring=rows.slice(60))
    with stopped_before_marking("prediction_log"):
        predictions.score_new_files(models, inbox, out_dir=out_dir)
    append_input_files(tmp_path, scoring=rows.slice(0, 100))
    log = predictions.score_new_files(
        models, inbox, out_dir=out_dir, files_per_batch=1
    ).read()
    found = log.selectExpr(
        "run_date", "trail", "date(forecast_date) AS day", "run_ts", "chance", "band"
    )
    assert_same_rows(found, run_sql(results_sql.SCORED_RUNS, awkward_dir))


def test_scoring_the_stored_runs_again_adds_nothing(spark, awkward_dir, out_dir):
    for _ in range(2):
        log = predictions.stream_scoring(
            spark, awkward_dir, out_dir=out_dir, files_per_batch=2
        )
    assert_same_rows(log, run_sql(results_sql.SCORED_RUNS, awkward_dir))


@pytest.mark.parametrize("files_per_batch", [None, 4])
def test_scoring_ignores_unfinished_loads_and_follows_rebuilt_runs(
    spark, awkward_dir, tmp_path, out_dir, files_per_batch
):
    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet")
        for name in REPLY_TABLE_NAMES
    }
    data_dir = append_input_files(
        tmp_path / "inputs",
        trail_models=pq.read_table(f"{awkward_dir}/trail_models.parquet"),
    )

    def run():
        return predictions.stream_scoring(
            spark, data_dir, out_dir=out_dir, files_per_batch=files_per_batch
        )

    append_input_files(data_dir, **{name: table[::2] for name, table in tables.items()})
    with stopped_before_marking("scoring_history"):
        run()
    append_input_files(
        data_dir, **{name: table[1::2] for name, table in tables.items()}
    )
    fresh = run()
    assert_same_rows(fresh, run_sql(results_sql.SCORED_RUNS, awkward_dir))
    scoring_backfill(spark, data_dir, out_dir=out_dir, zone="Asia/Tokyo")
    assert to_multiset(run()) != to_multiset(fresh)
    scoring_backfill(spark, data_dir, out_dir=out_dir)
    assert to_multiset(run()) == to_multiset(fresh)
