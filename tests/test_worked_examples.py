"""Small test cases with hand-computed expected results, independent of the reference SQL used by other tests."""

import math
from datetime import date, datetime, time

import pytest

from mudcast.plans import features, labels, predictions, stations, status, stored_models
from mudcast.sources.store import Store
from tests.helpers import day, append_input_files, make_leaf_node, make_split_node


def collect_sorted_rows(df, *sort_cols):
    return [tuple(row) for row in df.orderBy(*sort_cols).collect()]


def make_status_updates(*entries):
    return [
        (update_id, str(day(n)), "A", status_name, None)
        for update_id, (n, status_name) in enumerate(entries)
    ]


def make_main_station_readings(*daily_rain):
    return [
        ("WX0000000", "MAIN", day(n), 1.0, inches, 0.0, None, 50.0, None)
        for n, inches in enumerate(daily_rain, 1)
    ]


def test_closure_spells(spark, tmp_path):
    updates = make_status_updates(
        (1, "open"),
        (3, "closed"),
        (4, "closed"),
        (6, "caution"),
        (7, "closed"),
        (8, "closed"),
    )
    data_dir = append_input_files(
        tmp_path,
        status_updates=updates,
        station_days=make_main_station_readings(0.25, 0.5, 1.0, 2.0, 0.125),
    )
    assert collect_sorted_rows(status.closure_spells(spark, data_dir), "first_day") == [
        ("A", day(3), day(5), 3, "caution", 1.75),
        ("A", day(7), day(8), 2, None, 0.125),
    ]


def test_training_table_home_station(spark, tmp_path):
    # Trail A is closed from before the first reading, has a second "closed" update, and reopens on March 2.
    updates = make_status_updates(
        (1, "closed"),
        (31, "closed"),
        (61, "open"),
        (62, "caution"),
        (63, None),
        (64, "closed"),
    )
    other_trails = ["unlisted", "no station", "silent station", None]
    updates += [
        (update_id, str(day(59)), trail, "open", None)
        for update_id, trail in enumerate(other_trails, 10)
    ]
    home_stations = [
        ("A", "S"),
        ("A", "S"),
        ("A", "T"),
        ("A", None),
        ("no station", None),
        ("silent station", "U"),
    ]
    reported_days = {
        "S": (30, 31, 32, 32, 60, 61, 63, 64, 65),
        "T": (31,),
        "WX0000000": (58, 60),
    }
    readings = [
        (station, "N", day(n), 1.0, 0.25, 0.0, None, None, None)
        for station in reported_days
        for n in reported_days[station]
    ]
    locations = [(trail, 0.0, 0.0, station) for trail, station in home_stations]
    data_dir = append_input_files(
        tmp_path,
        status_updates=updates,
        station_days=readings,
        trail_locations=locations,
    )
    actual_df = features.training_table_home_station(spark, data_dir).select(
        "trail", "day", "station", "target", "prcp_3d"
    )
    expected_trail_a = [
        (30, 0, 0.25),
        (31, 0, 0.5),
        (32, 0, 0.75),
        (60, 0, 0.25),
        (61, 1, 0.5),
        (63, 1, 0.5),
        (64, 0, 0.5),
    ]
    assert collect_sorted_rows(actual_df, "trail", "day") == [
        *(("A", day(n), "S", target, rain) for n, target, rain in expected_trail_a),
        ("no station", day(60), "WX0000000", 1, 0.5),
        ("unlisted", day(60), "WX0000000", 1, 0.5),
    ]


def test_lookback_screening(spark, tmp_path):
    # Days 1, 4 and 8 are in the train split. Day 4 is closed and dry, but has the highest 2-day and 3-day rain totals.
    updates = make_status_updates((1, "open"), (4, "closed"), (5, "open"), (8, "open"))
    data_dir = append_input_files(
        tmp_path,
        status_updates=updates,
        station_days=make_main_station_readings(0.1, 0, 0.3, 0, 0.4, 0, 0.2, 0),
    )
    actual = collect_sorted_rows(
        labels.lookback_screening(spark, data_dir, longest=4), "measure", "days"
    )
    assert actual[:4] == [
        ("A", "prcp", n, 2, 1, auc, n == 2)
        for n, auc in enumerate([0.25, 1.0, 1.0, 0.5], 1)
    ]
    assert actual[4:] == [("A", "tmax", n, 2, 1, 0.5, n == 1) for n in range(1, 5)]


def test_rain_weighting_replay(spark, tmp_path):
    # One inch of rain at 50% probability is weighted to 1 (raw), 0.5 (linear) or 0.25 (squared).
    # The model predicts closure at 0.4 or more, and the trail was actually open.
    forecast = '{"daily": [{"dt": 1672678800, "temp": {"max": 60}, "wind_speed": 1, "pop": 0.5, "rain": 25.4}]}'
    nodes = [
        make_split_node(0, 0, 0, 0.4, 1, 2, 1.0, 2.0),
        make_leaf_node(0, 1, 1.0, 1.0),
        make_leaf_node(0, 2, -1.0, 1.0),
    ]
    data_dir = append_input_files(
        tmp_path,
        forecast_replies=[(1, "A", 0.0, 0.0, day(1), datetime(2023, 1, 1), forecast)],
        summary_replies=[],
        trail_models=[("A", ["prcp"], 0.0, nodes)],
        status_updates=make_status_updates((1, "closed"), (2, "open")),
    )
    loss_if_wrong, loss_if_correct = (
        pytest.approx(math.log(1 + math.exp(margin))) for margin in (1, -1)
    )
    assert collect_sorted_rows(
        predictions.rain_weighting_replay(spark, data_dir), "weighting"
    ) == [
        ("linear", 1, 1, loss_if_wrong, 0.0, False),
        ("raw", 1, 1, loss_if_wrong, 0.0, False),
        ("squared", 1, 1, loss_if_correct, 1.0, True),
    ]


def test_closing_delay(spark, tmp_path):
    updates = make_status_updates(
        (1, "open"), (4, "closed"), (4, "caution"), (6, "open")
    )
    data_dir = append_input_files(
        tmp_path,
        status_updates=updates,
        station_days=make_main_station_readings(0.0, 0.5, 0.0, 0.0, 0.49, 0.6),
    )
    assert collect_sorted_rows(labels.closing_delay(spark, data_dir), "day") == [
        ("A", day(2), "open", day(4), 2),
        ("A", day(6), "open", None, None),
    ]


def test_blended_predictions(spark, tmp_path):
    runs = {
        "A": [(1, 0.0), (2, 0.25), (3, 0.5), (3, 0.75)],
        "B": [(1, 1.0), (2, 0.5), (3, None)],
    }
    log = [
        (trail, "2023-04-30", chance, datetime(2023, 4, 28, hour))
        for trail in runs
        for hour, chance in runs[trail]
    ]
    assert collect_sorted_rows(
        predictions.blended_predictions(
            spark, append_input_files(tmp_path, prediction_log=log)
        ),
        "trail",
    ) == [
        ("A", date(2023, 4, 30), datetime(2023, 4, 28, 3), 2, 50.0),
        ("B", date(2023, 4, 30), datetime(2023, 4, 28, 3), 1, 50.0),
    ]


def test_boosting_curve(spark, tmp_path):
    model = (
        "A",
        ["prcp"],
        0.0,
        [
            make_leaf_node(tree, 0, leaf, 1.0)
            for tree, leaf in enumerate([1.0, 1.0, -3.0])
        ],
    )
    always_open_inputs = {
        "status_updates": make_status_updates((1, "open"), (40, "open")),
        "station_days": make_main_station_readings(*40 * [0.0]),
    }
    curve_df = stored_models.boosting_curve(
        spark, append_input_files(tmp_path, trail_models=[model], **always_open_inputs)
    )
    expected = [
        (num_trees, pytest.approx(math.log1p(math.exp(-margin))))
        for num_trees, margin in enumerate([0, 1, 2, -1])
    ]
    assert (
        collect_sorted_rows(curve_df.select("trees", "log_loss"), "trees") == expected
    )
    assert curve_df.where("best").first().trees == 2


def test_recalibrated_board_applies_stored_calibration_without_refitting(
    spark, tmp_path, out_dir
):
    run_ts = datetime.combine(day(1), time())
    corrections = Store(spark, out_dir).corrections
    data_dir = append_input_files(
        tmp_path,
        prediction_log=[
            ("A", "2023-04-30", 0.75, run_ts),
            ("B", "2023-04-30", 0.75, run_ts),
        ],
    )
    corrections.replace(
        spark.createDataFrame(
            [("A", -math.log(36), 2.0)], ["trail", "intercept", "slope"]
        )
    )
    board_df = predictions.recalibrated_board(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_rows(
        board_df.select("trail", "corrected_chance", "corrected_band"), "trail"
    ) == [
        ("A", pytest.approx(0.2), "CLOSED - LIKELY"),
        ("B", 0.75, "OPEN - LIKELY"),
    ]
    assert len(corrections.loads()) == 1


def test_station_gap_fill(spark, tmp_path):
    observations = [
        ("A", 1, 3.0, 60.0),
        ("B", 1, 1.0, 40.0),
        ("B", 2, 2.0, 30.0),
        ("A", 4, None, None),
    ]
    readings = [
        (station, station, day(n), None, prcp, None, None, tmax, None)
        for station, n, prcp, tmax in 2 * observations
    ]
    filled_df = stations.station_gap_fill(
        spark, append_input_files(tmp_path, station_days=readings)
    ).where("station = 'A'")
    assert collect_sorted_rows(
        filled_df.select("obs_date", "reported", "prcp", "tmax", "awnd", "estimated"),
        "obs_date",
    ) == [
        (day(1), True, 3.0, 60.0, None, 0),
        (day(2), False, 3.0, 40.0, None, 2),
        (day(3), False, None, None, None, 0),
        (day(4), True, None, None, None, 0),
    ]
