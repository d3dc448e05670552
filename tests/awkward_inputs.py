"""Generate a complete set of edge-case input tables. All names, updates and malformed payloads are synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta, timezone
from itertools import count
from pathlib import Path

from tests.helpers import day, append_input_files, make_leaf_node, make_split_node

TRAILS = [
    "Quillfern Hollow",
    "Brindlewick Flats",
    'Ridge, "Upper"',
    " padded ",
    "",
    "Två\nLines",
    "ridge",
    "RIDGE",
]
TRAILS += ["￮ Loop", "\U0001f6b5 Loop"]
RUN_DATES = [date(2023, 4, 25), date(2023, 4, 29), date(2023, 4, 30)]

BAD_DATES = [
    None,
    "",
    "n/a",
    "2023-02-30",
    "2023-2-3 10:00",
    " 2023-02-03",
    "0000-01-01",
    "2023-13-01",
    "２０２３-01-05",
]
FAILED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>down</html>",
    '{"message": "too many \\"calls\\""}',
    '{"message": ""}',
    '{"message": 429}',
    '{"message": {"text": "nested"}}',
    '{"message": "cut off"',
    '{"message": "followed"} by text',
    '[{"message": "in a list"}]',
    "{'message': 'single quotes'}",
]


def _generate_status_updates(rng: random.Random) -> list:
    updates = []
    for trail_index, trail in enumerate(TRAILS):
        for day_number in range(10 + 3 * trail_index, 119):
            for _ in range(rng.choice([0, 0, 0, 1, 1, 4])):
                time_suffix = rng.choice(
                    ["", " 08:00:00", "T07:00:00-04:00", "T23:59:00-05:00"]
                )
                status = rng.choice(
                    [
                        "open",
                        "open",
                        "closed",
                        "closed",
                        "caution",
                        "freeze",
                        "Open",
                        "",
                        None,
                    ]
                )
                updates.append(
                    (
                        f"{day(day_number)}{time_suffix}",
                        trail,
                        status,
                        rng.choice([None, "", 'a "wet"\nday']),
                    )
                )
    updates += [(bad_date, TRAILS[0], "closed", None) for bad_date in BAD_DATES]
    updates += [
        (str(day(2)), None, "open", None),
        (str(day(3)), TRAILS[0], "shut", None),
    ]
    updates += [
        (str(day(20)), "Always Closed", "closed", None),
        (str(day(100)), "After Cutoff", "open", None),
    ]
    return [
        (update_id, *update)
        for update_id, update in zip(
            rng.sample(range(-5000, 5000), len(updates)), updates
        )
    ]


def _generate_station_readings(rng: random.Random) -> list:
    rows = []
    for station, name in [
        ("WX0000000", "MAIN"),
        ("WX1", "TWIN"),
        ("WX2", "TWIN"),
        ("wx1", "Åsen"),
    ]:
        for day_number in range(1, 120):
            rain = rng.choice(
                [None, 0.0, 0.0, 0.0, 0.0, 0.1, 0.2, 0.4, 0.45, 0.5, 0.85, 1.7, -0.3]
            )
            snow = rng.choice([None, 0.0, 0.0, 0.0, 0.0, 0.1])
            wind = rng.choice([None, 3.5, 9.0])
            row = (
                station,
                name,
                day(day_number),
                wind,
                rain,
                snow,
                None,
                rng.choice([None, 20.0, 41.0, 67.0]),
                5.0,
            )
            rows += [row] * rng.choice([0, 1, 1, 1, 1, 3])
    return rows


def _generate_downloads() -> list:
    header = "STATION,NAME,DATE,AWND,PRCP,SNOW,TAVG,TMAX,TMIN"
    csv_bodies = [
        f'{header}\nWX1,"TWIN, ""N""",2023-01-05,1,2,3,4,5,6\n\nWX1,,2023-01-05,,"",+0.5,-4,5.25,\n',
        f'{header}\r\nWX1,A,2023-01-05,9,9,9,9,9,9\r\n\r\nWX9, B ,2023-01-06,,,,,,"7"\r\nWX9, B ,2023-01-06,,,,,,"7"',
        ',"DATE","ELEVATION","STATION","PRCP"\n0,2023-01-07,high,WX2,0.25\n1,2023-01-07,high,"",0.25\n',
        "STATION,DATE,PRCP\nWX2,2023-01-08\nWX2,2023-01-08,1,2\nWX2,2023-02-30,1\nWX2,2023-01-08 00:00,1\n \n",
        'STATION,DATE,PRCP\nWX2,2023-01-09,1e3\nWX2,2023-01-09, 1\nWX2,2023-01-09,NaN\nWX2,2023-01-09,"1,5"\n',
        "station,DATE\nWX2,2023-01-10\n",
        header,
        f'STATION,DATE,NAME\nWX1,2023-01-05,"{"long " * 20_000}"\n',
    ]
    hours = [9, 9, 8, 8, 8, 8, 8, 7]
    return [
        (8 - index, datetime(2023, 4, 28, hours[index]), body)
        for index, body in enumerate(csv_bodies)
    ]


def _generate_forecast_payload(rng: random.Random, run_date: date) -> str:
    def make_daily_entry(days_ahead: int) -> dict:
        forecast_time = datetime.combine(
            run_date + timedelta(days=days_ahead),
            time(rng.choice([2, 17, 17])),
            timezone.utc,
        )
        values = {
            "temp": {"max": rng.choice([55, 71.5])},
            "wind_speed": 4,
            "pop": rng.choice([0, 0.3, 1, 1.4]),
        }
        rain = rng.choice(
            [{}, {"rain": None}, {"rain": 0.3}, {"rain": 12.7}, {"rain": 40}]
        )
        return {"dt": int(forecast_time.timestamp()), **values, **rain}

    daily = [
        make_daily_entry(days_ahead) for days_ahead in rng.choices(range(-1, 9), k=9)
    ]
    malformed_fields = [
        {"pop": None},
        {"dt": 1.5},
        {"temp": 60},
        {"wind_speed": "4"},
        {"rain": "heavy"},
        {"rain": {"1h": 2}},
    ]
    daily[-1] |= rng.choice(malformed_fields + 12 * [{}])
    return json.dumps(
        {"daily": rng.choice(12 * [daily] + [[], [*daily, None], daily[0]])}
    )


def _generate_summary_payload(rng: random.Random) -> str:
    body = {
        "temperature": {"max": rng.choice([48, 66.2])},
        "wind": {"max": {"speed": 7.5}},
    }
    body["precipitation"] = {"total": rng.choice([0, 0, 0.1, 6.1, 30])}
    malformed_fields = [
        {"message": "provisional"},
        {"wind": {"max": 7}},
        {"temperature": {"max": "50"}},
        {"precipitation": None},
    ]
    return json.dumps(
        body | rng.choice(malformed_fields + 12 * [{}]), indent=rng.choice([None, 1])
    )


def _generate_replies(rng: random.Random) -> tuple[list, list]:
    forecasts, summaries = [], []
    id_iterators = [iter(rng.sample(range(2000), 2000)) for _ in range(2)]
    for run_date in RUN_DATES:
        for trail_index, trail in enumerate(TRAILS[:-1]):
            request = (trail, 40.0 + trail_index, -80.0, run_date)
            for days_back in [None, None, *range(8), *range(1, 4)]:
                hour = 6 if run_date == RUN_DATES[0] else rng.choice([5, 6, 23])
                fetched_at = datetime.combine(run_date, time(hour, rng.choice([0, 59])))
                success_payload = (
                    _generate_forecast_payload(rng, run_date)
                    if days_back is None
                    else _generate_summary_payload(rng)
                )
                payload = (
                    rng.choice(FAILED_PAYLOADS)
                    if rng.random() < 0.2
                    else success_payload
                )
                requested_date = (
                    () if days_back is None else (run_date - timedelta(days=days_back),)
                )
                reply = (
                    next(id_iterators[days_back is None]),
                    *request,
                    *requested_date,
                    fetched_at,
                    payload,
                )
                (forecasts if days_back is None else summaries).extend(
                    [reply] * rng.choice([1, 1, 2])
                )
    return forecasts, summaries


def _generate_prediction_log(rng: random.Random) -> list:
    entries = [
        (TRAILS[0], bad_date, 0.5, datetime(2023, 4, 29)) for bad_date in BAD_DATES
    ]
    for trail in [*TRAILS, "Never Posted"]:
        for day_number in range(110, 120):
            for days_ahead in rng.choices(range(-1, 10), k=10):
                probability = rng.choice(
                    [
                        None,
                        float("nan"),
                        0.0,
                        0.1,
                        0.25,
                        0.5,
                        0.75,
                        0.9,
                        1.0,
                        rng.random(),
                    ]
                )
                run_ts = datetime.combine(
                    day(day_number),
                    rng.choice([time(0), time(6, 30), time(23, 59, 59)]),
                )
                entry = (
                    trail,
                    f"{day(day_number + days_ahead)}{rng.choice(['', ' 00:00:00'])}",
                    probability,
                    run_ts,
                )
                entries += [entry] * rng.choice([1, 1, 2])
    return [*entries, (TRAILS[0], "2023-05-01", 0.33, datetime(2023, 4, 30, 9))]


def _generate_model(
    rng: random.Random, trail: str, features: list[str], max_depth: int
) -> tuple:
    """Generate a random tree ensemble with non-sequential node IDs, shuffled nodes and possibly redundant splits."""
    nodes = []

    def build_subtree(
        tree_id: int, node_id: int, remaining_depth: int, node_ids
    ) -> float:
        if not remaining_depth or (node_id and rng.random() < 0.3):
            nodes.append(
                make_leaf_node(
                    tree_id, node_id, rng.uniform(-1, 1), rng.randint(1, 40) / 4
                )
            )
            return nodes[-1]["cover"]
        feature_index = rng.randrange(len(features))
        yes_node = next(node_ids)
        no_node = next(node_ids)
        threshold = rng.choice(
            [41.0, 55.5]
            if features[feature_index] == "tmax_5d"
            else [0.0, 0.053, 0.503, 1.303]
        )
        cover = build_subtree(
            tree_id, yes_node, remaining_depth - 1, node_ids
        ) + build_subtree(tree_id, no_node, remaining_depth - 1, node_ids)
        nodes.append(
            make_split_node(
                tree_id,
                node_id,
                feature_index,
                threshold,
                yes_node,
                no_node,
                rng.choice([1.0, 2.5]),
                cover,
            )
        )
        return cover

    for tree_id in range(4):
        build_subtree(tree_id, 0, max_depth, count(900, -7))
    rng.shuffle(nodes)
    return trail, features, rng.uniform(-1, 1), nodes


def _generate_models(rng: random.Random) -> list:
    default_features = ["prcp", "prcp_3d", "prcp_5d", "tmax_5d"]
    return [
        *(
            _generate_model(rng, trail, rng.sample(default_features, 4), 4)
            for trail in [*TRAILS[:3], TRAILS[-1], "Always Closed"]
        ),
        _generate_model(rng, TRAILS[3], default_features, 0),
        _generate_model(rng, TRAILS[4], ["tmax_5d"], 3),
        _generate_model(rng, TRAILS[5], ["prcp_5d", "tmax_5d", "prcp"], 1),
        _generate_model(rng, TRAILS[6], ["prcp", "PRCP_3d", "awnd", "day"], 1),
        _generate_model(rng, "Only A Model", default_features, 2),
    ]


def write_edge_case_inputs(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables to ``data_dir``."""
    rng = random.Random(seed)
    stations = ["WX1", "WX0000000", None, "WX2", "wx1", "NO READINGS"]
    locations = [
        (trail, 40.0 + trail_index, -80.0, station)
        for trail_index, (trail, station) in enumerate(zip(TRAILS, stations))
    ]
    locations += [
        locations[0],
        (TRAILS[0], 41.0, -80.0, "WX2"),
        (TRAILS[6], None, -80.0, None),
    ]
    locations += [("Far Away", 1.0, 2.0, "WX1")]
    forecasts, summaries = _generate_replies(rng)
    return append_input_files(
        data_dir,
        trail_locations=locations,
        status_updates=_generate_status_updates(rng),
        station_days=_generate_station_readings(rng),
        station_files=_generate_downloads(),
        forecast_replies=forecasts,
        summary_replies=summaries,
        prediction_log=_generate_prediction_log(rng),
        trail_models=_generate_models(rng),
    )
