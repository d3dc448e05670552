"""Test column expressions against hand-computed edge cases."""

import csv
import io
from datetime import date, datetime, time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from mudcast.functions import bands, dates, labels, probability, text, weather

NAN = float("nan")


@pytest.fixture
def apply(spark):
    """Evaluate an expression on each of the given rows."""

    def evaluate(expr_fn, schema, *rows):
        input_df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [
            row[0]
            for row in input_df.select(expr_fn(*map(F.col, input_df.columns))).collect()
        ]

    return evaluate


def test_leading_date_ignores_time_and_timezone(apply):
    valid_values = ["2022-05-14T23:31:07-04:00", "2022-05-14", "2022-05-14junk"]
    assert apply(dates.leading_date, "x string", *valid_values) == 3 * [
        date(2022, 5, 14)
    ]
    invalid_values = ["2023-02-29", "2022-5-14 08", "2022-05", "", None, "0000-01-01"]
    assert apply(dates.leading_date, "x string", *invalid_values) == 6 * [None]


def test_strict_parse_date_reports_invalid_value(apply):
    def parse_strict(col):
        return dates.parse_date(col, strict=True)

    assert apply(dates.parse_date, "x string", "2024-02-29", "2024-02-29 ") == [
        date(2024, 2, 29),
        None,
    ]
    assert apply(parse_strict, "x string", "2024-02-29", None) == [
        date(2024, 2, 29),
        None,
    ]
    with pytest.raises(Exception, match="Not a yyyy-MM-dd date: 'NaT'"):
        apply(parse_strict, "x string", "NaT")


@pytest.mark.parametrize(
    ("zone", "days"),
    [
        ("UTC", [date(2024, 1, 1), date(1969, 12, 31)]),
        ("America/New_York", [date(2023, 12, 31), date(1969, 12, 31)]),
    ],
)
def test_epoch_to_local_date_uses_given_timezone(apply, zone, days):
    assert (
        apply(
            lambda seconds: dates.epoch_to_local_date(seconds, zone),
            "x bigint",
            1704074400,
            -1,
        )
        == days
    )


def test_day_range_is_null_when_start_is_after_end(apply):
    start, end = date(2023, 4, 1), date(2023, 4, 3)
    ranges = apply(dates.day_range, "a date, b date", (start, end), (end, start))
    assert ranges == [[start, date(2023, 4, 2), end], None]


def test_day_label_and_combine_date_and_time(apply):
    assert apply(dates.day_label, "x date", date(2023, 4, 30)) == ["Sunday, 04-30"]
    timestamps = apply(
        lambda day: dates.combine_date_and_time(day, time(6, 30)),
        "x date",
        date(2023, 4, 2),
    )
    assert timestamps == [datetime(2023, 4, 2, 6, 30)]


def test_expected_rain_caps_probability_and_zeroes_trace_amounts(apply):
    def expected_rain_inches(millimetres, chance):
        return weather.expected_rain(weather.forecast_mm_to_inches(millimetres), chance)

    rows = [
        (25.4, 0.5),
        (25.4, 1.2),
        (0.254, 0.5),
        (None, 0.9),
        (25.4, 0.01),
        (25.4, None),
    ]
    assert apply(expected_rain_inches, "a double, b double", *rows) == [
        0.5,
        1.0,
        0.0,
        0.0,
        0.01,
        None,
    ]


def test_status_label_is_zero_only_for_closed(apply):
    statuses = ["open", "caution", "freeze", "closed", "Open", None]
    assert apply(labels.status_label, "x string", *statuses) == [1, 1, 1, 0, None, None]


def test_rain_rules_match_in_order_and_tolerate_floating_point_error(apply):
    rows = [
        (0.5, 2.0, 3.0),
        (0.25, 1.25 - 1e-12, 3.0),
        (0.25, 1.0, 2.25),
        (0.49, 1.24, 2.24),
    ]
    rules = apply(
        lambda *_: labels.match_rain_rule(),
        "prcp double, prcp_2d double, prcp_3d double",
        *rows
    )
    assert rules == ["1d", "2d", "3d", None]


def test_confidence_band_lower_bounds_are_inclusive(apply):
    actual = apply(
        bands.confidence_band, "x double", 0.9, 0.75, 0.5, 0.25, 0.1, 0.0999, NAN, None
    )
    assert actual == [*bands.CONFIDENCE_BANDS, "ERROR", "ERROR"]


def test_grade_uses_rounded_loss(apply):
    losses = [0.304, 0.306, 0.4055, 0.604, 0.606]
    assert apply(bands.grade, "x double", *losses) == [
        "Great",
        "Good",
        "Average",
        "Below Average",
        "Poor",
    ]
    assert apply(bands.rounded_loss, "x double", 0.125, 0.375, 0.575) == [
        0.12,
        0.38,
        0.57,
    ]


def test_heatmap_colours_use_floored_percentage(apply):
    def format_cell(percent):
        floored = bands.floor_to_step(percent, bands.HEATMAP_STEP)
        return concat_ws(
            " ",
            floored,
            bands.heatmap_cell_colour(floored),
            bands.heatmap_text_colour(floored),
        )

    assert apply(format_cell, "x double", 9.9, 19.9, 29.9, 79.9, 89.9, 100.0) == [
        "0 darkred white",
        "10 lightcoral white",
        "20 lightcoral black",
        "70 lightyellow black",
        "80 lightgreen black",
        "100 darkgreen white",
    ]


def test_log_loss_is_finite_when_true_class_has_zero_probability(apply):
    losses = apply(
        probability.log_loss, "a int, b double", (1, 0.8), (0, 0.4), (1, 0.0), (1, None)
    )
    assert losses == pytest.approx([0.223144, 0.510826, 34.538776, None], abs=1e-6)


def test_parse_json_object_accepts_only_one_well_formed_object(apply):
    def extract_field(payload):
        return text.parse_json_object(payload, "a double, b double")["a"]

    assert apply(
        extract_field, "x string", '{"a": 1}', ' {\n"a": 1, "other": [{}]}\r\n'
    ) == [1.0, 1.0]
    # Synthetic payloads, intentionally malformed.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
    ]
    malformed += [
        '{"a": NaN}',
        '{"a": "NaN"}',
        '{"a": "1"}',
        '{"a": 1, "b": true}',
        '{"a": 1}]}',
        '{"a": 1',
        "",
    ]
    assert apply(extract_field, "x string", *malformed) == len(malformed) * [None]


@given(
    st.lists(
        st.lists(st.text('ab ,"\\é\t', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trips_csv_writer_output(apply, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    actual = apply(text.csv_fields, "x string", *buffer.getvalue().splitlines())
    assert actual == [[field or None for field in record] for record in records]
