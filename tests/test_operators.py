"""Test the generic operators against plain Python implementations and hand-computed series."""

from collections import Counter
from datetime import datetime
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, floor, lit

from mudcast.functions.labels import RIDEABLE_STATUSES
from mudcast.operators import metrics, predictions, ranking, status, timeseries
from mudcast.operators.columns import select_existing
from mudcast.operators.features import with_trailing_weather
from mudcast.schemas import SCHEMAS
from tests.helpers import pairwise_auc, to_multiset, collect_column, day

KEY_DAY_STRATEGY = st.tuples(st.sampled_from("abc"), st.integers(1, 12).map(day))


@given(
    st.lists(KEY_DAY_STRATEGY, min_size=10),
    st.dictionaries(KEY_DAY_STRATEGY, st.none() | st.integers(0, 9), min_size=4),
)
def test_asof_join_matches_latest_row_on_or_before_date_per_key(
    spark, left_keys, right_values
):
    left_df = spark.createDataFrame(left_keys, "trail string, day date")
    right_df = spark.createDataFrame(
        [(*key, value) for key, value in right_values.items()],
        "trail string, day date, value int",
    )

    def lookup_asof(trail, as_of):
        return right_values.get(
            max(
                (key for key in right_values if key[0] == trail and key[1] <= as_of),
                default=None,
            )
        )

    assert to_multiset(timeseries.asof_join(left_df, right_df, ["trail"])) == Counter(
        (*key, lookup_asof(*key)) for key in left_keys
    )


def test_dense_panel_forward_fills_latest_daily_status_within_each_trail(spark):
    updates = [
        (4, "2023-01-01 08:00:00", "A", "open", None),
        (3, "2023-01-01 17:00:00", "A", "closed", None),
        (1, "2023-01-04", "A", "closed", None),
        (2, "2023-01-04", "A", "open", None),
        (5, "2023-01-03", "B", "caution", None),
    ]
    panel_df = status.dense_panel(
        status.valid_updates(spark.createDataFrame(updates, SCHEMAS["status_updates"]))
    )
    assert collect_column(panel_df, "status", "trail", "day") == [
        *3 * ["closed"],
        "open",
        None,
        None,
        "caution",
        "caution",
    ]


def test_daily_status_orders_by_full_timestamp_string_even_if_malformed(spark):
    # Synthetic updates with intentionally irregular timestamps. Each pair of suffixes gets its own trail.
    suffixes = [
        "",
        " ",
        "0",
        " 23:59",
        "T08:00",
        "T08:00Z",
        "T08:00-04:00",
        "T8",
        "é",
        "\n",
        "🚲",
    ]
    updates, expected = [], Counter()
    for i, (closed_suffix, rideable_suffix) in enumerate(product(suffixes, repeat=2)):
        trail = str(i or "")
        rideable_status = RIDEABLE_STATUSES[i % 3]
        updates += [(2 * i, f"{day(1)}{closed_suffix}", trail, "closed", None)]
        updates += [
            (2 * i + 1, f"{day(1)}{rideable_suffix}", trail, rideable_status, None)
        ]
        expected[
            trail,
            day(1),
            "closed" if closed_suffix > rideable_suffix else rideable_status,
        ] = 1
    invalid_updates = [
        (None, "A", "open"),
        ("2023-02-30", "A", "open"),
        (f"{day(1)}", None, "open"),
        (f"{day(1)}", "A", None),
    ]
    updates += [(-1, *update, None) for update in invalid_updates]
    updates_df = spark.createDataFrame(2 * updates, SCHEMAS["status_updates"])
    assert (
        to_multiset(status.daily_status(status.valid_updates(updates_df))) == expected
    )
    assert status.daily_status(status.valid_updates(updates_df.limit(0))).isEmpty()


@pytest.mark.parametrize(
    "groups", [1, 2**16], ids=["one group of trails", "a group per trail"]
)
def test_effective_updates_keep_only_latest_update_per_trail_before_cutoff(
    spark, monkeypatch, groups
):
    monkeypatch.setattr(status, "TRAIL_GROUPS", groups)
    updates = [
        (1, "0001-01-01", "", "closed", None),
        (2, "2023-01-01", "A", "closed", None),
        (3, "2023-01-03T17:00", "A", "closed", None),
        (4, "2023-01-03T17:00", "A", "open", None),
        (4, "2023-01-03T17:00", "A", "open", None),
        (5, "2023-01-03T08:00", "A", "closed", None),
        (6, "2023-01-04", "A", None, None),
        (7, "2023-01-05", "A", "closed", None),
        (8, "2023-01-06T08:00", "B", "open", None),
        (9, "2023-01-04", None, "open", None),
        (10, None, "A", "open", None),
    ]
    valid_df = status.valid_updates(
        spark.createDataFrame(updates, SCHEMAS["status_updates"])
    )
    assert collect_column(
        status.get_effective_updates(valid_df, day(5)), "update_id"
    ) == [1, 4, 7, 8]
    assert collect_column(
        status.get_effective_updates(valid_df, day(9)), "update_id"
    ) == [1, 7, 8]
    assert status.get_effective_updates(valid_df, None).isEmpty()


def test_trailing_windows_by_days_and_by_rows(spark):
    readings = [
        ("A", day(1), 1.0, 60.0),
        ("A", day(2), 2.0, None),
        ("A", day(5), 4.0, None),
        ("B", day(5), None, 8.0),
    ]
    weather_df = spark.createDataFrame(
        readings, "station string, day date, prcp double, tmax double"
    )
    by_days_df, by_rows_df = (
        with_trailing_weather(weather_df, ["station"], [3], by_rows=flag)
        for flag in (False, True)
    )
    assert collect_column(by_days_df, "prcp_3d", "station", "day") == [1, 3, 4, 0]
    assert collect_column(by_rows_df, "prcp_3d", "station", "day") == [1, 3, 7, 0]
    assert collect_column(by_days_df, "tmax_3d", "station", "day") == [60, 60, 0, 8]
    assert collect_column(by_rows_df, "span_days", "station", "day") == [1, 2, 5, 1]


def test_select_existing_preserves_requested_order(spark):
    df = spark.createDataFrame([], "c int, a int, x int")
    assert select_existing(df, ["a", "b", "c"]).columns == ["a", "c"]


@pytest.mark.usefixtures("many_partitions")
class TestAcrossSlices:
    """A skewed key must be split across tasks and still produce exact results."""

    def test_hot_key_is_distributed_evenly(self, spark):
        df = spark.range(4000).withColumn("key", lit("hot"))
        slice_sizes = collect_column(
            ranking.with_range_slices(df, ["key", "id"]).groupBy("slice").count(),
            "count",
        )
        assert len(slice_sizes) == 8 and max(slice_sizes) < 1000

    def test_rows_are_numbered_without_gaps(self, spark):
        df = spark.range(500).withColumn("score", col("id") * 37 % 11)
        numbered_df = ranking.number_rows(df, [desc("score"), "id"], "place")
        expected = sorted(range(500), key=lambda i: (-(i * 37 % 11), i))
        assert to_multiset(numbered_df.select("place", "id")) == Counter(
            enumerate(expected, 1)
        )

    def test_running_totals_accumulate_across_slices(self, spark):
        df = spark.range(100).select(
            (col("id") % 2).alias("key"), "id", lit(3).alias("amount")
        )
        totals_df = ranking.with_running_total(
            df, ["key"], "id", "amount", floor(col("id") / 7)
        )
        assert collect_column(totals_df, "amount_so_far", "id") == [
            3 * (i // 2 + 1) for i in range(100)
        ]
        assert set(collect_column(totals_df, "amount_total")) == {150}

    def test_status_changes_are_counted_across_slice_boundaries(self, spark):
        statuses = (
            np.random.default_rng(1).choice(["open", "closed", "freeze"], 3000).tolist()
        )
        updates = [
            (i, "2023-01-01", "Hot", status_name, None)
            for i, status_name in enumerate(statuses)
        ]
        valid_df = status.valid_updates(
            spark.createDataFrame(updates, SCHEMAS["status_updates"])
        )
        num_changes = len(list(groupby(statuses))) - 1
        assert list(to_multiset(status.summarise_status_changes(valid_df))) == [
            (day(1), "Hot", statuses[0], statuses[-1], 3000, num_changes)
        ]

    def test_revisions_are_summarised_across_slice_boundaries(self, spark):
        chances = np.random.default_rng(9).random(16).round(3)
        entries = [
            ("Hot", day(1), datetime(2023, 1, 1, hour), chance)
            for hour, chance in enumerate(chances.tolist())
        ]
        df = spark.createDataFrame(
            entries, "trail string, day date, run_ts timestamp_ntz, chance double"
        )
        band_changes = np.count_nonzero(
            np.diff(np.digitize(chances, [0.1, 0.25, 0.5, 0.75, 0.9]))
        )
        expected = (
            "Hot",
            day(1),
            16,
            chances[0],
            chances[-1],
            np.abs(np.diff(chances)).max(),
            band_changes,
        )
        assert list(to_multiset(predictions.summarise_revisions(df))) == [expected]

    def test_pooled_auc_is_exact_for_near_equal_and_tied_probabilities(self, spark):
        rng = np.random.default_rng(2)
        target = rng.integers(0, 2, 2000)
        chance = 0.5 + 1e-9 * (rng.integers(0, 300, 2000) + 60 * target)
        rows = [("all", *pair) for pair in zip(target.tolist(), chance.tolist())] + [
            ("one class", 1, 0.3)
        ]
        auc_df = metrics.pooled_auc(
            spark.createDataFrame(rows, "key string, target int, chance double"),
            ["key"],
        )
        assert collect_column(auc_df, "auc", "key") == pytest.approx(
            [pairwise_auc(target, chance), None], abs=1e-12
        )


def test_model_quality_auc_gives_ties_half_credit(spark):
    rows = [
        ("A", 0, 0.1),
        ("A", 0, 0.4),
        ("A", 1, 0.4 + 1e-13),
        ("A", 1, 0.8),
        ("B", 1, 0.8),
    ]
    scored_df = spark.createDataFrame(
        rows, "trail string, target int, chance double"
    ).selectExpr("*", "chance AS margin")
    assert collect_column(metrics.model_quality(scored_df), "auc", "trail") == [
        0.875,
        None,
    ]
