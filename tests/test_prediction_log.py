"""Test compaction and CSV export of the prediction log."""

import csv
import shutil
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mudcast.__main__ import main
from mudcast.plans.predictions import compact_prediction_log
from mudcast.plans.predictions_sql import LOG_BY_TRAIL
from mudcast.schemas import SCHEMAS
from mudcast.sources.inputs import read_input
from mudcast.sources.store import Store
from mudcast.sources.tables import Table, format_load_folder
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    collect_column,
    day,
    make_input_table,
    stopped_before_marking,
    unreadable,
)


def make_log_entries(*day_nums):
    return [
        (str(day_num), None, 0.5, datetime.fromordinal(day(day_num).toordinal()))
        for day_num in day_nums
    ]


def append(log, records, label):
    return log.append(
        log.spark.createDataFrame(records, SCHEMAS["prediction_log"]), label
    )


def write_daily_log_files(log, num_days):
    """Write the files for one run per day with PyArrow, since a Spark job per run would take minutes."""
    for day_num in range(1, num_days + 1):
        partition_dir = Path(
            log.path, format_load_folder(day_num), f"run_date={day(day_num)}"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_input_table("prediction_log", make_log_entries(day_num)),
            partition_dir / "part-0.parquet",
        )
        Path(partition_dir.parent, f"_appended_run-{day_num}").touch()


def trails(df):
    return sorted(map(int, collect_column(df, "trail")))


@pytest.fixture
def log(spark, out_dir):
    return Store(spark, out_dir).prediction_log


def test_compaction_reduces_file_count_and_keeps_appends_idempotent(
    spark, log, out_dir, tmp_path, capsys
):
    write_daily_log_files(log, 1000)
    main(["compact", "--out-dir", out_dir, "--before", str(day(999))], spark)
    assert "1000 before, 3 after" in capsys.readouterr().out and log.compactions() == [
        (998, 1000, 3)
    ]

    def ignore_superseded(directory, names):
        return [name for name in names if f"{directory}/{name}" in superseded_paths]

    superseded_paths = set(log.superseded())
    retained_log = Store(spark, str(tmp_path / "retained")).prediction_log
    shutil.copytree(log.path, retained_log.path, ignore=ignore_superseded)
    assert len(superseded_paths) == 998 and len(retained_log.read().inputFiles()) == 3
    assert not append(retained_log, make_log_entries(7), "run-7")
    assert trails(retained_log.read()) == list(range(1, 1001)) and trails(
        retained_log.read_load("run-7")
    ) == [7]
    assert trails(retained_log.read_after(format_load_folder(996))) == [
        997,
        998,
        999,
        1000,
    ]


def test_compaction_is_atomic_and_rewrites_only_old_loads_and_small_files(spark, log):
    write_daily_log_files(log, 6)
    append(log, make_log_entries(1, 9), "straddling")
    all_trails = trails(log.read())
    with stopped_before_marking("compacted"):
        log.compact(day(3))
    assert trails(log.read()) == all_trails and log.superseded() == []
    with unreadable(list(Path(log.path).glob("load=*[3-7]/run_date=*"))):
        assert log.compact(day(3)) == (2, 8, 7)
    with unreadable(log.folders()[:1]):
        assert log.compact(day(3)) == (0, 7, 7)
        assert log.compact(day(4), file_bytes=1000) == (1, 7, 7)
    assert log.compact(day(9)) == (3, 7, 3) and log.compact(day(10)) == (1, 3, 1)
    assert trails(log.read()) == all_trails and trails(log.read_load("straddling")) == [
        1,
        9,
    ]
    assert append(log, make_log_entries(11), "new") and trails(
        log.read_after(format_load_folder(7))
    ) == [11]


def test_compaction_preserves_edge_case_entries(spark, log, awkward_dir, out_dir):
    input_df = read_input(spark, awkward_dir, "prediction_log")
    for predicate in (
        "day(run_ts) < 22",
        "day(run_ts) BETWEEN 22 AND 25",
        "day(run_ts) > 25",
    ):
        log.append(input_df.where(predicate), predicate)
    before_df = log.read()
    assert_same_rows(
        compact_prediction_log(spark, out_dir, day(117)),
        run_sql(LOG_BY_TRAIL, awkward_dir),
    )
    assert log.compactions()[0].loads == 2 and log.read().dtypes == before_df.dtypes
    assert before_df.exceptAll(log.read()).isEmpty()


def test_csv_history_exports_each_load_exactly_once_across_failures_and_compactions(
    spark, log, out_dir
):
    history = Store(spark, out_dir).prediction_history
    # This timestamp falls in a daylight saving gap in the test time zone.
    edge_case_entries = [
        (' a, "b" ', "", float("nan"), datetime(2023, 9, 24, 3, 0, 1, 999_999))
    ]
    append(log, edge_case_entries, "odd")
    history.follow(log)
    assert max(
        (list(csv.reader(file.open())) for file in Path(history.path).rglob("*.csv")),
        key=len,
    ) == [
        [
            "Date",
            "Trail",
            "Chance of Being Open",
            "Classification",
            "execution_date_long",
            "execution_date",
        ],
        ["", ' a, "b" ', "", "ERROR", "2023-09-24 03:00:01", "2023-09-24"],
    ]
    append(log, make_log_entries(1, 1), "twice the same")
    with stopped_before_marking("prediction_history"):
        history.follow(log)
    log.compact(day(400))
    for _ in range(2):
        history.follow(log)
    assert collect_column(history.read(), "trail") == [' a, "b" ', "1", "1"]


def test_compacted_files_are_range_partitioned_by_date_without_sorting(
    log, monkeypatch, capsys
):
    write_daily_log_files(log, 12)
    uncompacted_bytes = sum(
        file.stat().st_size for file in Path(log.path).rglob("*.parquet")
    )
    original_write = Table._write

    def explain_and_write(table, df, folder):
        df.explain()
        original_write(table, df, folder)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    assert log.compact(day(13), file_bytes=uncompacted_bytes // 3 + 1) == (12, 12, 3)
    plan_text = capsys.readouterr().out
    assert "rangepartitioning" in plan_text and "Sort " not in plan_text
    compacted_files = Path(log.path, "compacted").rglob("*.parquet")
    dates_per_file = sorted(
        sorted(pq.ParquetFile(file).read()["run_date"].to_pylist())
        for file in compacted_files
    )
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(dates_per_file))
    assert trails(log.read()) == list(range(1, 13))
