"""Storage tests: round trips are lossless, writes are idempotent, and uncommitted loads are invisible."""

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    format_string,
    length,
    lit,
    raise_error,
    spark_partition_id,
)

from mudcast.plans.features import scoring_backfill, training_table
from mudcast.plans.features_sql import SCORING_BACKFILL
from mudcast.plans.stations import merge_downloads, station_csv_ingest, stored_readings
from mudcast.plans.stations_sql import STATION_UPSERT
from mudcast.plans.status import status_ingest
from mudcast.runtime import setting
from mudcast.sources import board_export, csv_files
from mudcast.sources.board_export import BoardExport
from mudcast.sources.csv_files import read_csv
from mudcast.sources.csv_import import import_csv
from mudcast.sources.downloads import DownloadFolder, read_downloads
from mudcast.sources.inputs import read_input
from mudcast.sources.store import Store
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    to_multiset,
    collect_column,
    day,
    append_input_files,
    stopped_before_marking,
    unreadable,
)

EDGE_CASE_NAMES = [
    "",
    " padded ",
    'a "quote"',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "back\\",
    "#1",
    "é😀",
    "null",
]
EDGE_CASE_NAMES += ["A", "a", "a.`b"]


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


def test_append_is_idempotent_per_load_label(spark, store):
    table = store.table("numbers")
    df = spark.createDataFrame([(1,), (1,)], "n int")
    assert [
        table.append(df, label) for label in ("first", "06:30/b.c", "06:30/b.c")
    ] == [True, True, False]
    assert table.read().count() == 4
    assert table.read_load("first").count() == 2


def test_interrupted_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers").replace(spark.range(2))
    with stopped_before_marking("numbers"):
        table.replace(spark.range(5))
    assert collect_column(table.read(), "id") == [0, 1]
    assert table.superseded() == []
    assert collect_column(table.replace(spark.range(3)).read(), "id") == [0, 1, 2]
    assert [Path(folder).name for folder in table.superseded()] == [
        "load=000000001",
        "load=000000002",
    ]


def test_missing_table_reads_as_empty_and_raises_when_required(store):
    assert store.table("absent", "n int").read().collect() == []
    with pytest.raises(FileNotFoundError):
        store.table("absent", "n int").require()


def test_output_path_supports_special_characters(spark, tmp_path):
    table = Store(spark, str(tmp_path / "my [odd] {folder} 100%")).table("numbers")
    assert collect_column(table.replace(spark.range(2)).read(), "id") == [0, 1]


def test_csv_round_trip_preserves_edge_case_strings_and_float_precision(spark, store):
    records = [
        (name, day(1), 0.1 + 0.2 * i, None)
        for i, name in enumerate([*EDGE_CASE_NAMES, None])
    ]
    df = spark.createDataFrame(
        records, "trail string, day date, prcp double, target int"
    )
    assert to_multiset(store.csv("sheet").replace(df).read()) == Counter(records)


def test_read_csv_skips_unnamed_index_and_matches_columns_by_name(spark, tmp_path):
    csv_path = tmp_path / "indexed.csv"
    csv_path.write_text(",prcp,trail\n0,0.5,A\n")
    assert list(
        to_multiset(read_csv(spark, str(csv_path), "trail string, prcp double"))
    ) == [("A", 0.5)]
    assert read_csv(spark, str(csv_path)).dtypes == [
        ("prcp", "double"),
        ("trail", "string"),
    ]
    with pytest.raises(ValueError, match="day"):
        read_csv(spark, str(csv_path), "day date")


def test_builds_training_table_from_imported_csv_files(spark, tmp_path):
    updates_csv = tmp_path / "posts.csv"
    readings_csv = tmp_path / "readings.csv"
    data_dir = str(tmp_path / "inputs")
    updates_csv.write_text(
        ",date,Trail,status\n0,2023-01-01T08:00-05:00,A,closed\n1,2023-01-01T08:00-05:00,A,open\n"
    )
    readings_csv.write_text(
        '"STATION","NAME","DATE","PRCP","SNOW","TMAX"\n"WX0000000","A, B","2023-01-01","0.25","0",""\n'
    )
    import_csv(spark, str(updates_csv), data_dir, "status_updates", posted="date")
    import_csv(
        spark,
        str(readings_csv),
        data_dir,
        "station_days",
        obs_date="DATE",
        station_name="NAME",
    )
    assert list(to_multiset(training_table(spark, data_dir))) == [
        ("A", day(1), 1, 0.25, 0.25, 0.25, 0.0)
    ]
    with pytest.raises(Exception, match="already exists"):
        import_csv(spark, str(updates_csv), data_dir, "status_updates", posted="date")


def test_board_export_has_one_sorted_column_per_listed_trail(spark, store):
    cells = [
        (day(2), "b", 20.5),
        (day(1), "b", None),
        (day(1), "B", 10.0),
        (day(1), "unlisted", 1.0),
    ]
    export = BoardExport(spark, store.path("board"), ["b", "no rows", "B"])
    export.replace(spark.createDataFrame(cells, export.schema))
    (csv_path,) = Path(export.folders()[0]).glob("*.csv")
    assert (
        csv_path.read_text()
        == "day,B,b,no rows\n2023-01-01,10.0,,\n2023-01-02,,20.5,\n"
    )


@pytest.mark.parametrize("trails", [EDGE_CASE_NAMES, []])
def test_board_export_is_readable_without_the_trail_list(spark, store, trails):
    cells = [(day(1 + i % 3), name, i / 3) for i, name in enumerate(trails)]
    export = BoardExport(spark, store.path("board"), trails)
    export.replace(spark.createDataFrame(cells, export.schema))
    assert to_multiset(BoardExport(spark, export.path).read()) == Counter(cells)


def test_regional_boards_are_plain_csv_with_a_sorted_column_per_trail(spark, store):
    cells = [
        ("A/b=%", name, day(1 + i % 2), i / 3) for i, name in enumerate(EDGE_CASE_NAMES)
    ] + [("", "alone", day(5), None)]
    df = spark.createDataFrame(
        cells, "station string, trail string, day date, percent double"
    )
    boards = store.regional_boards.replace(df)
    parsed_csvs = sorted(
        (
            list(csv.reader(file.open(newline="")))
            for file in Path(boards.path).rglob("board.csv")
        ),
        key=len,
    )
    assert parsed_csvs[0] == [["Date", "alone"], ["2023-01-05", ""]]
    assert parsed_csvs[1][0] == ["Date", *sorted(EDGE_CASE_NAMES)] and parsed_csvs[1][
        1
    ][:2] == ["2023-01-01", "0.0"]
    actual_df = boards.read().drop("row_no", "column_no")
    assert (
        to_multiset(actual_df) >= Counter(cells)
        and actual_df.count() == 2 * len(EDGE_CASE_NAMES) + 1
    )


def test_board_with_100_000_trails_is_written_and_read_field_by_field(
    spark, store, monkeypatch
):
    trails_df = spark.range(100_000).withColumn(
        "trail", format_string("Trail, %06d", "id")
    )
    cells_df = (
        trails_df.select("*", explode(lit([0, 1, 2])))
        .where("(id + col) % 5 > 0")
        .selectExpr(
            "'Å +1' AS station",
            "trail",
            "date_add('2023-01-01', col) AS day",
            "id / 1000 + col AS percent",
        )
    )
    max_lengths = []
    original_write = board_export.write_named_files

    def spy_write_named_files(fragments_df, *args):
        max_lengths.extend(fragments_df.agg(F.max(length("text"))).first())
        original_write(fragments_df, *args)

    monkeypatch.setattr(board_export, "write_named_files", spy_write_named_files)
    boards = store.regional_boards.replace(cells_df)
    ((header, *lines),) = (
        list(csv.reader(file.open(newline="")))
        for file in Path(boards.path).rglob("board.csv")
    )
    assert (
        header == ["Date", *(f"Trail, {i:06d}" for i in range(100_000))]
        and max_lengths[0] < 30
    )
    assert [len(line) for line in lines] == 3 * [100_001] and lines[0][:3] == [
        "2023-01-01",
        "",
        "0.001",
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500000"):
        actual = boards.read().toArrow()
    assert len(actual) == 300_000
    expected_df = cells_df.selectExpr(
        "*", "day(day) AS row_no", "int(right(trail, 6)) + 1 AS column_no"
    )
    assert_same_rows(
        actual.drop_null(), expected_df.select(actual.column_names).toArrow()
    )


def test_overwriting_one_date_partition_leaves_others_unchanged(spark, store):
    table = store.dated("features", "value string, run_date date")
    table.replace_dates(
        spark.createDataFrame(
            [("old", day(1)), ("old", day(2)), ("older", day(2))], table.schema
        )
    )
    first_folder = table.dates()[day(1)]
    table.replace_dates(spark.createDataFrame([("new", day(2))], table.schema))
    assert to_multiset(table.read()) == Counter([("old", day(1)), ("new", day(2))])
    assert table.dates()[day(1)] == first_folder


def test_rerunning_backfill_for_one_date_preserves_all_runs(spark, store, awkward_dir):
    scoring_backfill(spark, awkward_dir, out_dir=store.root)
    rebuilt_df = scoring_backfill(
        spark, awkward_dir, out_dir=store.root, run_dates=[day(119)]
    )
    assert_same_rows(rebuilt_df, run_sql(SCORING_BACKFILL, awkward_dir))


def test_snapshot_is_written_once_and_only_if_complete_and_non_empty(spark, store):
    table = store.dated("snapshots", "value string, run_date date")

    def make_snapshot_df(value, *day_numbers):
        return spark.createDataFrame(
            [(value, day(n)) for n in day_numbers], table.schema
        )

    with stopped_before_marking("snapshots"):
        table.snapshot(make_snapshot_df("half-written", 1, 2))
    assert collect_column(
        table.snapshot(make_snapshot_df("early", 1, 3), [day(1), day(2)]), "value"
    ) == ["early"]
    assert collect_column(
        table.snapshot(make_snapshot_df("late", 1, 2)), "value", "run_date"
    ) == ["early", "late"]
    failing_df = make_snapshot_df("", 1).withColumn(
        "value", raise_error("built again").cast("string")
    )
    assert collect_column(table.snapshot(failing_df, [day(1)]), "value") == ["early"]


def test_upsert_reads_and_writes_only_affected_partitions(spark, store):
    table = store.merged("totals", "key int, value bigint", floor(col("key") / 10))

    def upsert_totals(label, *records):
        df = spark.createDataFrame(records, table.schema)
        table.upsert(
            df,
            lambda combined_df: combined_df.groupBy("key").agg(
                F.sum("value").alias("value")
            ),
            label,
        )

    upsert_totals("first", (-1, 1), (1, 1), (1, 1), (11, 1), (12, 1))
    unaffected_dirs = table.folders()[:2]
    with unreadable(unaffected_dirs):
        upsert_totals("second", (11, 5), (21, 7))
        upsert_totals("second", (11, 5))
        upsert_totals("empty")
    assert to_multiset(table.read()) == Counter(
        [(-1, 1), (1, 2), (11, 6), (12, 1), (21, 7)]
    )
    assert table.folders() == [
        *unaffected_dirs,
        *(f"{table.path}/load=000000002/part={part}" for part in (1, 2)),
    ]
    assert [
        collect_column(df, "value", "key") for df in table.rewritten_by("second")
    ] == [[1, 1], [6, 1, 7]]


def test_prediction_log_preserves_all_rows_and_partitions_by_run_date(
    spark, store, awkward_dir
):
    log_df = read_input(spark, awkward_dir, "prediction_log")
    store.prediction_log.append(log_df, "history")
    stored_df = store.prediction_log.read()
    assert stored_df.count() == log_df.count()
    assert stored_df.select(log_df.columns).exceptAll(log_df).isEmpty()
    assert list(
        Path(store.prediction_log.path).glob("load=*/run_date=2023-04-30/*.parquet")
    )


def test_strict_ingest_fails_on_unknown_status_and_preserves_stored_updates(
    spark, store, awkward_dir
):
    valid_count = (
        status_ingest(spark, awkward_dir, out_dir=store.root)
        .where("verdict = 'valid'")
        .count()
    )
    with pytest.raises(Exception, match="Unknown status '.*' in update"):
        status_ingest(spark, awkward_dir, out_dir=store.root, strict=True)
    assert store.table("status_updates").read().count() == valid_count


def test_each_download_is_landed_once_as_a_separate_file(spark, store, awkward_dir):
    downloads_df = read_input(spark, awkward_dir, "station_files")
    folder = DownloadFolder(spark, store.path("downloads"))
    folder.land(downloads_df.where("file_id < 4")).land(downloads_df).land(downloads_df)
    landed_files = list(Path(folder.path).rglob("*.csv"))
    assert (
        len(folder.loads()) == len({file.parent for file in landed_files}) == 2
        and len(landed_files) == downloads_df.count()
    )
    bodies = {int(file.stem): file.read_bytes().decode() for file in landed_files}
    assert bodies == dict(downloads_df.select("file_id", "body").collect())


def test_large_download_is_split_across_tasks_and_keeps_header_and_line_numbers(
    spark, tmp_path, monkeypatch
):
    lines = [
        "" if line_no % 7 == 0 else f"{line_no},é{'x' * (line_no % 50)}"
        for line_no in range(2, 5000)
    ]
    lines[100] += 30_000 * "x"
    Path(tmp_path, "1.csv").write_bytes("\r\n".join(['"A,a",B', *lines]).encode())
    Path(tmp_path, "2.csv").write_text("C\nsmall\n")
    partition_counts = []
    original_materialise = csv_files.materialise

    def spy_materialise(df):
        partition_counts.append(df.select(spark_partition_id()).distinct().count())
        return original_materialise(df)

    monkeypatch.setattr(csv_files, "materialise", spy_materialise)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        actual = sorted(map(tuple, read_downloads(spark, str(tmp_path)).collect()))
    expected = [
        (1, line_no, line, ["A,a", "B"])
        for line_no, line in enumerate(lines, 2)
        if line
    ]
    assert actual == [*expected, (2, 2, "small", ["C"])] and partition_counts[0] > 10


def test_every_data_line_is_accepted_or_quarantined_once(
    spark, store, awkward_dir, tmp_path
):
    downloads = read_input(spark, awkward_dir, "station_files").toArrow()
    with stopped_before_marking("downloaded_readings"):
        station_csv_ingest(
            spark,
            append_input_files(tmp_path, station_files=downloads[:4]),
            out_dir=store.root,
        )
    accepted_df = station_csv_ingest(
        spark,
        append_input_files(tmp_path, station_files=downloads[4:]),
        out_dir=store.root,
    )
    reason_counts = Counter(
        collect_column(store.quarantine("station_files").read(), "reason")
    )
    assert accepted_df.count() == 7
    assert reason_counts == {
        "field_count": 3,
        "no_station": 2,
        "bad_date": 2,
        "bad_number": 4,
    }


def test_merge_downloads_is_independent_of_batching_and_interruptions(
    spark, store, awkward_dir
):
    history_df, downloads_df = (
        read_input(spark, awkward_dir, name)
        for name in ("station_days", "station_files")
    )
    readings_table = stored_readings(store, history_df)
    merge_downloads(readings_table, downloads_df.where("file_id = 8"))
    with stopped_before_marking("station_days"):
        merge_downloads(readings_table, downloads_df)
    for batch_filter in ("file_id < 8", "file_id IN (1, 7)"):
        merge_downloads(
            stored_readings(store, history_df), downloads_df.where(batch_filter)
        )
    expected = run_sql(STATION_UPSERT, awkward_dir)
    assert_same_rows(readings_table.read().select(expected.column_names), expected)


def test_run_log_tracks_remaining_stages(store):
    log = store.run_log
    stages = ["one", "two", "three"]
    run_ts = datetime(2023, 4, 30, 6, 30)
    later_run_ts = datetime(2023, 5, 1)
    for stage in stages:
        with log.recording(run_ts, stage):
            assert log.remaining_stages(run_ts, stages)[0] == stage
    assert log.remaining_stages(run_ts, stages) == []
    with log.recording(run_ts, "one"):
        pass
    assert log.remaining_stages(run_ts, stages) == ["two", "three"]
    with log.recording(later_run_ts, "one"):
        assert log.remaining_stages(run_ts, stages) == stages
