"""Test reading quoted CSV across input splits against Python's ``csv`` module. The malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import lit, right, spark_partition_id

from mudcast.runtime import setting
from mudcast.sources.csv_import import import_csv
from mudcast.sources.csv_records import read_records
from mudcast.sources.inputs import read_input

CSV_FRAGMENTS = [
    "a",
    "é😀",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    " ",
    '",',
    ',"',
    '\n"',
    '"\n',
    "1,x,y\n",
]


def override_split_size(spark, split_bytes):
    return setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))


def to_csv_bytes(rows, **options):
    buffer = io.StringIO()
    csv.writer(buffer, **options).writerows(rows)
    return buffer.getvalue().encode()


def generate_edge_case_rows(seed, num_rows):
    rng = random.Random(seed)
    return [
        ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(num_rows)
    ]


def fields(record):
    (row,) = csv.reader(io.StringIO(record, newline=""))
    return row


@pytest.mark.parametrize(
    ("ends", "split_bytes"),
    [(["\n", "\r\n"], 1 << 20), (["\n", "\r\n"], 331), (["\r"], 977)],
)
def test_records_round_trip_regardless_of_split_boundaries(
    spark, tmp_path, ends, split_bytes
):
    expected = []
    for line_ending in ends:
        for quoting in csv.QUOTE_MINIMAL, csv.QUOTE_ALL:
            rows = [
                ["a", "b", "c"],
                *generate_edge_case_rows(len(expected), 90),
                ["spans several splits", "2,x,y\n" * 170, ""],
            ]
            (tmp_path / f"{len(expected):04}.csv").write_bytes(
                to_csv_bytes(rows, lineterminator=line_ending, quoting=quoting)
            )
            expected += [(row, i == 0) for i, row in enumerate(rows)]
    with override_split_size(spark, split_bytes), setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"
    ):
        actual = read_records(spark, str(tmp_path)).orderBy("position").collect()
    assert [(fields(row.record), row.is_header) for row in actual] == expected
    assert not any(row.unclosed for row in actual)


def test_unbalanced_quotes_do_not_consume_following_lines(spark, tmp_path):
    lines = [
        "",
        "id,note",
        '1,5" of snow',
        '2,"stray',
        "3,x",
        '4,"fine"',
        '5,"two',
        "",
        'lines"',
    ]
    lines += ['6,"too long', "y" * 99, 'z"', '7,"never closed', "", "8,x"]
    (tmp_path / "posts.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "void.csv").touch()
    actual = read_records(spark, str(tmp_path), record_bytes=100).collect()
    expected = {
        line_no: line for line_no, line in enumerate(lines, 1) if line and line_no != 9
    }
    assert {row.line_no: row.record for row in actual} == expected | {
        7: '5,"two\n\nlines"'
    }
    assert {row.line_no for row in actual if row.unclosed} == {4, 10, 13}
    assert [row.line_no for row in actual if row.is_header] == [2]


def test_large_file_is_imported_in_parallel_and_preserves_line_order(spark, tmp_path):
    notes = [f'day {i}\n"wet", they say' if i % 3 else f"day {i}" for i in range(3000)]
    csv_path = tmp_path / "posts.csv"
    rows = [["2023-01-01", "ridge", "open", note] for note in notes]
    csv_path.write_bytes(
        to_csv_bytes([["posted", "trail", "status", "note"], *rows])
        + b'2023-01-02,ridge,open,"cut off'
    )
    with override_split_size(spark, 12_000):
        records_with_partition = (
            read_records(spark, str(csv_path))
            .select("record", spark_partition_id())
            .collect()
        )
        rejected_df = import_csv(spark, str(csv_path), str(tmp_path), "status_updates")
    assert (
        len(
            {
                partition_id
                for record, partition_id in records_with_partition
                if "\n" not in record
            }
        )
        > 10
    )
    assert [(row.line_no, row.reason) for row in rejected_df.collect()] == [
        (5002, "unclosed_quote")
    ]
    imported = (
        read_input(spark, str(tmp_path), "status_updates")
        .orderBy("update_id")
        .collect()
    )
    assert [row.note for row in imported] == notes


def test_header_only_file_gives_empty_table(spark, tmp_path):
    (tmp_path / "trails.csv").write_text(",Trail,Latitude,Longitude,remark,remark")
    assert import_csv(
        spark, f"{tmp_path}/trails.csv", str(tmp_path), "trail_locations"
    ).isEmpty()
    assert read_input(spark, str(tmp_path), "trail_locations").isEmpty()


def test_files_without_multiline_fields_are_not_rescanned(spark, tmp_path, capsys):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(f'trail,note\n"{name}, North",dry\n')
    records_df = read_records(spark, str(tmp_path))
    records_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    actual_df = records_df.where("not is_header").select(
        right("file", lit(5)), "line_no", "position", "record"
    )
    assert sorted(actual_df.collect()) == [
        ("a.csv", 2, 2, '"a, North",dry'),
        ("b.csv", 2, 4, '"b, North",dry'),
    ]
