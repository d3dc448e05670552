"""Test WARC round trips and best-effort parsing of third-party or corrupt archives."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from mudcast.llm import warc
from mudcast.llm.queries import archived_pages
from mudcast.llm.warc_format import gzip_record, parse_records
from tests.llm.texts import normalise_row_order

PAGE_SCHEMA = "page_id long, url string, html string"
EMPTY_DIGEST = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
ABC_DIGEST = "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


def record(record_type, record_id, concurrent_to=None, refers_to=None):
    link_headers = {"WARC-Concurrent-To": concurrent_to, "WARC-Refers-To": refers_to}
    return gzip_record(
        {"WARC-Type": record_type, "WARC-Record-ID": record_id, **link_headers},
        record_id.encode(),
    )


def test_pages_round_trip(spark, frame, out_dir):
    # Synthetic page whose content looks like a WARC record boundary.
    boundary_html = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [
        (5, "http://a.example/x?y#z", boundary_html),
        (2, "http://b.example", boundary_html),
        (7, "//c.example", "x" * 2**24),
    ]
    warc.write_pages(
        frame(pages, PAGE_SCHEMA).selectExpr("*", "1 AS payload", "2 AS serial"),
        out_dir,
    )
    captures = warc.assemble_captures(warc.read_records(spark, out_dir)).collect()

    actual = [
        (
            row.metadata[0].payload,
            row.target_uri,
            (row.original or row.response).payload,
        )
        for row in captures
    ]
    expected = [
        (b"page-id: %d\r\n" % page_id, url, html.encode())
        for page_id, url, html in pages
    ]
    assert normalise_row_order(actual) == normalise_row_order(expected)
    (revisit,) = (row for row in captures if row.response.record_type == "revisit")
    assert (revisit.response.payload, revisit.original.target_uri) == (
        b"",
        "http://b.example",
    )
    assert revisit.request.http_head == "GET /x?y HTTP/1.1\r\nHost: a.example"
    remaining = b"".join(file.read_bytes() for file in Path(out_dir).glob("*.warc.gz"))
    gzip_members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member[:10] for member in gzip_members if member] == 9 * [b"WARC/1.1\r\n"]


def test_large_partition_is_split_into_files_at_page_boundaries(spark, frame, out_dir):
    pages = [
        (page_id, "http://a.example", f"{page_id:05}" * 2000) for page_id in range(40)
    ]
    warc.write_pages(frame(pages, PAGE_SCHEMA).coalesce(1), out_dir, file_bytes=55_000)
    archives = [
        list(parse_records(file.read_bytes()))
        for file in Path(out_dir).glob("*.warc.gz")
    ]
    record_types = [
        [parsed["record_type"] for parsed in archive] for archive in archives
    ]
    assert record_types == 8 * [5 * ["request", "response", "metadata"]]
    payloads = sorted(
        parsed["payload"].decode() for archive in archives for parsed in archive[1::3]
    )
    assert payloads == [html for _, _, html in pages]


@pytest.mark.parametrize("empty", [False, True])
def test_null_and_duplicate_pages_are_all_archived(spark, frame, tmp_path, empty):
    pages = [
        (4, None, None),
        (3, "a b\r\nc: d", ""),
        (None, "u", "abc"),
        (9, "u", "abc"),
        (9, "u", "abc"),
    ]
    expected = [
        (4, 0, EMPTY_DIGEST, "revisit", 3),
        (3, 0, EMPTY_DIGEST, "response", None),
    ]
    expected += [(page_id, 3, ABC_DIGEST, "revisit", 9) for page_id in (None, 9)]
    expected += [(9, 3, ABC_DIGEST, "response", None)]
    frame([] if empty else pages, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert normalise_row_order(
        archived_pages(spark, str(tmp_path))
    ) == normalise_row_order([] if empty else expected)


def test_random_pages_match_brute_force_digests_and_deduplication(
    spark, frame, pick, tmp_path
):
    bodies = [
        None,
        "",
        *("".join(pick.choices("a\r\n\0é😀", k=pick.randrange(9))) for _ in range(150)),
    ]
    pages = [
        (page_id, None, pick.choice(bodies))
        for page_id in pick.sample(range(-999, 999), 400)
    ]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id for other_id, _, body in pages if (body or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    frame(pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert normalise_row_order(
        archived_pages(spark, str(tmp_path))
    ) == normalise_row_order(expected)


def test_assembles_captures_across_files_with_links_in_either_direction(
    spark, tmp_path
):
    records_a = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m1", "q1"),
    ]
    records_a += [record("request", "q2", "r2"), record("metadata", "orphan", "gone")]
    records_a += [record("revisit", "r3", None, "gone")]
    records_b = [
        record("response", "r1", "q1"),
        record("revisit", "r2", None, "r1"),
        record("metadata", "m2", "r1"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(2 * records_b)))
    conflicting_columns = ["id", "record", "place", "capture_id", "response", "col"]
    records_df = warc.read_records(spark, str(tmp_path)).selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    captures_df = warc.assemble_captures(records_df)
    assert {
        row.response[name]
        for row in captures_df.collect()
        for name in conflicting_columns
    } == {"mine"}
    actual_df = captures_df.select(
        "capture_id", "request.record_id", "metadata.record_id", "original.record_id"
    )
    assert normalise_row_order(actual_df) == [
        ("r1", "q1", ("m1", "m2"), None),
        ("r2", "q2", (), "r1"),
        ("r3", None, (), None),
    ]


def test_reports_corrupt_records_and_parses_valid_ones():
    def parse_record_ids(content):
        return [parsed.get("record_id", "error") for parsed in parse_records(content)]

    # All of these archives are intentionally corrupted.
    first, second = (
        gzip.decompress(record("resource", record_id)) for record_id in ("one", "two")
    )
    assert parse_record_ids(first + b"noise\nmore noise\n" + second) == [
        "one",
        "error",
        "two",
    ]
    assert parse_record_ids(first.replace(b"Length: 3", b"Length: -3") + second) == [
        "error",
        "two",
    ]
    assert (
        parse_record_ids(first + second[:-6])
        == parse_record_ids(first + second[:20])
        == ["one", "error"]
    )
    assert parse_record_ids(
        record("resource", "one") + record("resource", "two")[:-30]
    ) == ["one", "error"]
    assert parse_record_ids(b"") == []


def test_parses_folded_and_repeated_headers():
    header = b"WARC/1.0\nwarc-type: metadata\nWARC-Concurrent-To: <a>\nWARC-Concurrent-To:\n <b>\nContent-Length: 0\n\n"
    (parsed,) = parse_records(header)
    assert (parsed["record_type"], parsed["concurrent_to"]) == (
        "metadata",
        ["<a>", "<b>"],
    )
