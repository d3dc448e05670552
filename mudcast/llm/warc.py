"""Write web pages to WARC archives, read archives, and assemble their records into captures."""

import hashlib
import math
import re
from collections.abc import Collection, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from mudcast.llm.frames import (
    BATCH_BYTES,
    ColumnDict,
    ddl_to_arrow_schema,
    map_batch_iterator,
    quoted,
    split_batches,
    materialize,
)
from mudcast.llm.warc_format import (
    RECORD_SCHEMA,
    digest,
    gzip_member,
    gzip_record,
    parse_records,
    escape_uri,
)
from mudcast.sources import files
from mudcast.sources.named_files import rename_files

# The standard WARC-Profile value for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HOST_AND_PATH_PATTERN = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)"
)
CAPTURE_TYPES = ("response", "revisit", "resource")
# Approximate size of a page's three records, excluding the payload.
HEADER_BYTES = 1 << 10


def _make_record_id(*parts: object) -> str:
    """Derive a deterministic version 8 UUID from ``parts``, so that a retried task writes the same ids."""
    hex_digest = hashlib.sha1(repr(parts).encode()).hexdigest()
    return f"<urn:uuid:{hex_digest[:8]}-{hex_digest[8:12]}-8{hex_digest[12:15]}-8{hex_digest[15:18]}-{hex_digest[18:30]}>"


def _serialize_page_records(page: dict, archive: str, date: str) -> bytes:
    """Serialize one page as a request record, a response or revisit record, and a metadata record."""
    uri = escape_uri(page["url"] or "about:blank")
    payload = page["payload"]
    original = page["original"]
    host, path = HOST_AND_PATH_PATTERN.match(uri).groups("")
    capture_id = _make_record_id(archive, date, page["serial"])

    def build_record(
        record_type: str, content_type: str, block: bytes, headers: dict
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return gzip_record(
            {**common_headers, **headers, "Content-Type": content_type}, block
        )

    def build_concurrent_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        link_headers = {
            "WARC-Record-ID": _make_record_id(capture_id, record_type),
            "WARC-Concurrent-To": capture_id,
        }
        return build_record(record_type, content_type, block.encode(), link_headers)

    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Record-ID": capture_id,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if original in (None, page["serial"]):
        response = build_record(
            "response",
            "application/http; msgtype=response",
            http_head + payload,
            headers,
        )
    else:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(archive, date, original),
        }
        response = build_record(
            "revisit", "application/http; msgtype=response", http_head, headers
        )
    http_request = f"GET {path if path.startswith('/') else '/' + path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    request = build_concurrent_record(
        "request", "application/http; msgtype=request", http_request
    )
    return (
        request
        + response
        + build_concurrent_record("metadata", "application/warc-fields", fields)
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 64 << 20,
) -> None:
    """Write ``pages(page_id, url, html)`` as ``*.warc.gz`` files in a new ``folder``, one gzip member per record.

    Every row, including duplicates, becomes a request, a response and a metadata record holding its ``page-id``.
    Payloads are deduplicated: the page with the smallest id (nulls last) is written as the response and the others
    as revisits of it. Null html becomes an empty payload, and a missing URL becomes ``about:blank``. Other columns
    are ignored, and an empty DataFrame produces an archive with no records.

    Regardless of partition size, each file is capped at the number of average-sized pages that fill ``file_bytes``
    before compression, because a reader task loads a whole file into memory.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = materialize(
        pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
            length(payload).alias("bytes"),
            unhex(sha2(payload, 256)).alias("content"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    original_serial = F.min(struct(isnull("page_id"), "page_id", "serial"))[
        "serial"
    ].alias("original")
    duplicates = (
        hashed_pages.groupBy("content")
        .agg(original_serial, count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def serialize_page(page: dict) -> bytes:
        # The text writer appends a separator to each row. A gzip member under 16 MiB ends with a zero byte,
        # so drop that byte and let the separator supply it. A larger member is followed by an empty one.
        members = _serialize_page_records(page, folder, date)
        return (members + gzip_member(b"") if members[-1] else members)[:-1]

    def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        return (
            {"value": [serialize_page(page) for page in batch.to_pylist()]}
            for batch in split_batches(batches, "payload")
        )

    lines = map_batch_iterator(
        hashed_pages.join(materialize(duplicates), "content", "left").drop(
            "content", "bytes"
        ),
        serialize_partition,
        "value binary",
    )
    pages_per_file = math.ceil(
        file_bytes / (HEADER_BYTES + (hashed_pages.agg(avg("bytes")).first()[0] or 0))
    )
    writer = lines.select(col("value").cast("string")).write.option(
        "maxRecordsPerFile", pages_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    part_files = files.find(spark, folder, "part-*.txt")
    rename_files(
        spark,
        folder,
        {name: f"{name.removesuffix('.txt')}.warc.gz" for name in part_files},
    )


def read_records(
    spark: SparkSession, path: str, payloads_of: Collection[str] | None = None
) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one row per record, with its ``file`` and ``position``.

    ``payload`` is the content block after any HTTP headers; its length and digest are computed from the bytes read.
    If ``payloads_of`` is given, ``payload`` is null for all other record types.
    Corrupt data yields a row with an ``error`` and no type. Each task holds one compressed file in memory at a time.
    """
    ddl = f"file string, position long, {RECORD_SCHEMA}"
    schema = ddl_to_arrow_schema(ddl)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, record in enumerate(parse_records(content.as_py())):
                    records.append({"file": file, "position": position, **record})
                    if (
                        payloads_of is not None
                        and record.get("record_type") not in payloads_of
                    ):
                        records[-1]["payload"] = None
                    buffered_bytes += record.get("payload_bytes", 0) + 256
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_partition, ddl)
    )


def _link_concurrent_records(records: DataFrame, is_capture: Column) -> DataFrame:
    """Map the ``id`` of each non-capture record to the ``capture_id`` it is concurrent to.

    Either record may reference the other, or they may be linked through one intermediate non-capture record. A
    record linked to several captures is assigned to the one with the fewest hops, with ties broken by smallest id.
    """
    references = records.select(
        struct("id", is_capture.alias("captures")).alias("one"),
        explode("concurrent_to"),
    )
    edges = references.join(
        records.select(col("id").alias("col"), is_capture.alias("captures")), "col"
    )
    src = col("one")
    dst = struct(col("col").alias("id"), "captures")
    bidirectional = inline(
        array(
            *(
                struct(a.alias("near"), b.alias("far"))
                for a, b in [(src, dst), (dst, src)]
            )
        )
    )
    links = materialize(
        edges.select(bidirectional)
        .where(~col("near.captures"))
        .select("near.id", "far")
    )
    direct = links.where("far.captures").select(
        "id", lit(1).alias("hops"), col("far.id").alias("capture_id")
    )

    def select_nearest_capture(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("id").agg(
            F.min(struct("hops", "capture_id"))["capture_id"].alias("capture_id")
        )

    non_capture_links = links.where(~col("far.captures")).select(
        "id", col("far.id").alias("via")
    )
    if non_capture_links.isEmpty():
        return select_nearest_capture(direct)
    indirect = non_capture_links.join(
        select_nearest_capture(direct).toDF("via", "capture_id"), "via"
    ).select("id", lit(2), "capture_id")
    return select_nearest_capture(direct.union(indirect))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the rows of ``read_records``, in any order and from any files, into one nested row per capture.

    ``response`` is the response, revisit or resource record, ``request`` is its first request, ``metadata`` is the
    list of its metadata records, and ``original`` is the record a revisit refers to. Missing parts are null or
    empty. Each record is a struct of the input columns, so drop ``payload`` first if it is not needed.
    Records are deduplicated by id, keeping the first by file and position. Records that belong to no capture are
    dropped. Extra columns are preserved inside the structs regardless of their names, and an empty input yields
    no captures.
    """
    location = struct("file", "position")
    keyed_records = records.where(col("record_type").isNotNull()).select(
        coalesce("record_id", concat_ws("#", "file", "position")).alias("id"),
        struct(*map(quoted, records.columns)).alias("record"),
        location.alias("place"),
    )
    deduplicated = materialize(
        keyed_records.groupBy("id").agg(min_by("record", "place").alias("record"))
    )
    record_type = col("record.record_type")
    links = deduplicated.select("id", record_type, "record.concurrent_to")
    capture_links = _link_concurrent_records(
        links, col("record_type").isin(*CAPTURE_TYPES)
    )

    def sort_key(record: Column) -> Column:
        return struct(
            record["file"].alias("file"), record["position"].alias("position")
        )

    def compare(left: Column, right: Column) -> Column:
        return (
            when(sort_key(left) < sort_key(right), -1)
            .when(sort_key(left) > sort_key(right), 1)
            .otherwise(0)
        )

    record = col("record")
    concurrent_records = (
        deduplicated.where(record_type.isin("request", "metadata"))
        .join(capture_links, "id")
        .groupBy("capture_id")
        .agg(
            min_by(record, when(record_type == "request", sort_key(record))).alias(
                "request"
            ),
            array_sort(
                collect_list(when(record_type == "metadata", record)), compare
            ).alias("metadata"),
        )
    )
    captures = deduplicated.where(record_type.isin(*CAPTURE_TYPES)).toDF(
        "capture_id", "response"
    )
    is_revisit = (col("response.record_type") == "revisit") & col(
        "response.refers_to"
    ).isNotNull()
    originals = captures.toDF("original_id", "original")
    revisits = captures.where(is_revisit).join(
        originals, col("response.refers_to") == col("original_id"), "left"
    )
    resolved = revisits.unionByName(
        captures.where(~is_revisit), allowMissingColumns=True
    )
    return resolved.join(concurrent_records, "capture_id", "left").select(
        "capture_id",
        "response.target_uri",
        "response.date",
        "request",
        "response",
        coalesce("metadata", array()).alias("metadata"),
        "original",
    )
