"""Read records from multiline CSV files in parallel across file splits.

A split can start inside a quoted field, which is why Spark's multiline reader uses one task per file. Here, a first
pass summarises each split for both possible start states (inside and outside quotes), and chaining the summaries gives
each split's actual start state. The splits are then processed independently, and only the lines of multiline records
are shuffled for reassembly.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    floor,
    forall,
    from_json,
    inline,
    left,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mudcast.sources import files

# Exclusive size limit for a multiline record. At or above it, the opening quote is treated as a stray quote.
MAX_RECORD_BYTES = 16 << 20

_HEAD_BYTES = 1 << 16
_FIRST_LINE_PATTERN = re.compile(rb'(?:"[^"]*"|[^"\r\n])*+(?P<end>\r?\n|\r)')

# A quote opens a quoted field only at the start of a field. Possessive quantifiers avoid backtracking on long lines.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_VALID_CLOSING_QUOTE_PATTERN = rf'\A{_OPEN_QUOTE_PATTERN}(?:\z|",|"\r?\z)'

_CURSOR_TYPE = (
    "struct<quoted boolean, lines long, filled long, offset long, opened_at long>"
)
_POSITIONED_LINE_SCHEMA = "file_no int, line string, line_no long, position long, is_header boolean, opened_at long, offset long"


class Cursor(NamedTuple):
    """Parser state after reading ``lines`` lines of a file, of which ``filled`` are non-blank.

    ``opened_at`` is the byte offset at which the most recent record started.
    """

    quoted: bool = False
    lines: int = 0
    filled: int = 0
    offset: int = 0
    opened_at: int = -1

    def along(self, batch: pa.RecordBatch) -> "Cursor":
        """Return the state after each line in ``batch``, as a cursor of arrays.

        A line preserves, toggles or resets the quote state, so only the toggles since the last reset matter.
        """
        outside, inside, non_blank, line_bytes = (
            np.asarray(batch[name]) for name in ("outside", "inside", "filled", "size")
        )
        toggle_parity = np.logical_xor.accumulate(outside & ~inside)
        line_numbers = np.arange(1, len(batch) + 1)
        last_reset = np.maximum.accumulate(np.where(outside == inside, line_numbers, 0))
        quoted = (
            np.append(self.quoted, outside ^ toggle_parity)[last_reset] ^ toggle_parity
        )
        is_continuation = np.append(self.quoted, quoted[:-1])
        offset = self.offset + line_bytes.cumsum()
        opened_at = np.maximum.accumulate(
            np.where(is_continuation, self.opened_at, offset - line_bytes)
        )
        return Cursor(
            quoted,
            self.lines + line_numbers,
            self.filled + non_blank.cumsum(),
            offset,
            opened_at,
        )

    def last(self) -> "Cursor":
        """Return the final state from the arrays produced by ``along``."""
        return Cursor(*(states[-1].item() for states in self))

    def then(self, split_state: "Cursor") -> "Cursor":
        """Return the state after the next split, given that split's end state relative to its own start."""
        opened_at = (
            self.opened_at
            if split_state.opened_at < 0
            else self.offset + split_state.opened_at
        )
        counts = (
            self.lines + split_state.lines,
            self.filled + split_state.filled,
            self.offset + split_state.offset,
        )
        return Cursor(split_state.quoted, *counts, opened_at)


def _detect_line_separator(spark: SparkSession, path: str | list[str]) -> str:
    """Return CR if the first line ends in a bare CR, otherwise LF."""
    for uri in sorted(spark.read.text(path).inputFiles()):
        if first_line := _FIRST_LINE_PATTERN.match(
            files.read_head_bytes(spark, uri, _HEAD_BYTES)
        ):
            return first_line["end"][-1:].decode()
    return "\n"


def _is_non_blank() -> Column:
    return ~col("line").isin("", "\r")


def _read_lines(spark: SparkSession, path: str | list[str], line_sep: str) -> DataFrame:
    """Read lines and flag whether each ends in quotes for both start states: ``outside`` and ``inside`` quotes."""
    line = col("line")
    file_path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    raw_df = spark.read.text(path, lineSep=line_sep).select(
        file_path, block_start, xxhash64(file_path, block_start), "value"
    )
    return raw_df.toDF("file", "start", "split", "line").withColumns(
        {
            "outside": line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN),
            "inside": ~line.contains('"')
            | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN),
            "filled": _is_non_blank(),
            "size": octet_length(line).cast("long") + 1,
        }
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        return (
            batch[start:end]
            for start, end in pairwise([0, *boundaries, len(batch)])
            if start < end
        )

    return groupby(
        (chunk for batch in batches for chunk in slice_by_split(batch)),
        lambda chunk: chunk["split"][0].as_py(),
    )


def _summarise_splits(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in _group_by_split(batches):
        end_states, has_open_quote = [Cursor(quoted=False), Cursor(quoted=True)], False
        for chunk in chunks:
            end_states = [state.along(chunk).last() for state in end_states]
            has_open_quote |= chunk["outside"].true_count > 0
        split_metadata = chunk[:1].select(["file", "start", "split"]).to_pylist()[0]
        yield pa.RecordBatch.from_pylist(
            [
                {
                    **split_metadata,
                    "ends": [state._asdict() for state in end_states],
                    "opens": has_open_quote,
                }
            ],
            schema,
        )


def _compute_split_start_states(summaries: Sequence[Row]) -> dict[int, tuple]:
    """Map each split ID to (file index in name order, line count of preceding files, *start state)."""
    start_states, preceding_lines = {}, 0
    for file_no, (_, file_summaries) in enumerate(
        groupby(sorted(summaries), lambda summary: summary.file)
    ):
        cursor = Cursor()
        for summary in file_summaries:
            start_states[summary.split] = (file_no, preceding_lines, *cursor)
            cursor = cursor.then(Cursor(*summary.ends[cursor.quoted]))
        preceding_lines += cursor.lines
    return start_states


def _assign_line_positions(
    lines_df: DataFrame, start_states: Broadcast, *, whole: bool
) -> DataFrame:
    """Return lines with their positions: single-line records if ``whole``, otherwise the lines of multiline records."""

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, chunks in _group_by_split(batches):
            if split_id not in start_states.value:
                raise RuntimeError(
                    "The CSV files, or the size of their splits, changed while they were being read."
                )
            file_no, preceding_lines, *start_state = start_states.value[split_id]
            cursor = Cursor(*start_state)
            for chunk in chunks:
                line_states = cursor.along(chunk)
                is_multiline = line_states.quoted | np.append(
                    cursor.quoted, line_states.quoted[:-1]
                )
                columns = {
                    "file_no": np.full(len(chunk), file_no, np.int32),
                    "line": chunk["line"],
                    "line_no": line_states.lines,
                    "position": preceding_lines + line_states.lines,
                    "is_header": line_states.filled == 1,
                    "opened_at": line_states.opened_at,
                    "offset": line_states.offset,
                }
                yield pa.record_batch(columns).filter(is_multiline != whole)
                cursor = line_states.last()

    return lines_df.drop("file", "start").mapInArrow(
        add_positions, _POSITIONED_LINE_SCHEMA
    )


def _merge_multiline_records(
    lines_df: DataFrame, line_sep: str, record_bytes: int
) -> DataFrame:
    """Merge the lines of each multiline record into one row, or keep them separate if the record is malformed."""
    # Bucket by byte offset so the lines after a stray quote are not all shuffled to a single task.
    offset_bucket = floor((col("offset") - col("opened_at")) / record_bytes).alias(
        "stretch"
    )
    sorted_lines = sort_array(
        collect_list(struct("line_no", "position", "is_header", "line"))
    ).alias("lines")
    grouped_df = lines_df.groupBy("file_no", "opened_at", offset_bucket).agg(
        sorted_lines
    )
    record_text = array_join("lines.line", line_sep)
    continuation_lines = F.slice("lines.line", 2, size("lines"))
    has_valid_quotes = forall(
        continuation_lines,
        lambda line: concat(lit('"'), line).rlike(_VALID_CLOSING_QUOTE_PATTERN),
    )
    is_well_formed = (
        (col("stretch") == 0)
        & has_valid_quotes
        & ~record_text.rlike(_ENDS_IN_QUOTES_PATTERN)
    )
    merged_record = array(col("lines")[0].withField("line", record_text))
    records_df = grouped_df.select(
        "file_no", inline(when(is_well_formed, merged_record).otherwise(col("lines")))
    )
    return records_df.withColumn("unclosed", col("line").rlike(_ENDS_IN_QUOTES_PATTERN))


def read_records(
    spark: SparkSession, path: str | list[str], record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the raw text of every non-blank ``record`` in UTF-8 CSV files, regardless of how Spark splits them.

    Each record has its ``file``, its starting ``line_no``, an ``is_header`` flag, and that line's ``position`` across
    all files in name order. Lines must end in LF or CRLF, unless all files use CR.

    A stray quote does not consume the lines after it. If a multiline quoted field is never closed, is closed
    mid-field, or makes its record reach ``record_bytes``, its lines are returned individually, and those that end
    inside quotes are flagged ``unclosed``.
    """
    line_sep = _detect_line_separator(spark, path)
    lines_df = _read_lines(spark, path, line_sep)
    summary_schema = StructType.fromDDL(
        f"file string, start long, split long, ends array<{_CURSOR_TYPE}>, opens boolean"
    )
    # Safe to collect: there is only one small row per file split.
    summaries = (
        lines_df.drop("line")
        .mapInArrow(
            partial(_summarise_splits, to_arrow_schema(summary_schema)), summary_schema
        )
        .collect()
    )
    start_states = spark.sparkContext.broadcast(_compute_split_start_states(summaries))
    multiline_df = _merge_multiline_records(
        _assign_line_positions(lines_df, start_states, whole=False),
        line_sep,
        record_bytes,
    )
    if not any(summary.opens for summary in summaries):
        # Every line is a complete record, so skip the merge and avoid re-evaluating the quote patterns.
        multiline_df = multiline_df.limit(0)
        lines_df = lines_df.withColumns({"outside": lit(False), "inside": lit(True)})
    single_line_df = (
        _assign_line_positions(lines_df, start_states, whole=True)
        .withColumn("unclosed", lit(False))
        .select(multiline_df.columns)
    )
    line = col("line")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    # Paths are often longer than lines, so rows carry only a file index and the path is looked up at the end.
    file_paths = from_json(
        lit(json.dumps(sorted({summary.file for summary in summaries}))),
        "array<string>",
    )
    records_df = single_line_df.union(multiline_df).where(_is_non_blank())
    return records_df.select(
        file_paths[col("file_no")].alias("file"), "*", record.alias("record")
    ).drop("file_no", "line")
