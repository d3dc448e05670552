"""Parse typed station readings from downloaded CSV files whose column layout varies per file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc_nulls_last,
    exists,
    get,
    posexplode,
    regexp_extract,
    size,
    split,
    when,
)

from mudcast.functions.dates import parse_date
from mudcast.functions.text import csv_fields, is_plain_number
from mudcast.operators.columns import with_column_evaluated_once
from mudcast.operators.ranking import first_per_key
from mudcast.schemas import MEASURES

# Maps output column names to CSV header names.
HEADERS = {
    "station": "STATION",
    "station_name": "NAME",
    "obs_date": "DATE",
    **{m: m.upper() for m in MEASURES},
}

READING_KEY = ("station", "obs_date")

# When a reading has several revisions, the one that sorts highest on these columns is kept.
REVISION_ORDER = ("received_at", "file_id", "line_no")


def explode_data_lines(downloads_df: DataFrame) -> DataFrame:
    """Explode ``body`` to one row per non-empty data ``line``, with ``header``, ``line_no`` and the other columns."""
    header = csv_fields(regexp_extract("body", r"^([^\r\n]*)", 1))
    with_header_df = with_column_evaluated_once(downloads_df, "header", header)
    lines_df = with_header_df.select(
        "*", posexplode(split("body", r"\r?\n")).alias("index", "line")
    )
    data_df = lines_df.where((col("index") > 0) & (col("line") != "")).withColumn(
        "line_no", col("index") + 1
    )
    # Rebalance to spread very large files across partitions and coalesce many small ones.
    return data_df.drop("body", "index").hint("rebalance")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` using the column names in its ``header``, passing other columns through.

    Valid rows have typed values and a null ``reason``. Rejected rows have a rejection ``reason`` and
    retain the raw ``line``.
    """
    indices = array(
        *(array_position("header", name).cast("int") - 1 for name in HEADERS.values())
    )
    fields_df = with_column_evaluated_once(
        lines_df.withColumn("places", indices), "fields", csv_fields(col("line"))
    )
    raw_values = {
        name: get("fields", col("places")[index]) for index, name in enumerate(HEADERS)
    }
    raw_measures = array(*(raw_values[measure] for measure in MEASURES))
    reason = (
        when(size("fields") != size("header"), "field_count")
        .when(raw_values["station"].isNull(), "no_station")
        .when(parse_date(raw_values["obs_date"]).isNull(), "bad_date")
        .when(exists(raw_measures, lambda value: ~is_plain_number(value)), "bad_number")
    )
    return with_column_evaluated_once(fields_df, "reason", reason).select(
        *lines_df.drop("header", "line").columns,
        raw_values["station"].alias("station"),
        raw_values["station_name"].alias("station_name"),
        parse_date(raw_values["obs_date"]).alias("obs_date"),
        *(
            raw_values[measure].try_cast("double").alias(measure)
            for measure in MEASURES
        ),
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("line"),
    )


def valid_revisions(readings_df: DataFrame) -> DataFrame:
    """Return the latest revision of each reading. Rows with no source file have a null revision and rank last."""
    return first_per_key(
        readings_df, READING_KEY, [desc_nulls_last(name) for name in REVISION_ORDER]
    )
