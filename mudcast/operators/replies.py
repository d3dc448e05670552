"""Parse daily weather from the weather service's JSON responses.

``parse`` normalises forecast and observed responses to a common schema: the response metadata, its ``kind``,
and a ``days`` array that is null if the response is unusable. ``payload`` is retained only for unusable
responses, so valid payloads are never shuffled downstream.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    forall,
    lit,
    posexplode,
    schema_of_variant,
    shiftright,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from mudcast.functions.dates import EPOCH_RANGE, epoch_to_local_date
from mudcast.functions.text import parse_json_object
from mudcast.functions.weather import (
    expected_rain,
    forecast_mm_to_inches,
    observed_mm_to_inches,
)
from mudcast.operators.columns import with_column_evaluated_once
from mudcast.operators.ranking import first_per_key

FORECAST, OBSERVED = "forecast", "observed"
UNKNOWN_ERROR = "Unknown error"

# Lookback and forecast horizon of a run, in days. The horizon includes the run date.
OBSERVED_DAYS, FORECAST_DAYS = 7, 8

# Partial payload schemas, limited to the fields we read.
PAYLOAD_SCHEMAS = {
    FORECAST: "daily array<struct<dt bigint, temp struct<max double>, wind_speed double, pop double, rain double>>",
    OBSERVED: (
        "temperature struct<max double>, wind struct<max struct<speed double>>, precipitation struct<total double>"
    ),
}


def _day_struct(
    day: Column, tmax: Column, awnd: Column, pop: Column, prcp_raw: Column, prcp: Column
) -> Column:
    fields = {
        "day": day,
        "tmax": tmax,
        "awnd": awnd,
        "pop": pop,
        "prcp_raw": prcp_raw,
        "prcp": prcp,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _error_message(payload: Column) -> Column:
    message = parse_json_object(payload, "message variant")["message"]
    return when(
        schema_of_variant(message) == "STRING", message.cast("string")
    ).otherwise(UNKNOWN_ERROR)


def _parse_forecast_days(body: Column, time_zone: str) -> Column:
    """Parse a forecast into an array of days. A single incomplete day makes the whole response unusable."""

    def is_complete(entry: Column) -> Column:
        has_measures = (
            entry["temp"]["max"].isNotNull()
            & entry["wind_speed"].isNotNull()
            & entry["pop"].isNotNull()
        )
        return has_measures & entry["dt"].between(*EPOCH_RANGE)

    def parse_day(entry: Column) -> Column:
        inches = forecast_mm_to_inches(entry["rain"])
        pop = entry["pop"]
        day = epoch_to_local_date(entry["dt"], time_zone)
        return _day_struct(
            day,
            entry["temp"]["max"],
            entry["wind_speed"],
            pop,
            inches,
            expected_rain(inches, pop),
        )

    daily = body["daily"]
    return when(
        (size(daily) > 0) & forall(daily, is_complete), transform(daily, parse_day)
    )


def _parse_summary_days(body: Column) -> Column:
    """Parse a daily summary into a single-element array for the requested date."""
    tmax = body["temperature"]["max"]
    awnd = body["wind"]["max"]["speed"]
    inches = observed_mm_to_inches(body["precipitation"]["total"])
    day = _day_struct(
        col("asked_date"), tmax, awnd, lit(None).cast("double"), inches, inches
    )
    return when(tmax.isNotNull() & awnd.isNotNull() & inches.isNotNull(), array(day))


def with_days(kind: str, raw_df: DataFrame, time_zone: str) -> DataFrame:
    """Add ``days`` to raw responses of one kind, converting forecast timestamps to dates in ``time_zone``."""
    body_df = with_column_evaluated_once(
        raw_df, "body", parse_json_object(col("payload"), PAYLOAD_SCHEMAS[kind])
    )
    days = (
        _parse_forecast_days(col("body"), time_zone)
        if kind == FORECAST
        else _parse_summary_days(col("body"))
    )
    return with_column_evaluated_once(body_df, "days", days).drop("body")


def parse(kind: str, raw_df: DataFrame, time_zone: str) -> DataFrame:
    """Parse raw responses of one kind from a batch or streaming DataFrame."""
    return with_days(kind, raw_df, time_zone).select(
        lit(kind).alias("kind"),
        "reply_id",
        "trail",
        "run_date",
        "fetched_at",
        "days",
        when(~is_usable(), _error_message(col("payload"))).alias("message"),
        when(~is_usable(), col("payload")).alias("payload"),
    )


def is_usable() -> Column:
    """Return a predicate matching parsed responses that contain weather data."""
    return col("days").isNotNull()


def get_unusable_replies(parsed_df: DataFrame) -> DataFrame:
    """Return responses without weather data, including the raw payload and the service's error ``message``."""
    return parsed_df.where(~is_usable()).drop("days")


def explode_weather_days(parsed_df: DataFrame) -> DataFrame:
    """Explode usable responses to one row per day, with its array ``position``. Duplicates are preserved."""
    days_df = parsed_df.select(
        "kind",
        "reply_id",
        "trail",
        "run_date",
        posexplode("days").alias("position", "entry"),
    )
    return days_df.select(
        "kind", "reply_id", "position", "trail", "run_date", "entry.*"
    )


def source_priority_order() -> list[Column]:
    """Return sort keys by source priority: observations first, then the latest run, then the earliest response."""
    return [
        col("kind") != OBSERVED,
        -unix_date("run_date"),
        col("reply_id"),
        col("position"),
    ]


def deduplicate_by_priority(weather_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the output of ``explode_weather_days``, keeping the highest-priority row per key."""
    return first_per_key(weather_df, keys, source_priority_order())


def summarise_errors(parsed_df: DataFrame) -> DataFrame:
    """Aggregate distinct unusable responses by kind, run date and error message."""
    errors_df = get_unusable_replies(parsed_df).drop("payload").distinct()
    return errors_df.groupBy("kind", "run_date", "message").agg(
        count("*").alias("replies"),
        count_distinct("trail").alias("trails"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def summarise_weather(weather_df: DataFrame) -> DataFrame:
    """Aggregate ``explode_weather_days`` output to a row count, date range and total rain per kind, run and trail."""
    return weather_df.groupBy("kind", "run_date", "trail").agg(
        count("*").alias("row_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("prcp").alias("prcp_total"),
    )


def compute_completeness(
    trails_df: DataFrame, weather_df: DataFrame, run_date: date
) -> DataFrame:
    """Count how many of the run's expected observed and forecast days are present in ``weather_df`` for each trail.

    Days are encoded as a bitmask per trail, so partial aggregation collapses any number of responses before the shuffle.
    """
    first_day = lit(run_date - timedelta(days=OBSERVED_DAYS))
    observed_mask = 2**OBSERVED_DAYS - 1
    full_mask = 2 ** (OBSERVED_DAYS + FORECAST_DAYS) - 1
    offset = col("offset")
    in_range_df = weather_df.withColumn("offset", datediff("day", first_day)).where(
        offset.between(0, OBSERVED_DAYS + FORECAST_DAYS - 1)
        & ((col("kind") == OBSERVED) == (offset < OBSERVED_DAYS))
    )
    bitmasks_df = in_range_df.groupBy("trail").agg(
        bit_or(expr("shiftleft(1, offset)")).alias("bits")
    )
    bitmask = coalesce("bits", lit(0))
    days_before_first_gap = bit_count(bitmask.bitwiseXOR(bitmask + 1)) - 1
    return trails_df.join(bitmasks_df, "trail", "left").select(
        "trail",
        bit_count(bitmask.bitwiseAND(observed_mask)).alias("observed"),
        bit_count(shiftright(bitmask, OBSERVED_DAYS)).alias("forecast"),
        when(bitmask != full_mask, date_add(first_day, days_before_first_gap)).alias(
            "first_missing"
        ),
        (bitmask == full_mask).alias("complete"),
    )
