"""Derive one status per trail and day from the trail stewards' irregular updates.

Updates are ordered by the ``posted`` string, then by ``update_id``. Each day's last update determines its status.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    desc,
    element_at,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    raise_error,
    struct,
    substr,
    when,
    xxhash64,
)

from mudcast.functions.dates import (
    date_literal,
    count_days_inclusive,
    day_range,
    leading_date,
)
from mudcast.functions.labels import CLOSED, STATUSES, status_label
from mudcast.operators.columns import with_column_evaluated_once
from mudcast.operators.ranking import first_per_key, merge_in_order, summarise_sequences
from mudcast.operators.timeseries import (
    DAY_AND_TRAIL,
    build_date_spine,
    day_span,
    expand_to_daily,
)
from mudcast.runtime import materialise

VALID = "valid"
POSTING_ORDER = ("posted", "update_id")

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

# Hash buckets for pruning superseded updates, with one broadcast cutoff date each. The count does not affect results.
TRAIL_GROUPS = 2**16


def _with_day(updates_df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(updates_df, "day", leading_date(col("posted")))


def validate_updates(updates_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``day``, the validation result ``verdict`` and, for valid updates, ``label``.

    If ``strict`` is set, an unknown status fails the job instead of being flagged.
    """
    on_unknown_status = lit("unknown_status")
    if strict:
        on_unknown_status = raise_error(
            format_string("Unknown status '%s' in update %d", "status", "update_id")
        )
    verdict = (
        when(col("trail").isNull(), "no_trail")
        .when(col("day").isNull(), "bad_date")
        .when(col("status").isNull(), "no_status")
        .when(~col("status").isin(*STATUSES), on_unknown_status)
        .otherwise(VALID)
    )
    validated_df = _with_day(updates_df).withColumn("verdict", verdict)
    return validated_df.withColumn(
        "label", when(col("verdict") == VALID, status_label(col("status")))
    )


def invalid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the updates that fail validation, with the reason in ``verdict``."""
    return validate_updates(updates_df).where(col("verdict") != VALID)


def dated_updates(updates_df: DataFrame) -> DataFrame:
    """Return the updates with a non-null trail and a valid ``day``, regardless of status."""
    return _with_day(updates_df.where(col("trail").isNotNull())).where(
        col("day").isNotNull()
    )


def valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the updates that pass ``validate_updates``, using filters that allow predicate pushdown."""
    return dated_updates(updates_df.where(col("status").isin(*STATUSES))).select(
        "trail", "day", "status", *POSTING_ORDER
    )


def last_posts(valid: DataFrame) -> DataFrame:
    """Return the latest update for each trail and day."""
    # Key order determines row order. Keeping each trail's days adjacent greatly improves shuffle compression.
    return first_per_key(
        valid, ["trail", "day"], [desc(name) for name in POSTING_ORDER]
    )


def daily_status(valid: DataFrame) -> DataFrame:
    """Return the ``status`` of the latest update for each trail and day (see ``last_posts``).

    To reduce sort and shuffle size, the status is integer-encoded and ``posted`` is stripped of its date prefix,
    which is the same for all updates on a day.
    """
    status_names = lit(list(STATUSES))
    posted_suffix = substr("posted", lit(len("yyyy-MM-dd") + 1))
    status_code = array_position(status_names, col("status")).cast("int")
    encoded_df = valid.select(
        "trail",
        posted_suffix.alias("posted"),
        status_code.alias("status"),
        "day",
        "update_id",
    )
    return last_posts(encoded_df).select(
        "trail", "day", element_at(status_names, col("status")).alias("status")
    )


def _prune_superseded_updates(valid: DataFrame, first_day: Column) -> DataFrame:
    """Drop most updates superseded before ``first_day``, without sorting or shuffling the updates themselves.

    Trails are hashed into buckets. Each bucket's cutoff is the minimum, across its trails, of the last update
    day before ``first_day``. Updates older than their bucket's cutoff are dropped.
    """
    bucket = pmod(xxhash64("trail"), lit(TRAIL_GROUPS)).alias("group")
    last_days_df = (
        valid.where(col("day") < first_day)
        .groupBy("trail")
        .agg(F.max("day").alias("last_day"))
    )
    cutoffs_df = last_days_df.groupBy(bucket).agg(
        F.min("last_day").alias("needed_from")
    )
    joined_df = valid.select("*", bucket).join(broadcast(cutoffs_df), "group", "left")
    return joined_df.where(col("day") >= coalesce("needed_from", first_day)).select(
        valid.columns
    )


def get_effective_updates(valid: DataFrame, first_day: date | None) -> DataFrame:
    """Return the updates in effect from ``first_day``: each trail's latest prior update and all subsequent ones."""
    start_date = date_literal(first_day)
    pruned_df = materialise(_prune_superseded_updates(valid, start_date))
    is_before_start = col("day") < start_date
    prior_df = first_per_key(
        pruned_df.where(is_before_start),
        ["trail"],
        [desc(name) for name in POSTING_ORDER],
    )
    return prior_df.unionByName(pruned_df.where(~is_before_start))


def daily_status_with_next_closure(valid: DataFrame) -> DataFrame:
    """Return ``daily_status`` plus ``closed_on``, the first later day with any closed update for the trail."""
    daily_df = valid.groupBy(*DAY_AND_TRAIL).agg(
        max_by("status", struct(*POSTING_ORDER)).alias("status"),
        bool_or(col("status") == CLOSED).alias("any_closed"),
    )
    future_window = (
        Window.partitionBy("trail")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closed_on = F.min(when(col("any_closed"), col("day"))).over(future_window)
    return daily_df.select("trail", "day", "status", closed_on.alias("closed_on"))


def dense_panel(valid: DataFrame) -> DataFrame:
    """Return a row for every trail and day in the feed's date range, forward-filling ``status`` and ``status_day``."""
    daily_df = materialise(daily_status(valid))
    date_range = day_span(daily_df)
    panel_df = expand_to_daily(
        daily_df,
        "trail",
        date_range["first_day"],
        date_range["last_day"],
        backfill=True,
    )
    has_status = col("since") <= col("day")
    return panel_df.select(
        "trail",
        "day",
        when(has_status, col("status")).alias("status"),
        when(has_status, col("since")).alias("status_day"),
    )


def get_latest_non_null_values(updates_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest non-null value of each of ``columns`` and the ``updates`` count per trail and day."""

    def merge(
        partials_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        latest = (
            max_by(name, when(col(name).isNotNull(), struct(*order_by))).alias(name)
            for name in columns
        )
        return partials_df.groupBy(*keys).agg(
            F.max("posted").alias("posted"), *latest, F.sum("updates").alias("updates")
        )

    daily_df = merge_in_order(
        updates_df.withColumn("updates", lit(1)), DAY_AND_TRAIL, POSTING_ORDER, merge
    )
    return daily_df.select("trail", "day", "posted", *columns, "updates")


def summarise_status_changes(valid: DataFrame) -> DataFrame:
    """Return the first and last status and the ``updates`` and ``changes`` counts per trail and day."""
    status_names = lit(list(STATUSES))
    encoded_df = valid.withColumn(
        "status", array_position(status_names, col("status")).cast("int")
    )
    return summarise_sequences(
        encoded_df, DAY_AND_TRAIL, POSTING_ORDER, "status", kind_of=lambda code: code
    ).select(
        *DAY_AND_TRAIL,
        element_at(status_names, col("first")).alias("first_status"),
        element_at(status_names, col("last")).alias("last_status"),
        col("count").alias("updates"),
        "changes",
    )


def find_closure_periods(valid: DataFrame) -> DataFrame:
    """Return each period of consecutive closed days, derived from the trail's close and reopen transitions."""
    trail_window = Window.partitionBy("trail").orderBy("day")
    is_closed = col("status") == CLOSED
    daily_df = daily_status(valid).withColumn(
        "was_closed", lag("status").over(trail_window).eqNullSafe(CLOSED)
    )
    transitions_df = daily_df.where(is_closed != col("was_closed")).withColumns(
        {
            "reopened_on": lead("day").over(trail_window),
            "reopened_as": lead("status").over(trail_window),
        }
    )
    closures_df = transitions_df.where(is_closed).select(
        "trail",
        col("day").alias("first_day"),
        coalesce(date_sub("reopened_on", 1), day_span(valid)["last_day"]).alias(
            "last_day"
        ),
        "reopened_as",
    )
    return closures_df.withColumn(
        "days", count_days_inclusive(col("first_day"), col("last_day"))
    )


def count_recent_closures(valid: DataFrame, days: int) -> DataFrame:
    """For each day in the feed, count closed updates and approximate distinct closed trails over the last ``days`` days.

    A single pass pre-aggregates the feed to a daily count and HLL sketch; the rolling windows only merge those.
    """
    is_closed = col("status") == CLOSED
    # Hash trail names first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(when(is_closed, xxhash64("trail")), SKETCH_BITS)
    daily_df = materialise(
        valid.groupBy("day").agg(
            count_if(is_closed).alias("updates"), sketch.alias("trails")
        )
    )
    rolling_df = (
        daily_df.withColumn(
            "day", explode(day_range(col("day"), date_add("day", days - 1)))
        )
        .groupBy("day")
        .agg(
            F.sum("updates").alias("closed_updates"),
            hll_sketch_estimate(hll_union_agg("trails")).alias("closed_trails"),
        )
    )
    return build_date_spine(daily_df).join(rolling_df, "day", "left").fillna(0)
