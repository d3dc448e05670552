"""Operators for daily time series stored as rows with a ``day`` column.

Each window partition holds a key's entire series. Pre-aggregate to a few rows per key and day so that
partition size is bounded by the date range, however skewed the raw data is.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from mudcast.functions.dates import date_literal, day_range

# Sorts compare the leading key first, and dates are cheaper to compare than strings.
DAY_AND_TRAIL = ("day", "trail")


def day_bounds(df: DataFrame) -> DataFrame:
    """Return a single row with the ``first_day`` and ``last_day`` of ``df``; both are null if it is empty."""
    return df.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def day_span(df: DataFrame) -> Column:
    """Return ``day_bounds`` as a struct-valued scalar subquery for use in other queries."""
    return day_bounds(df).select(struct("first_day", "last_day")).scalar()


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per ``day`` from the first to the last day in ``df``."""
    return day_bounds(df).select(
        explode(day_range(col("first_day"), col("last_day"))).alias("day")
    )


class Span(NamedTuple):
    """The inclusive date range of a DataFrame. Both bounds are None if it is empty."""

    first: date | None
    last: date | None

    @classmethod
    def of(cls, df: DataFrame, date_col: Column | str = "day") -> "Span":
        return cls(*day_bounds(df.select(date_col).toDF("day")).first())

    @property
    def days(self) -> int:
        """The number of days in the range, including both bounds."""
        return (self.last - self.first).days + 1 if self.first else 0

    @property
    def ends(self) -> tuple[Column, Column]:
        """Both bounds as literals, so filters on them can be pushed down to the scan."""
        return date_literal(self.first), date_literal(self.last)


def trailing_window(
    keys: Sequence[str], length: int, *, by_rows: bool = False
) -> WindowSpec:
    """Return a window of ``length`` calendar days ending at the current row, or ``length`` rows if ``by_rows``.

    Requires a ``day_no`` column holding the day's ``unix_date``, so that windows of all lengths share one sort.
    """
    window = Window.partitionBy(*keys).orderBy("day_no")
    return (
        window.rowsBetween(1 - length, 0)
        if by_rows
        else window.rangeBetween(1 - length, 0)
    )


def drop_consecutive_duplicates(df: DataFrame, key: str, column: str) -> DataFrame:
    """Drop rows where ``column`` is unchanged from the key's previous row, and add the ``next_change`` date.

    ``df`` must have one row per key and day.
    """
    window = Window.partitionBy(key).orderBy("day")
    flagged_df = df.withColumn("_repeats", lag(column).over(window) == col(column))
    changes_df = flagged_df.where(~col("_repeats").eqNullSafe(True)).drop("_repeats")
    return changes_df.withColumn("next_change", lead("day").over(window))


def expand_to_daily(
    changes_df: DataFrame,
    key: str,
    first_day: Column,
    last_day: Column,
    *,
    backfill: bool = False
) -> DataFrame:
    """Forward-fill each row daily until its key's next row, between ``first_day`` and ``last_day``.

    ``changes_df`` must have one row per key and day; the original day is kept as ``since``. With ``backfill``,
    each key's first row is also filled back to ``first_day``. This produces a dense panel without building
    and joining a cross product of keys and days.
    """
    window = Window.partitionBy(key).orderBy("since")
    start = greatest("since", first_day)
    if backfill:
        start = when(lag("since").over(window).isNull(), first_day).otherwise(start)
    end = least(date_sub(lead("since").over(window), 1), last_day)
    intervals_df = changes_df.withColumnRenamed("day", "since").withColumns(
        {"_start": start, "_end": end}
    )
    return intervals_df.withColumn(
        "day", explode(day_range(col("_start"), col("_end")))
    ).drop("_start", "_end")


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *columns: str
) -> DataFrame:
    """Replace nulls in ``columns`` with the last preceding non-null value for the same key."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def asof_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], on: str = "day"
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its ``on`` value.

    ``right_df`` must be unique on ``keys`` and ``on``. Unmatched left rows are kept, with nulls. Uses a union
    and a single sort, which avoids generating the candidate pairs of a range join.
    """
    value_columns = [name for name in right_df.columns if name not in (*keys, on)]
    lookup_df = right_df.dropna(subset=[*keys, on]).select(
        *keys, on, struct(*value_columns).alias("_match")
    )
    union_df = left_df.withColumn("_asks", lit(True)).unionByName(
        lookup_df, allowMissingColumns=True
    )
    filled_df = forward_fill(union_df, keys, [on, asc_nulls_first("_asks")], "_match")
    return filled_df.where("_asks").select(*left_df.columns, "_match.*")
