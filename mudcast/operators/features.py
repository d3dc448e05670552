"""Weather feature engineering, shared by training (historical days) and scoring (forecast days)."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from mudcast.defaults import MAIN_STATION, TRAINING_CUTOFF
from mudcast.functions.dates import count_days_inclusive, day_range
from mudcast.functions.labels import (
    RAIN_LIMITS,
    RainLimits,
    apply_rain_override,
    match_rain_rule,
)
from mudcast.functions.weather import RainWeighting
from mudcast.operators.replies import FORECAST, deduplicate_by_priority
from mudcast.operators.stations import (
    daily_weather,
    filter_by_station,
    filter_by_station_name,
    with_home_station,
)
from mudcast.operators.timeseries import (
    Span,
    drop_consecutive_duplicates,
    expand_to_daily,
    trailing_window,
)
from mudcast.runtime import materialise, repartition_for_compute, estimate_num_tasks

# Trailing window lengths, in days.
LOOKBACKS = (2, 3, 5)

# Columns available at both training and scoring time, and therefore usable as model features.
WEATHER_FEATURES = (
    "awnd",
    "prcp",
    "tmax",
    *(f"{name}_{length}d" for name in ("prcp", "tmax") for length in LOOKBACKS),
)


class LabellingConfig(NamedTuple):
    """Settings for building labelled training rows from historical data.

    Attributes:
        station: The code of the weather station to use.
        cutoff: The exclusive end date of the training period.
        rain_limits: Rainfall thresholds that mark a trail as closed regardless of its posted status.
        station_name: If set, select the station shared by all trails by this name, regardless of its code.
        lookbacks: Trailing window lengths. Must include those used by the features and rain rules.
    """

    station: str = MAIN_STATION
    cutoff: date = TRAINING_CUTOFF
    rain_limits: RainLimits = RAIN_LIMITS
    station_name: str | None = None
    lookbacks: Sequence[int] = LOOKBACKS


DEFAULT_LABELLING = LabellingConfig()


def with_trailing_weather(
    df: DataFrame,
    keys: Sequence[str],
    lookbacks: Sequence[int] = LOOKBACKS,
    *,
    by_rows: bool = False,
) -> DataFrame:
    """Add rolling rain totals ``prcp_<n>d``, mean temperatures ``tmax_<n>d`` and the longest window's ``span_days``.

    ``df`` must have one row per key and day. Windows cover calendar days or, if ``by_rows`` is set, the last
    ``n`` rows regardless of date gaps. Nulls are ignored in the aggregates and only then filled with 0.
    """
    windows = {
        length: trailing_window(keys, length, by_rows=by_rows) for length in lookbacks
    }
    features = {
        f"prcp_{length}d": F.sum("prcp").over(window)
        for length, window in windows.items()
    }
    features |= {
        f"tmax_{length}d": avg("tmax").over(window)
        for length, window in windows.items()
    }
    span_days = count_days_inclusive(
        F.min("day").over(windows[max(lookbacks)]), col("day")
    )
    features_df = df.withColumn("day_no", unix_date("day")).withColumns(
        {**features, "span_days": span_days}
    )
    measure_columns = [name for name in ("awnd", "tmax", "prcp") if name in df.columns]
    return features_df.drop("day_no").fillna(0.0, [*measure_columns, *features])


def _filter_training_period(
    readings_df: DataFrame, span: Span, config: LabellingConfig
) -> DataFrame:
    return readings_df.where(
        col("obs_date").between(*span.ends) & (col("obs_date") < config.cutoff)
    )


def _with_features(
    weather_df: DataFrame, partition_key: str, config: LabellingConfig
) -> DataFrame:
    """Add the rolling features and ``rain_rule``. Windows are computed once per station rather than per trail."""
    features_df = with_trailing_weather(weather_df, [partition_key], config.lookbacks)
    return features_df.withColumn("rain_rule", match_rain_rule(config.rain_limits))


def _one_station_weather(
    readings_df: DataFrame, span: Span, config: LabellingConfig
) -> tuple[DataFrame, Span]:
    """Return the shared station's weather features and their date range, which bounds the status forward fill."""
    station_name = config.station_name
    readings_df = _filter_training_period(readings_df, span, config)
    station_df = (
        filter_by_station(readings_df, config.station)
        if station_name is None
        else filter_by_station_name(readings_df, station_name)
    )
    partition_key = "station" if station_name is None else "station_name"
    weather_df = _with_features(
        daily_weather(station_df, "station_name"), partition_key, config
    )
    # Small enough to broadcast: a single station has only one row per day on which it reported.
    return broadcast(weather_df), Span.of(station_df, "obs_date")


def _with_target(df: DataFrame) -> DataFrame:
    return df.withColumn("target", apply_rain_override(col("status"), col("rain_rule")))


def label_with_one_station(
    status_df: DataFrame,
    readings_df: DataFrame,
    config: LabellingConfig,
    span: Span | None = None,
    *,
    fan_out: int = 0,
) -> DataFrame:
    """Return features and ``target`` for each trail and day with weather, starting at the trail's first status.

    ``status_df`` holds the posted statuses, at most one per trail and day. Weather is limited to the feed's
    date range ``span``. It defaults to the range of ``status_df``, in which case the feed is still read only once.

    Set ``fan_out`` if the caller expands each row into that many rows and groups them by trail. The data is then
    repartitioned by trail for the expanded size, as Spark would otherwise size tasks from the small status input.
    """
    # Sorting by trail and day greatly improves compression in the shuffle by trail.
    status_df = (
        status_df
        if span
        else materialise(status_df.sortWithinPartitions("trail", "day"))
    )
    weather_df, weather_span = _one_station_weather(
        readings_df, span or Span.of(status_df), config
    )
    posted_df = status_df.where(col("day") < config.cutoff)
    if fan_out:
        num_trails = posted_df.select(approx_count_distinct("trail")).first()[0]
        posted_df = repartition_for_compute(
            posted_df,
            "trail",
            at_least=min(
                estimate_num_tasks(num_trails * weather_span.days * fan_out), num_trails
            ),
        )
    panel_df = expand_to_daily(posted_df, "trail", *weather_span.ends)
    return _with_target(panel_df.join(weather_df, "day"))


def weather_of_training_days(
    updates_df: DataFrame, readings_df: DataFrame, config: LabellingConfig
) -> DataFrame:
    """Return the same rows as ``label_with_one_station``, without the status and target.

    The rows depend only on each trail's first day, so the valid updates in ``updates_df`` are scanned once
    and never sorted or shuffled, and the result is cheap to reuse.
    """
    spans_df = materialise(
        repartition_for_compute(
            updates_df.groupBy("trail").agg(
                array(F.min("day"), F.max("day")).alias("ends")
            )
        )
    )
    weather_df, weather_span = _one_station_weather(
        readings_df, Span.of(spans_df, explode("ends")), config
    )
    first_day, last_day = weather_span.ends
    days_df = spans_df.select(
        "trail", day_range(greatest(col("ends")[0], first_day), last_day).alias("days")
    )
    return days_df.select("trail", explode("days").alias("day")).join(weather_df, "day")


def _home_station_weather(
    readings_df: DataFrame, locations_df: DataFrame, config: LabellingConfig
) -> tuple[DataFrame, Span]:
    """Return weather features for all candidate home stations and a date range that bounds the status forward fill.

    The station filter, deduplication and window functions all reuse a single shuffle by station.
    """
    station_stats_df = readings_df.groupBy("station").agg(
        F.min("obs_date").alias("first"),
        F.max("obs_date").alias("last"),
        count("*").alias("size"),
    )
    first_day, last_day, total_rows, max_station_rows = station_stats_df.agg(
        F.min("first"), F.max("last"), F.sum("size"), F.max("size")
    ).first()
    if estimate_num_tasks(max_station_rows or 0) > 1:
        # Only duplicates can make a station too large for one task, so deduplicate before shuffling by station.
        readings_df = readings_df.dropDuplicates(["station", "obs_date"])
    default_station_df = locations_df.sparkSession.range(1).select(lit(config.station))
    home_stations_df = (
        locations_df.select("station").union(default_station_df).distinct()
    )
    home_readings_df = repartition_for_compute(
        readings_df, "station", at_least=estimate_num_tasks(total_rows or 0)
    ).join(home_stations_df.hint("shuffle_hash"), "station")
    return _with_features(daily_weather(home_readings_df), "station", config), Span(
        first_day, last_day
    )


def _join_by_status_runs(
    status_df: DataFrame,
    readings_df: DataFrame,
    locations_df: DataFrame,
    config: LabellingConfig,
) -> DataFrame:
    """Return each trail's status and weather for the days on which its home station has readings.

    Each interval of unchanged status, starting at ``since``, is shuffled as one row per month and expanded to
    days by the join. Joining on station and month mitigates skew when most trails share a station.
    """
    weather_df, weather_span = _home_station_weather(readings_df, locations_df, config)
    first_day, last_day = weather_span.ends
    day = col("day")
    month = trunc("day", "month")
    next_change = col("next_change")
    posted_df = status_df.where(day < config.cutoff)
    # Repartition explicitly, as Spark would otherwise size tasks from the small byte size of the statuses.
    changes_df = drop_consecutive_duplicates(
        repartition_for_compute(
            posted_df, "trail", at_least=estimate_num_tasks(posted_df.count())
        ),
        "trail",
        "status",
    )
    panel_df = expand_to_daily(
        with_home_station(changes_df, locations_df, config.station),
        "trail",
        first_day,
        last_day,
    )
    intervals_df = (
        panel_df.where(day == greatest("since", month, first_day))
        .withColumn("month", month)
        .drop("day")
    )
    in_interval = (day >= col("since")) & (next_change.isNull() | (day < next_change))
    joined_df = intervals_df.join(
        weather_df.withColumn("month", month), ["station", "month"]
    ).where(in_interval)
    return joined_df.drop("month", "next_change")


def label_with_home_stations(
    status_df: DataFrame,
    readings_df: DataFrame,
    locations_df: DataFrame,
    config: LabellingConfig,
    *,
    any_order: bool = False,
) -> DataFrame:
    """Label rows like ``label_with_one_station``, using each trail's home station if ``locations_df`` lists one.

    Joining on station and day mitigates skew when most trails share a station. ``any_order`` enables a much
    cheaper join that changes row order and partitioning, which affects approximate aggregates and seeded samples.
    """
    status_df = materialise(status_df)
    readings_df = _filter_training_period(readings_df, Span.of(status_df), config)
    if any_order:
        return _with_target(
            _join_by_status_runs(status_df, readings_df, locations_df, config)
        )
    with_station_df = with_home_station(
        status_df.where(col("day") < config.cutoff), locations_df, config.station
    )
    panel_df = expand_to_daily(
        with_station_df, "trail", *Span.of(readings_df, "obs_date").ends
    )
    return _with_target(
        panel_df.join(
            _with_features(daily_weather(readings_df), "station", config),
            ["station", "day"],
        )
    )


def scoring_features(weather_df: DataFrame) -> DataFrame:
    """Build each run's features from its run date onwards, using only that run's ``explode_weather_days`` rows."""
    deduplicated_df = deduplicate_by_priority(weather_df, ["day", "run_date", "trail"])
    return with_trailing_weather(deduplicated_df, ["run_date", "trail"]).where(
        col("day") >= col("run_date")
    )


def reweighted_scoring_features(
    weather_df: DataFrame, weightings: Mapping[str, RainWeighting]
) -> DataFrame:
    """Build ``scoring_features`` for each named ``weighting`` of forecast rain, leaving observed rain unchanged.

    Counts ``weather_df`` first, as Spark would otherwise size tasks from the input before it is replicated.
    """
    num_tasks = estimate_num_tasks(weather_df.count() * len(weightings))
    inches = col("prcp_raw")
    pop = col("pop")
    is_forecast = col("kind") == FORECAST
    weighted_rain = {
        name: when(is_forecast, weight_fn(inches, pop)).otherwise(inches)
        for name, weight_fn in weightings.items()
    }
    variants = (
        struct(lit(name).alias("weighting"), prcp.alias("prcp"))
        for name, prcp in weighted_rain.items()
    )
    # Deduplicate and shuffle once, before replicating the rows for each weighting.
    deduplicated_df = repartition_for_compute(
        deduplicate_by_priority(weather_df, ["day", "run_date", "trail"]),
        "trail",
        at_least=num_tasks,
    )
    exploded_df = deduplicated_df.select(
        "run_date", "trail", "day", "awnd", "tmax", inline(array(*variants))
    )
    return with_trailing_weather(exploded_df, ["trail", "run_date", "weighting"]).where(
        col("day") >= col("run_date")
    )
