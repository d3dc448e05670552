"""Daily deduplication, gap detection, imputation and completeness profiling for station readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from mudcast.functions.dates import count_days_inclusive, day_range
from mudcast.functions.weather import total_precipitation
from mudcast.operators.ranking import first_per_key
from mudcast.runtime import materialise

# Station bias is additive for these measures and multiplicative for all others.
TEMPERATURES = ("tavg", "tmax", "tmin")


def daily_weather(readings_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``awnd``, ``tmax``, ``prcp`` (including snow) and ``extra_columns``, one row per station and day."""
    return readings_df.dropDuplicates(["station", "obs_date"]).select(
        "station",
        col("obs_date").alias("day"),
        "awnd",
        "tmax",
        total_precipitation(col("prcp"), col("snow")).alias("prcp"),
        *extra_columns,
    )


def filter_by_station(readings_df: DataFrame, station: str) -> DataFrame:
    """Return the readings for the given station code."""
    return readings_df.where(col("station") == station)


def filter_by_station_name(readings_df: DataFrame, station_name: str) -> DataFrame:
    """Return one reading per date for a station name across all its codes, preferring the lowest code."""
    return first_per_key(
        readings_df.where(col("station_name") == station_name),
        ["obs_date"],
        ["station"],
    )


def compute_trailing_rain(weather_df: DataFrame, window_days: int) -> DataFrame:
    """Compute the rolling sum ``prcp_<window_days>d`` for a single station, including on days without a reading."""
    exploded_df = weather_df.withColumn(
        "day", explode(day_range(col("day"), date_add("day", window_days - 1)))
    )
    return exploded_df.groupBy("day").agg(F.sum("prcp").alias(f"prcp_{window_days}d"))


def home_stations(locations_df: DataFrame) -> DataFrame:
    """Return one ``station`` per trail: its lowest station code, or null if it has none."""
    return locations_df.groupBy("trail").agg(F.min("station").alias("station"))


def with_home_station(
    df: DataFrame, locations_df: DataFrame, default_station: str
) -> DataFrame:
    """Add each trail's home ``station``, falling back to ``default_station`` if ``locations_df`` has none."""
    return df.join(home_stations(locations_df), "trail", "left").fillna(
        {"station": default_station}
    )


def find_gaps(readings_df: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive readings of each station."""
    prev_date = lag("obs_date").over(Window.partitionBy("station").orderBy("obs_date"))
    gaps_df = (
        readings_df.select("station", "obs_date")
        .distinct()
        .select(
            "station",
            date_add(prev_date, 1).alias("first_day"),
            date_sub("obs_date", 1).alias("last_day"),
        )
    )
    return gaps_df.withColumn(
        "days", count_days_inclusive(col("first_day"), col("last_day"))
    ).where(col("days") > 0)


def impute_gaps(readings_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return every day in each station's date range, imputing missing measures from the cross-station daily mean.

    The daily mean is corrected for the station's bias, measured over the days on which the station has a value.
    ``reported`` flags days that had a reading, and ``estimated`` counts the imputed values in the row.
    """
    deduped_df = materialise(
        readings_df.select("station", "obs_date", *measures).dropDuplicates(
            ["station", "obs_date"]
        )
    )
    daily_means_df = materialise(
        deduped_df.groupBy("obs_date").agg(
            struct(*(avg(m).alias(m) for m in measures)).alias("level")
        )
    )
    baseline_aggs = (
        avg(when(col(name).isNotNull(), col("level")[name])).alias(name)
        for name in measures
    )
    station_stats_df = (
        deduped_df.join(daily_means_df, "obs_date")
        .groupBy("station")
        .agg(
            struct(*(avg(name).alias(name) for name in measures)).alias("own"),
            struct(*baseline_aggs).alias("usual"),
            day_range(F.min("obs_date"), F.max("obs_date")).alias("span"),
        )
    )

    def impute(name: str) -> Column:
        daily_mean, station_mean, baseline = (
            col(struct_name)[name] for struct_name in ("level", "own", "usual")
        )
        corrected = (
            daily_mean + station_mean - baseline
            if name in TEMPERATURES
            else when(baseline > 0, daily_mean * station_mean / baseline)
        )
        return coalesce(corrected, daily_mean)

    date_spine_df = station_stats_df.select(
        "station", explode("span").alias("obs_date"), "own", "usual"
    )
    joined_df = date_spine_df.join(
        deduped_df.withColumn("found", lit(True)), ["station", "obs_date"], "left"
    )
    return joined_df.join(daily_means_df, "obs_date", "left").select(
        "station",
        "obs_date",
        col("found").isNotNull().alias("reported"),
        *(coalesce(name, impute(name)).alias(name) for name in measures),
        sum(
            (isnull(name) & col("level")[name].isNotNull()).cast("int")
            for name in measures
        ).alias("estimated"),
    )


def _count_nulls(measures: Sequence[str]) -> Column:
    return sum(count_if(col(measure).isNull()) for measure in measures)


def null_profile(
    readings_df: DataFrame, measures: Sequence[str], main_station: str
) -> DataFrame:
    """Count rows and nulls per measure, across all stations and for the main station, in a single pass."""
    is_main_station = col("station") == main_station

    def build_counts(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("row_count"),
            count_if(col(measure).isNull()).alias("missing"),
            count_if(is_main_station).alias("main_row_count"),
            count_if(is_main_station & col(measure).isNull()).alias("main_missing"),
        )

    return readings_df.agg(array(*map(build_counts, measures)).alias("counts")).select(
        inline("counts")
    )


def null_profile_by_name(readings_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the distinct code count, row count, date range and per-measure null counts for each station name."""
    return readings_df.groupBy("station_name").agg(
        count_distinct("station").alias("stations"),
        count("*").alias("row_count"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        *(_count_nulls([measure]).alias(f"missing_{measure}") for measure in measures),
        _count_nulls(measures).alias("missing_total"),
    )


def find_most_complete_station(
    readings_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the station name with the fewest ``missing`` values in ``measures``, breaking ties alphabetically."""
    null_counts_df = readings_df.groupBy("station_name").agg(
        _count_nulls(measures).alias("missing"), count("*").alias("row_count")
    )
    return null_counts_df.orderBy("missing", "station_name").limit(1)


def filter_latest_date(readings_df: DataFrame) -> DataFrame:
    """Return the readings for the latest ``obs_date``."""
    return readings_df.where(
        col("obs_date") == readings_df.select(F.max("obs_date")).scalar()
    )
