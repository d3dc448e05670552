"""Label analysis jobs, focused on the rain rules that override the status posted by stewards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
)

from mudcast.functions.bands import floor_to_step
from mudcast.functions.labels import CLOSED, RAIN_DECIMALS, status_label
from mudcast.operators.features import (
    DEFAULT_LABELLING,
    LabellingConfig,
    label_with_one_station,
)
from mudcast.operators.metrics import trail_auc
from mudcast.operators.sampling import is_train_split, with_split
from mudcast.operators.status import daily_status_with_next_closure
from mudcast.plans.features import build_labelled_days
from mudcast.plans.status import read_valid_updates
from mudcast.sources.inputs import read_input

# Sign applied to each measure so that higher values (drier, warmer) indicate an open trail.
OPEN_CORRELATION_SIGNS = {"prcp": -1, "tmax": 1}


def label_override_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Count each trail's days posted as open but labelled closed, broken down by the first matching rain rule."""
    posted_open = col("status") != CLOSED
    override_conditions = {
        f"by_{rule}": posted_open & (col("rain_rule") == rule)
        for rule in ("1d", "2d", "3d")
    }
    labelled_days = build_labelled_days(spark, data_dir, labelling)
    counts = labelled_days.groupBy("trail").agg(
        count("*").alias("days"),
        count_if(posted_open).alias("posted_open"),
        *(
            count_if(condition).alias(name)
            for name, condition in override_conditions.items()
        ),
        count_if(col("target") == 1).alias("labelled_open"),
    )
    return counts.withColumn(
        "override_share", try_divide(sum(map(col, override_conditions)), "posted_open")
    )


def closing_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """For each day overridden by a rain rule, compute the days until the next posted closure, or null if there is none."""
    updates = read_valid_updates(spark, data_dir)
    readings = read_input(spark, data_dir, "station_days")
    labelled_days = label_with_one_station(
        daily_status_with_next_closure(updates), readings, labelling
    )
    overridden_days = labelled_days.where(
        (col("status") != CLOSED) & col("rain_rule").isNotNull()
    )
    return overridden_days.select(
        "trail",
        "day",
        "status",
        "closed_on",
        datediff("closed_on", "day").alias("delay_days"),
    )


def open_rate_by_rain(
    spark: SparkSession,
    data_dir: str,
    *,
    step: float = 0.25,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Compute each trail's open rate by three-day rainfall, in buckets of width ``step`` capped at the rain limit."""
    rain_bucket = floor_to_step(F.round("prcp_3d", RAIN_DECIMALS), step)
    rain_from = least(rain_bucket, lit(labelling.rain_limits.three_days)).alias(
        "rain_from"
    )
    labelled_days = build_labelled_days(spark, data_dir, labelling)
    return labelled_days.groupBy("trail", rain_from).agg(
        count("*").alias("days"),
        avg(status_label(col("status"))).alias("posted_open_share"),
        avg("target").alias("labelled_open_share"),
    )


def lookback_screening(
    spark: SparkSession,
    data_dir: str,
    *,
    longest: int = 7,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Find each trail's most predictive rainfall and temperature lookback windows on the training split.

    Each window is scored by its single-feature AUC. ``best`` flags the highest AUC, with ties going to the shortest window.
    """
    window_lengths = range(1, longest + 1)
    labelling = labelling._replace(
        lookbacks=sorted({*window_lengths, *labelling.lookbacks})
    )
    feature_structs = [
        struct(
            lit(measure),
            lit(length),
            sign * F.round(f"{measure}_{length}d", RAIN_DECIMALS),
        )
        for measure, sign in OPEN_CORRELATION_SIGNS.items()
        for length in window_lengths
    ]
    labelled_days = build_labelled_days(
        spark, data_dir, labelling, fan_out=len(feature_structs)
    )
    unpivoted_features = inline(array(*feature_structs)).alias(
        "measure", "days", "value"
    )
    train_df = (
        with_split(labelled_days)
        .where(is_train_split())
        .select("trail", "target", unpivoted_features)
    )
    auc_df = trail_auc(train_df, ["trail", "measure", "days"], col("value")).dropna(
        subset="auc"
    )
    rank_window = Window.partitionBy("trail", "measure").orderBy(desc("auc"), "days")
    return auc_df.withColumn("best", row_number().over(rank_window) == 1)
