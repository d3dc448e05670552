"""Streaming status jobs: the daily status table and the training table derived from it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    least,
    lit,
    struct,
)

from mudcast.defaults import FEATURES
from mudcast.functions.dates import date_to_year_month, to_year_month
from mudcast.operators.features import (
    DEFAULT_LABELLING,
    LabellingConfig,
    label_with_one_station,
)
from mudcast.operators.ranking import first_per_key
from mudcast.operators.status import (
    POSTING_ORDER,
    invalid_updates,
    last_posts,
    valid_updates,
)
from mudcast.operators.timeseries import DAY_AND_TRAIL, Span
from mudcast.runtime import materialise
from mudcast.schemas import FEATURE_FIELDS
from mudcast.sources.inputs import read_input, read_input_stream
from mudcast.sources.tables import MergedTable, trail_bucket
from mudcast.streaming.runner import StreamJob

DAILY_SCHEMA = "trail string, day date, status string, update_id bigint, updates bigint"
TRAINING_SCHEMA = f"trail string, day date, target int, {FEATURE_FIELDS}, version int"


def sortable_post() -> Column:
    """Return a valid update as a struct that sorts in posting order, so ``max`` selects the latest."""
    return struct(*POSTING_ORDER, "status")


def stream_daily_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest status and the update count for each trail and day as updates arrive."""
    updates_stream = read_input_stream(
        spark, data_dir, "status_updates", files_per_batch
    )

    def aggregate_daily_status(updates_df: DataFrame) -> DataFrame:
        daily_df = updates_df.groupBy(*DAY_AND_TRAIL).agg(
            F.max(sortable_post()).alias("last"), count("*").alias("updates")
        )
        return daily_df.select(
            "trail", "day", "last.status", "last.update_id", "updates"
        )

    with StreamJob(spark, out_dir, "daily_status") as job:
        daily_table = job.store.merged(
            "daily_status", DAILY_SCHEMA, to_year_month("day")
        )
        job.upsert(
            "posts",
            valid_updates(updates_stream),
            daily_table.part,
            lambda df: df.distinct(),
            daily_table.follow(aggregate_daily_status),
        )
        job.quarantine("status_updates", invalid_updates(updates_stream))
    return daily_table.read()


def _to_trail_bounds(updates_df: DataFrame) -> DataFrame:
    """Project each update to a candidate for its trail's ``first_day`` and ``last`` update."""
    return updates_df.select(
        "trail", "day", struct("day", *POSTING_ORDER, "status")
    ).toDF("trail", "first_day", "last")


def _aggregate_trail_bounds(ends: DataFrame) -> DataFrame:
    return ends.groupBy("trail").agg(
        F.min("first_day").alias("first_day"), F.max("last").alias("last")
    )


def _relabel_affected_days(
    daily_table: MergedTable,
    changes_df: DataFrame,
    ends: DataFrame,
    readings_df: DataFrame,
    labelling: LabellingConfig,
) -> DataFrame:
    """Return the training rows inserted or updated by ``changes_df``, given the previous trail bounds in ``ends``.

    These are the days to which a changed status is forward-filled. If the changes extend the feed's date range,
    they also include the new days of every trail and the previously earliest days, whose lookback windows now
    cover more history. Monthly partitions of ``daily_table`` before the first change are not read.
    """
    changed_span = Span.of(changes_df)
    previous_span = Span.of(ends, explode(array("first_day", "last.day")))
    day = col("day")
    needs_relabel = col("changed")
    statuses_df = changes_df.withColumn("changed", lit(True))
    span = (
        Span(
            min(changed_span.first, previous_span.first),
            max(changed_span.last, previous_span.last),
        )
        if changed_span.first and previous_span.first
        else changed_span
    )
    if changed_span.first and previous_span.first:
        extends_start = span.first < previous_span.first
        extends_end = previous_span.last < min(
            span.last, labelling.cutoff - timedelta(days=1)
        )
        (first_changed, _), (previous_first, previous_last) = (
            changed_span.ends,
            previous_span.ends,
        )
        since_change_df = daily_table.read(
            partition
            for partition in daily_table.parts()
            if partition >= date_to_year_month(changed_span.first)
        )
        since_change_df = since_change_df.where(day >= first_changed)
        if not (extends_start or extends_end):
            since_change_df = since_change_df.join(changes_df, "trail", "left_semi")
        statuses_df = since_change_df.join(
            statuses_df.select(*DAY_AND_TRAIL, "changed"), list(DAY_AND_TRAIL), "left"
        )
        if extends_start:
            needs_relabel |= (
                datediff(day, previous_first) < max(labelling.lookbacks) - 1
            )
        if extends_end:
            needs_relabel |= day > previous_last
            carry_forward_day = least(previous_last, date_sub(first_changed, 1)).alias(
                "day"
            )
            carried_forward_df = ends.where(col("last.day") < first_changed).select(
                "trail", carry_forward_day, "last.status"
            )
            statuses_df = statuses_df.unionByName(
                carried_forward_df, allowMissingColumns=True
            )
    labelled_df = label_with_one_station(
        statuses_df.drop(*POSTING_ORDER), readings_df, labelling, span
    )
    return labelled_df.where(needs_relabel).select("trail", "day", "target", *FEATURES)


def stream_training_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    labelling: LabellingConfig = DEFAULT_LABELLING,
) -> DataFrame:
    """Incrementally maintain the training table, labelling only the days that new updates add or change."""
    readings_df = read_input(spark, data_dir, "station_days")
    updates_stream = valid_updates(
        read_input_stream(spark, data_dir, "status_updates", files_per_batch)
    )

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return first_per_key(df, DAY_AND_TRAIL, [desc("version")])

    with StreamJob(spark, out_dir, "training_table") as job:
        training_table = job.store.merged(
            "training_table", TRAINING_SCHEMA, to_year_month("day")
        )
        bounds_table = job.store.merged(
            "trail_ends", _to_trail_bounds(updates_stream).schema, trail_bucket()
        )

        def update_training_table(daily_table: MergedTable, batch_label: str) -> None:
            before_df, after_df = daily_table.rewritten_by(batch_label)
            changes_df = materialise(
                after_df.join(before_df, ["day", "update_id"], "left_anti")
            )
            labelled_df = _relabel_affected_days(
                daily_table, changes_df, bounds_table.read(), readings_df, labelling
            )
            training_table.upsert(
                labelled_df.withColumn("version", lit(len(training_table.loads()))),
                get_latest_versions,
                batch_label,
            )
            bounds_table.upsert(
                _to_trail_bounds(changes_df), _aggregate_trail_bounds, batch_label
            )

        job.upsert(
            "daily_status",
            updates_stream,
            to_year_month("day"),
            last_posts,
            update_training_table,
        )
    return training_table.read().drop("version")
