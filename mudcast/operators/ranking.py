"""Skew-resistant ranking and ordered aggregations that avoid sending a large group to a single task."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from mudcast.defaults import SEED
from mudcast.runtime import materialise, repartition_for_compute, estimate_num_tasks

SortKeys = Sequence[Column | str]

# Takes a DataFrame, grouping columns and sort columns, and returns one row per group that can be merged again.
MergeFn = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]

# Fraction of rows sampled to estimate task counts. It does not affect results.
PLANNING_SAMPLE_FRACTION = 0.002


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKeys,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``limit`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortKeys) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def with_range_slices(
    df: DataFrame, order_by: SortKeys, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` into similarly sized partitions and add the ordered partition ID as ``slice``.

    A group of any size can then be aggregated per partition and the partial results merged.
    Partition boundaries come from sampling, so use the result only once or materialise it.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn("slice", spark_partition_id())


def merge_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], merge_fn: MergeFn
) -> DataFrame:
    """Reduce each key's rows to one with ``merge_fn``, keeping task size bounded as the table grows.

    If any key is too large for one task, rows are merged in two stages: per range partition, then per key.
    """
    sample_counts_df = (
        df.select(*keys).sample(PLANNING_SAMPLE_FRACTION, SEED).groupBy(*keys).count()
    )
    total_rows, max_key_rows = (
        (size or 0) / PLANNING_SAMPLE_FRACTION
        for size in sample_counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    num_tasks = estimate_num_tasks(total_rows)
    if estimate_num_tasks(max_key_rows) > 1:
        partitioned_df = with_range_slices(df, [*keys, *order_by], num_tasks)
        group_keys = [*keys, "slice"]
        df = merge_fn(
            repartition_for_compute(partitioned_df, *group_keys, at_least=num_tasks),
            group_keys,
            order_by,
        )
        order_by = ["slice"]
    return merge_fn(
        repartition_for_compute(df, *keys, at_least=num_tasks), keys, order_by
    )


def summarise_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    kind_of: Callable[[Column], Column],
) -> DataFrame:
    """Summarise each key's ordered sequence of numeric ``value_col`` values, for sequences of any length.

    Returns the ``count``, the ``first`` and ``last`` values, the ``largest_step`` between consecutive values and
    the number of ``changes`` in the category given by ``kind_of``. Rows and partial aggregates share one merge function.
    """

    def merge_partials(
        partials_df: DataFrame, group_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*sort_keys)
        first = col("first")
        previous = col("before")
        lagged_df = partials_df.withColumns(
            {"before": lag("last").over(window), "place": row_number().over(window)}
        )
        return lagged_df.groupBy(*group_keys).agg(
            F.sum("count").alias("count"),
            min_by("first", "place").alias("first"),
            max_by("last", "place").alias("last"),
            F.max(greatest("largest_step", F.abs(first - previous))).alias(
                "largest_step"
            ),
            (
                F.sum("changes")
                + count_if(previous.isNotNull() & (kind_of(first) != kind_of(previous)))
            ).alias("changes"),
        )

    initial_state = {
        "count": 1,
        "first": col(value_col),
        "last": col(value_col),
        "largest_step": None,
        "changes": 0,
    }
    initial_df = df.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    return merge_in_order(initial_df, keys, order_by, merge_partials)


def number_rows(df: DataFrame, order_by: SortKeys, output_col: str) -> DataFrame:
    """Add a global 1-based row number by offsetting each partition's rows by the size of the preceding partitions."""
    partitioned_df = materialise(
        with_range_slices(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    # Collects only one row per shuffle partition, regardless of input size. IDs are consecutive within a partition.
    partition_stats = sorted(
        partitioned_df.groupBy("slice").agg(count("*"), F.max("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, row_count, max_id in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_id
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("slice")]
    return partitioned_df.select(
        *df.columns, (col("_id") + offset).cast("int").alias(output_col)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, bucket: Column
) -> DataFrame:
    """Add each key's inclusive cumulative sum as ``<value_col>_so_far`` and its total as ``<value_col>_total``.

    ``bucket`` must be non-decreasing in ``order_by``. A task processes one bucket of a key at a time.
    """
    bucketed_df = df.withColumn("slice", bucket)
    key_window = Window.partitionBy(*keys)
    bucket_totals_df = bucketed_df.groupBy(*keys, "slice").agg(
        F.sum(value_col).alias("size")
    )
    offsets_df = bucket_totals_df.select(
        *keys,
        "slice",
        (F.sum("size").over(key_window.orderBy("slice")) - col("size")).alias(
            "_before"
        ),
        F.sum("size").over(key_window).alias(f"{value_col}_total"),
    )
    bucket_running_total = F.sum(value_col).over(
        Window.partitionBy(*keys, "slice").orderBy(order_by)
    )
    joined_df = bucketed_df.join(offsets_df, [*keys, "slice"])
    return joined_df.withColumn(
        f"{value_col}_so_far", col("_before") + bucket_running_total
    ).drop("slice", "_before")
