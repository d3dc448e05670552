"""Deterministic splits, folds and class weights. Rows are assigned by key hash, independently of input order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count_if,
    element_at,
    lit,
    md5,
    position,
    row_number,
    when,
    xxhash64,
)

from mudcast.defaults import SEED

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
FOLDS = 5


def with_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column, assigning 25% of rows to test and 25% of the remainder to validation.

    The first hex digit of the key's MD5 hash selects one of 16 buckets: 9 train, 3 validation and 4 test.
    """
    hex_digit = md5(
        concat_ws(":", lit(str(seed)), "trail", col("day").cast("string"))
    ).substr(1, 1)
    splits = lit(9 * [TRAIN] + 3 * [VALIDATION] + 4 * [TEST])
    return df.withColumn(
        "split", element_at(splits, position(hex_digit, lit("0123456789abcdef")))
    )


def is_train_split() -> Column:
    """Return a predicate matching rows in the train split."""
    return col("split") == TRAIN


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.where(col("split").isin(*splits))


def with_folds(df: DataFrame, num_folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column, stratified by trail and class: round-robin in hash order, with null targets last."""
    key_hash = xxhash64(lit(seed), "trail", "day")
    trail_window = Window.partitionBy("trail").orderBy(
        asc_nulls_last("target"), key_hash, "day"
    )
    return df.withColumn("fold", (row_number().over(trail_window) - 1) % num_folds)


def class_counts() -> list[Column]:
    """Return aggregate expressions counting ``positives`` (``target`` = 1) and ``negatives`` (``target`` = 0)."""
    return [
        count_if(col("target") == 1).alias("positives"),
        count_if(col("target") == 0).alias("negatives"),
    ]


def positive_class_weight() -> Column:
    """Return the positive class weight that balances ``class_counts``, or 1 if either class is absent."""
    positives = col("positives")
    negatives = col("negatives")
    return when((positives > 0) & (negatives > 0), negatives / positives).otherwise(1.0)
