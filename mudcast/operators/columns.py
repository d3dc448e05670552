"""Helpers for selecting columns, adding columns and unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.types import DataType


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the requested order."""
    existing_columns = set(df.columns)
    return df.select(*(name for name in columns if name in existing_columns))


def select_by_type(df: DataFrame, *types: type[DataType]) -> DataFrame:
    """Select the top-level columns of the given data types."""
    return df.select(
        *(field.name for field in df.schema if isinstance(field.dataType, types))
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    The optimiser inlines a regular column's expression into every downstream filter on it. Generator
    output is not inlined, and filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
