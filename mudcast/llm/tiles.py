"""Cogroup two DataFrames by key, salting skewed keys into tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from mudcast.llm.frames import (
    ColumnDict,
    ddl_to_arrow_schema,
    to_record_batch,
    materialize,
    compute_num_tasks,
)


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    target_weight: int,
    kernel: Callable[[pa.Table, pa.Table], ColumnDict],
    ddl: str,
    weight: Column | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each ``tile``. Every pair of left and right rows with the same ``key`` is in exactly one tile.

    Both sides need an ``id`` column, which is hashed to split a key's rows into groups whose ``weight`` (1 per row
    by default) sums to about ``target_weight``. Each side is evaluated twice, first to total the weight per key.
    """
    schema, weight = ddl_to_arrow_schema(ddl), lit(1) if weight is None else weight
    key_weights = (
        df.groupBy(key).agg(F.sum(weight).alias(name))
        for df, name in [(left, "left"), (right, "right")]
    )
    grid_rows = ceil(col("left") / target_weight)
    grid_columns = ceil(col("right") / target_weight)
    grid = materialize(
        next(key_weights)
        .join(next(key_weights), key)
        .withColumns({"rows": grid_rows, "columns": grid_columns})
    )
    shuffle_weight = (
        grid.agg(
            F.sum(col("left") * col("columns") + col("right") * col("rows"))
        ).first()[0]
        or 0
    )
    skewed_keys = materialize(
        grid.where("rows * columns > 1").select(key, "rows", "columns")
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        with_grid = df.join(skewed_keys, key, "left").fillna(1, ["rows", "columns"])
        salted = with_grid.withColumn(salt_col, pmod(xxhash64("id"), col(salt_col)))
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        tiles = replicated.select(*df.columns, xxhash64(key, "rows", "columns")).toDF(
            *df.columns, "tile"
        )
        return tiles.repartition(
            compute_num_tasks(df.sparkSession, shuffle_weight, target_weight),
            key,
            "tile",
        ).groupBy(key, "tile")

    def apply_kernel(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            pa.table(to_record_batch(kernel(left_rows, right_rows), schema))
            if len(left_rows) and len(right_rows)
            else schema.empty_table()
        )

    return (
        group_by_tile(left, "rows", "columns")
        .cogroup(group_by_tile(right, "columns", "rows"))
        .applyInArrow(apply_kernel, ddl)
    )
