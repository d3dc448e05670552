"""Fit one model per trail."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    least,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mudcast.defaults import FEATURES
from mudcast.models.boosting import (
    DECIMALS,
    Cuts,
    BoostingParams,
    BinnedRows,
    fit_nodes,
    usable_cuts,
)
from mudcast.models.ensemble import feature_matrix
from mudcast.operators.sampling import (
    FOLDS,
    positive_class_weight,
    class_counts,
    with_folds,
)
from mudcast.runtime import materialise, repartition_for_compute
from mudcast.schemas import NODE_TYPE, SETTING_TYPE

DEFAULT_PARAMS = BoostingParams()

# Minimum rows per class for every fold to contain both classes.
MIN_CLASS_ROWS = FOLDS

# Number of trails that a task fits in one vectorised block. Trails that share a station also share feature rows.
TRAILS_PER_BLOCK = 128

# Each fit scans its whole block, so a block is halved if its distinct rows exceed this multiple of its longest trail.
MAX_ROW_RATIO = 8


def _is_trainable() -> Column:
    return least("positives", "negatives") >= MIN_CLASS_ROWS


class TrainingSet(NamedTuple):
    """Training data grouped by trail and materialised for reuse across fits.

    Attributes:
        trails: One row per trail with its training ``positives`` and ``negatives`` counts and a ``days`` array of
            targets, folds and features. The array size is bounded by the number of calendar days.
        weight: The positive class weight, which balances the classes across all trails.
        size: The number of trails.
    """

    trails: DataFrame
    weight: float
    size: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        is_train: Column | bool = True,
        features: Sequence[str] = FEATURES,
    ) -> "TrainingSet":
        """Build from one row per trail and day, in one pass and one shuffle. Keeps only rows matching ``is_train``."""
        masked_df = rows.select(
            "trail",
            "day",
            when(lit(is_train), col("target")).alias("target"),
            *features,
        )
        days = collect_list(
            when(col("target").isNotNull(), struct("target", "fold", *features))
        ).alias("days")
        trails = materialise(
            with_folds(repartition_for_compute(masked_df, "trail"))
            .groupBy("trail")
            .agg(days, *class_counts())
        )
        totals_df = trails.agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives")),
            count("*").alias("n"),
        )
        return cls(trails, *totals_df.select(positive_class_weight(), "n").first())

    @property
    def trainable(self) -> DataFrame:
        """The trails that have enough rows of each class."""
        return self.trails.where(_is_trainable())

    @property
    def untrainable(self) -> DataFrame:
        """The trails with too few rows of either class, with their ``positives`` and ``negatives`` counts."""
        return self.trails.where(~_is_trainable()).drop("days")

    @property
    def row_counts(self) -> DataFrame:
        """The number of training rows per trainable trail, as ``train_rows``."""
        return self.trainable.select(
            "trail", (col("positives") + col("negatives")).alias("train_rows")
        )

    def fingerprint(self) -> tuple:
        """Return a fingerprint of the training data that ignores row order and precision beyond ``DECIMALS``."""
        field_names = self.trails.schema["days"].dataType.elementType.names
        day_hashes = transform(
            "days",
            lambda day: xxhash64(
                *(rint(day[name] * 10**DECIMALS) for name in field_names)
            ),
        )
        digest = bit_xor(xxhash64("trail", sort_array(day_hashes)))
        return self.weight, *self.trainable.agg(count("*"), digest).first()

    def only(self, trails: DataFrame) -> "TrainingSet":
        """Filter to the given ``trails``, keeping the global class weight."""
        return self._replace(trails=self.trails.join(trails, "trail", "left_semi"))


def params_column(setting: BoostingParams) -> Column:
    """Return ``setting`` as a literal struct column of type ``SETTING_TYPE``."""
    return struct(*map(lit, setting)).cast(SETTING_TYPE)


def model_columns(features: Sequence[str]) -> list[Column | str]:
    """Return the ``FITTED_MODEL_FIELDS`` columns for rows with newly fitted ``nodes`` and their ``setting``."""
    return [
        lit(list(features)).alias("features"),
        lit(0.0).alias("base_margin"),
        "nodes",
        "setting",
    ]


def fit_models(
    training_set: TrainingSet,
    params: BoostingParams | DataFrame = DEFAULT_PARAMS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit a model table with one row per trail, using shared ``params`` or a DataFrame of ``trail`` and ``setting``."""
    weight = training_set.weight

    def fit_block(trails: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        trails = trails.take(np.argsort(-trails["setting"].field("trees").to_numpy()))
        days = pa.RecordBatch.from_struct_array(trails["days"].flatten())
        values = feature_matrix(days, features)
        trail_idx = trails["days"].value_parent_indices().to_numpy()
        rows = BinnedRows(Cuts.of(values), values)
        if len(rows) > MAX_ROW_RATIO * np.bincount(trail_idx).max():
            yield from fit_block(trails[: len(trails) // 2])
            yield from fit_block(trails[len(trails) // 2 :])
            return
        counts = np.zeros((2, len(trails), len(rows)))
        np.add.at(counts, (days["target"].to_numpy(), trail_idx, rows.merged), 1)
        trail_params = [
            BoostingParams(**setting) for setting in trails["setting"].to_pylist()
        ]
        nodes = fit_nodes(
            BinnedRows(usable_cuts(rows, counts, weight, trail_params), values),
            counts,
            weight,
            trail_params,
        )
        yield trails.drop_columns("days").append_column("nodes", nodes)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), TRAILS_PER_BLOCK):
                yield from fit_block(batch.slice(offset, TRAILS_PER_BLOCK))

    if isinstance(params, BoostingParams):
        input_df = training_set.trainable.withColumn("setting", params_column(params))
    else:
        input_df = repartition_for_compute(
            training_set.trainable.join(params, "trail"), "trail"
        )
    schema = f"trail string, setting {SETTING_TYPE}, nodes array<{NODE_TYPE}>"
    fitted_df = input_df.select("trail", "setting", "days").mapInArrow(
        fit_partition, schema
    )
    return fitted_df.select("trail", *model_columns(features))
