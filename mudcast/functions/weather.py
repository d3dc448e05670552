"""Column expressions for precipitation in inches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Forecast millimetres are divided by the first factor; observed millimetres are multiplied by the second.
MILLIMETRES_PER_INCH = 25.4
INCHES_PER_MILLIMETRE = 0.0393701

# Expected rainfall below this threshold is treated as zero.
TRACE_INCHES = 0.01


def total_precipitation(rain: Column, snow: Column) -> Column:
    """Return the unweighted sum of rain and snow, or null if either is null."""
    return rain + snow


def forecast_mm_to_inches(millimetres: Column) -> Column:
    """Convert forecast rainfall to inches. Null becomes zero because forecasts omit the amount on dry days."""
    return coalesce(millimetres, lit(0.0)) / MILLIMETRES_PER_INCH


def observed_mm_to_inches(millimetres: Column) -> Column:
    """Convert observed rainfall to inches."""
    return millimetres * INCHES_PER_MILLIMETRE


def zero_trace_rain(inches: Column, trace_threshold: float = TRACE_INCHES) -> Column:
    """Set forecast rainfall below ``trace_threshold`` to zero."""
    return when(inches < trace_threshold, 0.0).otherwise(inches)


def expected_rain(
    inches: Column,
    probability: Column,
    scale: float = 1.0,
    trace_threshold: float = TRACE_INCHES,
) -> Column:
    """Weight forecast rainfall by its probability, which is first scaled and capped at 1."""
    scaled_probability = probability * scale
    return zero_trace_rain(
        inches * when(scaled_probability > 1, 1.0).otherwise(scaled_probability),
        trace_threshold,
    )


RainWeighting = Callable[[Column, Column], Column]

# Strategies for combining forecast inches and probability into a rainfall feature. The daily run uses "linear".
RAIN_WEIGHTINGS: dict[str, RainWeighting] = {
    "raw": lambda inches, probability: zero_trace_rain(inches),
    "linear": expected_rain,
    "squared": lambda inches, probability: zero_trace_rain(
        inches * (probability * probability)
    ),
}
