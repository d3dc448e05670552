"""Display labels and colours for predicted probabilities and model quality."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    floor,
    isnan,
    lit,
    nanvl,
    rint,
    try_element_at,
    when,
)

# Minimum probability (inclusive) for each confidence band.
CONFIDENCE_BANDS = {
    "OPEN - VERY LIKELY": 0.90,
    "OPEN - LIKELY": 0.75,
    "UNSURE - LEANING OPEN": 0.50,
    "UNSURE - LEANING CLOSED": 0.25,
    "CLOSED - LIKELY": 0.10,
    "CLOSED - VERY LIKELY": float("-inf"),
}
MISSING_PROBABILITY_BAND = "ERROR"

# Maximum log loss (inclusive) and chart colour for each model grade.
GRADE_THRESHOLDS = {"Great": 0.3, "Good": 0.4, "Average": 0.5, "Below Average": 0.6}
WORST_GRADE = "Poor"
GRADE_COLOURS = {
    "Great": "g",
    "Good": "lightgreen",
    "Average": "grey",
    "Below Average": "orange",
    "Poor": "r",
}

# Exclusive upper bound, in percent, for each heat map colour.
HEATMAP_COLOURS = {
    "darkred": 10,
    "lightcoral": 25,
    "lightyellow": 75,
    "lightgreen": 90,
    "darkgreen": float("inf"),
}

# Bucket size for displayed percentages. Text is white at or below the first threshold and at or above the second.
HEATMAP_STEP = 10
WHITE_TEXT_UP_TO, WHITE_TEXT_FROM = 10, 90


def _case_when(cases: Iterable[tuple[Column, str]]) -> Column:
    first_case, *other_cases = cases
    case_expr = when(*first_case)
    for condition, value in other_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def nan_to_null(chance: Column) -> Column:
    """Replace NaN with null, because Spark sorts NaN above every number."""
    return nanvl(chance, lit(None).cast("double"))


def to_percent(chance: Column) -> Column:
    """Convert a probability to a percentage."""
    return chance * 100


def confidence_band(chance: Column) -> Column:
    """Map a probability to its confidence band; null and NaN map to ``ERROR``."""
    missing_case = (chance.isNull() | isnan(chance), MISSING_PROBABILITY_BAND)
    return _case_when(
        [
            missing_case,
            *(
                (chance >= lower_bound, band)
                for band, lower_bound in CONFIDENCE_BANDS.items()
            ),
        ]
    )


def rounded_loss(loss: Column) -> Column:
    """Round a loss to two decimal places using half-even rounding."""
    return rint(loss * 100) / 100


def grade(loss: Column) -> Column:
    """Map a log loss to a grade based on its rounded value."""
    rounded = rounded_loss(loss)
    return _case_when(
        (rounded <= max_loss, name) for name, max_loss in GRADE_THRESHOLDS.items()
    ).otherwise(WORST_GRADE)


def grade_colour(grade_name: Column) -> Column:
    """Look up the chart colour for a grade."""
    return try_element_at(
        create_map(*map(lit, chain(*GRADE_COLOURS.items()))), grade_name
    )


def floor_to_step(value: Column, step: float) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return floor(value / step) * step


def heatmap_cell_colour(floored_pct: Column) -> Column:
    """Return the background colour for a heat map cell."""
    return _case_when(
        (floored_pct < upper_bound, colour)
        for colour, upper_bound in HEATMAP_COLOURS.items()
    )


def heatmap_text_colour(floored_pct: Column) -> Column:
    """Return a text colour that contrasts with the heat map cell's background."""
    return when(
        (floored_pct <= WHITE_TEXT_UP_TO) | (floored_pct >= WHITE_TEXT_FROM), "white"
    ).otherwise("black")
