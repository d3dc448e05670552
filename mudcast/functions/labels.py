"""Training labels: 1 if a trail is rideable on a given day, 0 if it is closed."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Trail statuses posted by stewards.
RIDEABLE_STATUSES = ("open", "caution", "freeze")
CLOSED = "closed"
STATUSES = (*RIDEABLE_STATUSES, CLOSED)

# Round rain totals to this precision before comparing, so floating-point summation order cannot flip a label.
RAIN_DECIMALS = 6


class RainLimits(NamedTuple):
    """Rainfall thresholds in inches at which a trail is labelled closed, since stewards often post a day late."""

    one_day: float = 0.5
    two_days: float = 1.25
    three_days: float = 2.25


RAIN_LIMITS = RainLimits()


def status_label(status: Column) -> Column:
    """Return 1 for a rideable status, 0 for closed, and null otherwise."""
    return when(status == CLOSED, 0).when(status.isin(*RIDEABLE_STATUSES), 1)


def match_rain_rule(limits: RainLimits = RAIN_LIMITS) -> Column:
    """Return the first rule (``1d``, ``2d``, ``3d``) triggered by ``prcp``, ``prcp_2d`` or ``prcp_3d``, else null."""
    return (
        when(F.round("prcp", RAIN_DECIMALS) >= limits.one_day, "1d")
        .when(F.round("prcp_2d", RAIN_DECIMALS) >= limits.two_days, "2d")
        .when(F.round("prcp_3d", RAIN_DECIMALS) >= limits.three_days, "3d")
    )


def apply_rain_override(status: Column, rain_rule: Column) -> Column:
    """Return the label for ``status``, overridden to 0 when a rain rule matched."""
    return when(rain_rule.isNotNull(), 0).otherwise(status_label(status))
