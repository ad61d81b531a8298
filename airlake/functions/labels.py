"""Labels the reports attach to readings and coefficients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WHO 24-hour guideline for PM2.5, in µg/m³.
WHO_PM25_LIMIT = 15.0

# Local hours 6..17 inclusive are day; every other hour, and a missing one, is night.
DAY_FIRST_HOUR = 6
DAY_LAST_HOUR = 17

# Period label sets used by the reports.
PERIOD_LABELS = ("DIA (06-17)", "NOCHE (18-05)")
PERIOD_LABELS_SHORT = ("DIA", "NOCHE")
PERIOD_LABELS_CHART = ("DÍA (6-17)", "NOCHE (18-5)")

# Limit classes of a reading.
ABOVE_LIMIT_LABEL = "Supera OMS"
WITHIN_LIMIT_LABEL = "Dentro del límite"

# Correlation strength grades by |r|: at least 0.7, at least 0.5, otherwise.
STRONG_LABEL, MODERATE_LABEL, WEAK_LABEL = "fuerte", "moderada", "débil"
STRONG_AT, MODERATE_AT = 0.7, 0.5


def period_label(
    hour: Column,
    labels: tuple[str, str] = PERIOD_LABELS,
    first: int = DAY_FIRST_HOUR,
    last: int = DAY_LAST_HOUR,
) -> Column:
    """Day label for hours ``first..last`` inclusive, night label otherwise (NULL hour too)."""
    day, night = labels
    return F.when(hour.between(first, last), F.lit(day)).otherwise(F.lit(night))


def limit_label(value: Column, limit: float = WHO_PM25_LIMIT) -> Column:
    """Above-limit label when strictly above ``limit``; within-limit otherwise, NULL included."""
    return F.when(value > F.lit(limit), F.lit(ABOVE_LIMIT_LABEL)).otherwise(F.lit(WITHIN_LIMIT_LABEL))


def strength_label(r: Column) -> Column:
    """Grade a correlation coefficient by its absolute value; NULL stays NULL."""
    a = F.abs(r)
    return (
        F.when(a >= STRONG_AT, F.lit(STRONG_LABEL))
        .when(a >= MODERATE_AT, F.lit(MODERATE_LABEL))
        .when(a.isNotNull(), F.lit(WEAK_LABEL))
    )
