"""Column expressions for percent change and significance flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.config import SIGNIFICANT_MOVE_PCT


def pct_change(current: Column, previous: Column) -> Column:
    """Return the percent change: null if either input is null, otherwise 0 if ``previous`` is 0."""
    return F.when(
        current.isNotNull(),
        F.when(previous == 0, 0.0).otherwise((current - previous) / previous * 100),
    )


def is_significant(
    change: Column, threshold_pct: float | Column = SIGNIFICANT_MOVE_PCT
) -> Column:
    """Check if the absolute change strictly exceeds the threshold. Pass the unrounded change."""
    return F.abs(change) > threshold_pct


def significance_flag(
    change: Column, threshold_pct: float | Column = SIGNIFICANT_MOVE_PCT
) -> Column:
    """Return the ``Yes``/``No`` significance flag used in reports, or null for a null change."""
    return F.when(is_significant(change, threshold_pct), "Yes").when(
        change.isNotNull(), "No"
    )
