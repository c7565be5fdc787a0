"""Tracked currencies and pegged rates as literal expressions, which avoids a lookup join."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.config import RateReportConfig


def explode_tracked_currencies(config: RateReportConfig) -> Column:
    """Generate ``ord``, ``currency`` and ``peg`` (null if floating) per tracked currency."""
    entries = [
        F.struct(
            F.lit(position).alias("ord"),
            F.lit(code).alias("currency"),
            F.lit(config.pegs.get(code)).cast("double").alias("peg"),
        )
        for position, code in enumerate(config.currencies, start=1)
    ]
    return F.inline(F.array(*entries))


def get_pegged_rate(currency: Column, config: RateReportConfig) -> Column:
    """Return the currency's pegged rate, or null for a floating currency."""
    pegs = [F.when(currency == code, float(rate)) for code, rate in config.pegs.items()]
    return F.coalesce(*pegs, F.lit(None).cast("double"))
