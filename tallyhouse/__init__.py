"""Sales and exchange-rate reporting on Spark."""

from tallyhouse.config import DELAY_THRESHOLD_DAYS, RateReportConfig

__all__ = ["DELAY_THRESHOLD_DAYS", "RateReportConfig"]
