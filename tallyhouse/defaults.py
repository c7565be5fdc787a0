"""Default reporting dates for the entry points.

Jobs never derive their dates from the system clock, so runs are reproducible.
"""

from datetime import date

YEAR_START = date(2023, 7, 1)
YEAR_END = date(2024, 6, 30)
NEXT_YEAR_START = date(2024, 7, 1)
LAST_QUARTER_START = date(2024, 4, 1)
LAST_FOUR_WEEKS_START = date(2024, 6, 3)

OPEN_ORDERS_DATE = date(2024, 6, 14)
RUN_DATE = date(2024, 8, 13)
RATE_REPORT_DATE = date(2024, 6, 12)
ARCHIVE_REPORT_DATE = date(2024, 4, 2)
