"""Business settings shared by the reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# An order is delayed when it ships more than this many calendar days after it was placed.
DELAY_THRESHOLD_DAYS = 7
# Number of customers in the top customers report.
TOP_CUSTOMERS = 10

# Currencies in the daily report, in display order, and fixed rates per USD for the pegged ones.
TRACKED_CURRENCIES = ("INR", "USD", "EUR", "GBP", "BRL", "MXN", "AED")
PEGGED_RATES = {"USD": 1.0, "AED": 3.6725}
# A rate move is significant when its absolute percent change exceeds this threshold.
SIGNIFICANT_MOVE_PCT = 0.5


@dataclass(frozen=True)
class RateReportConfig:
    """Configuration for an exchange-rate report.

    Attributes:
        currencies: Currency codes to report, in display order.
        pegs: Fixed rates per USD. These override the rates quoted by a feed.
        threshold_pct: Absolute percent changes above this threshold are flagged.
        require_source_rates: Also abort a run if either side of the comparison has no floating
            rates. If false, such a run still reports the pegged currencies.
    """

    currencies: tuple[str, ...] = TRACKED_CURRENCIES
    pegs: Mapping[str, float] = field(default_factory=PEGGED_RATES.copy)
    threshold_pct: float = SIGNIFICANT_MOVE_PCT
    require_source_rates: bool = False

    def __post_init__(self) -> None:
        if not self.currencies or len(set(self.currencies)) < len(self.currencies):
            raise ValueError(
                f"Expected one or more different currencies, got {self.currencies}"
            )

    @property
    def floating(self) -> list[str]:
        """The reported currencies whose rate comes from a feed."""
        return [code for code in self.currencies if code not in self.pegs]


DEFAULT_REPORT_CONFIG = RateReportConfig()
