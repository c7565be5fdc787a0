"""Monetary expressions. Amounts are summed as exact decimals and rounded once at the end."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def line_gross() -> Column:
    """Return an order line's pre-discount amount; null if price, quantity or discount is null."""
    return F.when(
        F.col("discount").isNotNull(), F.col("unit_price") * F.col("quantity")
    )


def line_revenue() -> Column:
    """Return an order line's unrounded revenue; null if price, quantity or discount is null."""
    return F.col("unit_price") * F.col("quantity") * (1 - F.col("discount"))


def is_unpriced() -> Column:
    """Check if an order line is missing its unit price, quantity or discount."""
    return (
        F.col("unit_price").isNull()
        | F.col("quantity").isNull()
        | F.col("discount").isNull()
    )


def round_to_cents(amount: Column, precision: int = 18) -> Column:
    """Round a decimal amount to cents, with ties rounded away from zero.

    Pass a smaller ``precision`` for consumers with narrower decimal columns. In ANSI mode, an
    overflow fails the job.
    """
    return amount.cast(DecimalType(precision, 2))


def sum_to_cents(amount: Column | str) -> Column:
    """Sum decimal amounts and round the total to cents; null if there are no non-null amounts."""
    return round_to_cents(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
