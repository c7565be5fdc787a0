"""Round and format doubles using their exact binary value.

Spark's ``round`` and ``bround`` use a double's shortest decimal representation, so they round 2.675
to 2.68 even though the stored value is slightly below 2.675. Reports must match, to the last digit,
consumers that round the binary value, as C and Python do.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PLACES = 11
_VELTKAMP_SPLITTER = 2.0**27 + 1
_MAX_EXACT_INTEGER = 2.0**53
_LONG_RANGE = 2.0**63
# Larger numbers use nine-digit limbs, which can be multiplied by 2**29 without overflowing a long.
_GROUP_DIGITS, _DOUBLINGS_AT_ONCE = 9, 29


def is_finite(value: Column) -> Column:
    """Check if a value is finite; null for null input. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def round_half_even(value: Column, places: int) -> Column:
    """Round a double's exact value to ``places`` decimals, preserving signed zero."""
    scale = _scale_factor(places)
    needs_rounding = F.abs(value) < _MAX_EXACT_INTEGER / scale
    return F.when(needs_rounding, _round_scaled(value, scale) / scale).otherwise(value)


def format_fixed(rounded: Column, places: int) -> Column:
    """Format a double already rounded to ``places`` (>= 1) as fixed-point, like C's ``%.4f``."""
    magnitude = F.abs(rounded)
    # Formatting each part as an integer is exact and much faster than using a format string.
    integer_part = F.when(
        magnitude < _LONG_RANGE, F.floor(magnitude).cast("string")
    ).otherwise(_format_large_integer(magnitude))
    fractional_part = F.rint(magnitude % 1 * _scale_factor(places)).cast("bigint")
    formatted = F.concat(
        F.when(_has_sign_bit(rounded), "-").otherwise(""),
        integer_part,
        F.lit("."),
        F.lpad(fractional_part.cast("string"), places, "0"),
    )
    return F.when(is_finite(rounded), formatted).otherwise(rounded.cast("string"))


def format_trimmed(rounded: Column, places: int) -> Column:
    """Format a double already rounded to ``places``, without an exponent or extra trailing zeros.

    For example: 1.0, 0.0003.
    """
    return F.regexp_replace(
        F.format_string(f"%.{places}f", rounded), r"(\.\d+?)0+$", "$1"
    )


def _format_large_integer(magnitude: Column) -> Column:
    """Format an integer too large for a long by scaling its significand in base-10**9 limbs."""
    base = 10**_GROUP_DIGITS
    empty_limbs = F.array().cast("array<bigint>")
    exponent = F.floor(F.log2(magnitude)) - 55
    significand = (magnitude / F.pow(F.lit(2), exponent)).cast("bigint")

    def append_limb(limbs: Column, value: Column) -> Column:
        carry = F.call_function("div", value, F.lit(base))
        return F.struct(
            F.array_append(limbs, value % base).alias("groups"), carry.alias("carry")
        )

    def append_carry(acc: Column) -> Column:
        return F.array_append(acc["groups"], acc["carry"])

    def shift_left(limbs: Column, remaining_bits: Column) -> Column:
        factor = F.pow(
            F.lit(2), F.least(remaining_bits, F.lit(_DOUBLINGS_AT_ONCE))
        ).cast("bigint")
        initial = F.struct(
            empty_limbs.alias("groups"), F.lit(0).cast("bigint").alias("carry")
        )
        return F.aggregate(
            limbs,
            initial,
            lambda acc, limb: append_limb(acc["groups"], limb * factor + acc["carry"]),
            append_carry,
        )

    steps = F.sequence(exponent, F.lit(1), F.lit(-_DOUBLINGS_AT_ONCE))
    limbs = F.aggregate(
        steps, append_carry(append_limb(empty_limbs, significand)), shift_left
    )
    padded = F.transform(
        limbs, lambda limb: F.lpad(limb.cast("string"), _GROUP_DIGITS, "0")
    )
    return F.ltrim(F.concat_ws("", F.reverse(padded)), F.lit("0"))


def _has_sign_bit(value: Column) -> Column:
    """Check if a value is negative, including -0.0, which compares equal to zero."""
    return F.when(value == 0, F.pow(value, -1)).otherwise(value) < 0


def _scale_factor(places: int) -> float:
    if not 0 <= places <= MAX_PLACES:
        raise ValueError(
            f"Exact rounding supports 0 to {MAX_PLACES} places, got {places}"
        )
    return 10.0**places


def _round_scaled(value: Column, scale: float) -> Column:
    """Round the exact product ``value * scale`` to the nearest integer, with ties to even.

    The floating-point product can round incorrectly only when it is exactly halfway between two
    integers. The sign of its rounding error breaks the tie. Splitting ``value`` into high and low
    parts recovers that error exactly (Dekker, 1971).
    """
    product = value * scale
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - product) + (value - high) * scale
    is_tie = F.abs(product - F.rint(product)) == 0.5
    corrected = F.signum(product) * F.abs(product + F.signum(error) * 0.5)
    return F.rint(F.when(is_tie, corrected).otherwise(product))
