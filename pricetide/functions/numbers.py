"""Numeric helpers for finiteness checks, stable monetary sums, rounding to cents and zero-padding ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, lpad, nanvl, rint, signum, when

# The factor 2^27 + 1 splits a double into high and low parts that can each be multiplied by 100 exactly.
_VELTKAMP_SPLIT_FACTOR = 134_217_729.0


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and +/-infinity, and null for null.

    Spark orders NaN above infinity, so one comparison excludes all three non-finite values.
    """
    return F.abs(value) < float("inf")


def split_sums(value: Column) -> tuple[Column, Column]:
    """Sum the integer and fractional parts of a double column separately. Add the two only as the final step.

    Integer parts sum exactly in any order, so a very large amount and its refund cancel without losing
    the cents of other rows to rounding.
    """
    integer_part = rint(value)
    return F.sum(integer_part).alias("whole"), F.sum(
        nanvl(value - integer_part, lit(0.0))
    ).alias("fraction")


def stable_sum(value: Column) -> Column:
    """Sum a double column using `split_sums`, for totals computed in a single aggregation."""
    integer_sum, fraction_sum = split_sums(value)
    return integer_sum + fraction_sum


def to_cents(price: Column) -> Column:
    """Round the exact binary value of `price` to integer cents, with ties rounded to even.

    Spark's `round` and `bround` use the decimal representation, so 2.675 becomes 268 cents even though
    its stored value is slightly lower. `price * 100` can only round incorrectly when it lands on a tie,
    in which case the sign of the multiplication's rounding error determines the direction.
    """
    scaled = price * 100.0
    split_product = price * _VELTKAMP_SPLIT_FACTOR
    high = split_product - (split_product - price)
    error = (high * 100.0 - scaled) + (price - high) * 100.0
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return rint(when(is_tie, scaled + signum(error) * 0.25).otherwise(scaled)).cast(
        "bigint"
    )


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad a value with zeros to `width`. Unlike `lpad`, this does not truncate longer values."""
    digits = value.cast("string")
    return when(length(digits) < width, lpad(digits, width, "0")).otherwise(digits)
