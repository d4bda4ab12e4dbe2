"""Column expressions for monetary amounts and ratios. Division by zero returns null instead of raising an error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log2,
    shiftright,
    signum,
    try_divide,
    when,
)

from cartlake.schema import PRICE, REVENUE

_BUCKETS_PER_DOUBLING = 64
# A price in cents needs at most 34 bits. Summing the halves separately fits 2**46 prices without overflowing a long.
_LOW_CENT_BITS = 17


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def to_price(value: Column | str) -> Column:
    """Cast to the warehouse price type, rounding half away from zero to cents; null if non-finite or out of range."""
    return as_column(value).try_cast(PRICE)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def money_total(value: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value).cast(REVENUE), lit(0).cast(REVENUE))


def price_total(price: Column) -> Column:
    """Sum individual event prices as integer cents; a faster equivalent of `money_total`.

    Spark sums decimals of this precision with `BigDecimal`, which costs more than the rest of the aggregation.
    """
    cents = (price * 100).cast("long")
    radix = 2**_LOW_CENT_BITS
    high_sum = total(shiftright(cents, _LOW_CENT_BITS))
    low_sum = total(cents.bitwiseAND(radix - 1))
    return (
        (high_sum.cast("decimal(20,0)") * radix + low_sum) * lit(Decimal("0.01"))
    ).cast(REVENUE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Return the exact ratio of counts or monetary amounts, rounded half away from zero.

    Dividing first, in floating point or decimal, causes double rounding and can round a value such as
    64.115 incorrectly, so the last digit is computed with integer division.
    """
    dividend = as_column(numerator).cast(REVENUE)
    divisor = as_column(denominator).cast(REVENUE)
    scaled_quotient = call_function(
        "div", F.abs(dividend) * (2 * 10**digits) + F.abs(divisor), F.abs(divisor) * 2
    )
    sign = when((dividend < 0) != (divisor < 0), -1).otherwise(1)
    return when(divisor != 0, sign * scaled_quotient / 10**digits)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded to one decimal place."""
    return rounded_ratio(as_column(numerator) * 100, denominator, 1)


def magnitude_bucket(value: Column | str) -> Column:
    """Map a value to an ordered log-scale bucket about 1% wide. 17,000 buckets cover the full decimal range."""
    number = as_column(value).cast("double")
    return floor(signum(number) * log2(F.abs(number) + 1) * _BUCKETS_PER_DOUBLING)
