"""Parsing and summing monetary amounts without floating-point drift.

Reports sum doubles. Wherever totals are compared, ranked or netted against credits, amounts are
summed as decimals instead, so that the result does not depend on row order.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloudspend.functions.columns import as_column

# The cost service reports ten decimal places. The precision stays well under Spark's limit of
# 38 digits, at which subtraction and small multiplications would silently reduce the scale.
MONEY_TYPE = "decimal(30,10)"
# Amounts this large can only be bad data, and would overflow the decimal type.
OVERFLOW_THRESHOLD = 1e15
DECIMAL_PATTERN = r"^[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_amount(text: Column | str) -> Column:
    """Parse a finite decimal number, with an optional exponent; return null for any other text."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def to_decimal(amount: Column | str) -> Column:
    """Cast an amount to a decimal with ten decimal places."""
    return as_column(amount).cast(MONEY_TYPE)


def exact_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts exactly as decimals; return null if there are none."""
    return to_decimal(F.sum(to_decimal(amount)))


def overflow_amount(amount: Column | str) -> Column:
    """Return the amount if it is too large to sum as a decimal, otherwise 0."""
    return F.when(F.abs(amount) >= OVERFLOW_THRESHOLD, as_column(amount)).otherwise(0.0)


def exact_sum_as_double(amount: Column | str) -> Column:
    """Return ``exact_sum`` as a double, summing oversized amounts separately to avoid overflow."""
    in_range_amount = as_column(amount) - overflow_amount(amount)
    return F.sum(to_decimal(in_range_amount)).cast("double") + F.sum(
        overflow_amount(amount)
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to a double, replacing null with 0."""
    return F.coalesce(as_column(amount).cast("double"), F.lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
