"""Exact decimal arithmetic for money and rates. All rounding is half away from zero (HALF_UP).

Spark reduces a quotient's scale to 6 when its operands have the precision of a sum, and the
resulting double rounding can be off by a cent. Operands are therefore cast to decimal(18,2)
before dividing, which gives the quotient a scale of 20.
"""

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, when

CENT = Decimal("0.01")
DOLLARS_PER_UNIT = {"dollars": Decimal("1"), "cents": CENT}


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def round_decimal(value: Column | str, places: int = 2) -> Column:
    """Round the value by casting it to decimal(18, `places`)."""
    return _to_column(value).cast(f"decimal(18,{places})")


def round_or_zero(value: Column | str, places: int = 2) -> Column:
    """Round the value, replacing null with 0."""
    return round_decimal(coalesce(value, lit(0)), places)


def total(amount: Column | str) -> Column:
    """Sum an amount with at most two decimal places. Return null if there are no non-null values.

    Amounts are summed as long integer cents, which is exact and far cheaper than Spark's 28-digit decimal sum.
    """
    return round_decimal(F.sum((_to_column(amount) * 100).cast("long")) * CENT)


def total_or_zero(amount: Column | str) -> Column:
    """Sum an amount like `total`, but return 0 if there are no non-null values."""
    return round_or_zero(total(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts or counts to 20 decimal places. Return null unless `denominator` is positive."""
    return when(
        _to_column(denominator) > 0,
        round_decimal(numerator) / round_decimal(denominator),
    )


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return the rounded quotient, or null unless `denominator` is positive."""
    return round_decimal(safe_divide(numerator, denominator), places)


def percent(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return the quotient as a percentage, such as a collection rate, or 0 unless `denominator` is positive."""
    fraction = F.round(
        round_decimal(numerator) / round_decimal(denominator), places + 2
    )
    return round_decimal(
        when(_to_column(denominator) > 0, fraction * 100).otherwise(0), places
    )


def mean(value: Column | str, places: int = 1) -> Column:
    """Aggregate the non-null values to their exact mean, rounding only once."""
    return ratio(F.sum(value), count(value), places)


def weighted_score(terms: Iterable[tuple[str, Column]]) -> Column:
    """Sum the (weight, value) products to one decimal place. Weights are strings to avoid floating-point error."""
    return round_decimal(
        reduce(add, (value * Decimal(weight) for weight, value in terms)), 1
    )


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator` rounded to the cent. `denominator` must be positive.

    The product's precision is too high for decimal division to keep enough scale, so integer division
    truncates the result to mills (tenths of a cent). This cannot move it across a rounding boundary.
    """
    mills = call_function(
        "div",
        round_decimal(amount) * round_decimal(numerator) * 1000,
        round_decimal(denominator),
    )
    return round_decimal(
        when(numerator == 0, 0)
        .when(numerator == denominator, amount)
        .otherwise(mills * Decimal("0.001"))
    )


def to_dollars(amount: Column | str, unit: str = "dollars", places: int = 2) -> Column:
    """Convert an amount in `unit` to rounded dollars, replacing null with 0."""
    if unit not in DOLLARS_PER_UNIT:
        raise ValueError(
            f"unit must be one of {sorted(DOLLARS_PER_UNIT)}, not {unit!r}"
        )
    return round_or_zero(
        _to_column(amount).cast("decimal(30,10)") * DOLLARS_PER_UNIT[unit], places
    )
