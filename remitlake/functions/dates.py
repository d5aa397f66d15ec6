"""Date arithmetic that does not depend on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    datediff,
    lit,
    month,
    trunc,
    year,
)


def timestamp_literal(value: date | datetime | str) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def month_from_number(month_index: Column) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return add_months(lit(date(2000, 1, 1)), month_index - (2000 * 12 + 1))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from `start` to `end`."""
    return datediff(end, start)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar months from `start` to `end`, ignoring the day of the month."""
    return month_number(end) - month_number(start)
