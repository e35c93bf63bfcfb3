"""Calendar arithmetic on wall-clock timestamps, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    current_date,
    date_sub,
    lit,
    quarter,
    weekday,
    when,
    year,
)

_SATURDAY = 5


def year_month(timestamp: Column | str) -> Column:
    """Return the month as ``year * 100 + month``."""
    return (year(timestamp) * 100 + F.month(timestamp)).cast("bigint")


def day_type(timestamp: Column | str) -> Column:
    """Return ``Weekend`` for Saturday and Sunday, and ``Weekday`` otherwise, including for null."""
    return when(weekday(timestamp) >= _SATURDAY, "Weekend").otherwise("Weekday")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a timestamp."""
    return date_sub(timestamp.cast("date"), weekday(timestamp))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries from ``start`` to ``end``; January 31 to February 1 counts as one."""
    return ((year(end) - year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "bigint"
    )


def date_or_today(day: date | None) -> Column:
    """Return the given date as a literal, defaulting to the current date."""
    return current_date() if day is None else lit(day)


def start_of_day(day: Column) -> Column:
    """Return midnight on a date. Comparing an uncast column with it allows predicate pushdown."""
    return day.cast("timestamp_ntz")


def in_months(timestamp_col: str, months: Iterable[int | None]) -> Column:
    """Build a pushdown-friendly predicate that a column's :func:`year_month` is in ``months``."""
    column = col(timestamp_col)
    predicate = lit(False)
    for month in months:
        if month is None:
            predicate |= column.isNull()
        else:
            first_day = lit(date(month // 100, month % 100, 1))
            predicate |= (column >= start_of_day(first_day)) & (
                column < start_of_day(add_months(first_day, 1))
            )
    return predicate


def year_quarter(timestamp: Column | str) -> Column:
    """Return the quarter as ``year * 10 + quarter``."""
    return year(timestamp) * 10 + quarter(timestamp)
