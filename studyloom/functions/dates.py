"""Calendar helpers for date and timestamp columns, in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def week_start(time: Column | str) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(F.to_date(time), "week")


def to_month_index(time: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(time) * 12 + F.month(time) - 1


def from_month_index(month_index: Column) -> Column:
    """Convert an index from ``to_month_index`` to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def epoch_micros(time: str) -> Column:
    """Return microseconds since the Unix epoch, treating timezone-naive timestamps as UTC."""
    return F.unix_micros(F.col(time).cast("timestamp"))


def age_in_years(born: Column, on: Column) -> Column:
    """Return the age in completed years as of ``on``; negative if ``born`` is later."""
    is_before_birthday = _month_and_day(on) < _month_and_day(born)
    return F.year(on) - F.year(born) - is_before_birthday.cast("int")


def _month_and_day(date: Column) -> Column:
    return F.month(date) * 100 + F.dayofmonth(date)
