"""Calendar arithmetic that is independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, make_date, trunc


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def to_month_index(day: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by 1."""
    return F.year(day) * 12 + F.month(day) - 1


def from_month_index(month_index: Column) -> Column:
    """Convert a `to_month_index` value to the first day of that month."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return to_month_index(end) - to_month_index(start)


def ntz_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to microseconds since 1970-01-01 00:00."""
    elapsed = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])
