"""Date, month and quarter expressions that are independent of the session time zone and locale.

Months and quarters are represented as sequential indexes, so adjacent periods differ by one for use in window frames.
"""

from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    last_day,
    lead,
    lit,
    lpad,
    make_date,
    pmod,
    try_element_at,
    unix_micros,
    when,
)

from loanlens.functions.columns import ColumnOrName, column, int_div
from loanlens.policy import CALENDAR_SPAN

MONTH_NAMES = "January February March April May June July August September October November December".split()
_MICROS_PER_DAY = 86_400_000_000


def date_id(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def date_from_id(
    date_key: ColumnOrName, date_range: tuple[date, date] = CALENDAR_SPAN
) -> Column:
    """Convert a yyyyMMdd integer key to a date. Returns null if it is invalid or outside ``date_range``."""
    key = column(date_key)
    year = int_div(key, 10_000).cast("int")
    month = int_div(key, 100).cast("int") % 100
    day = key % 100
    min_key, max_key = (int(f"{bound:%Y%m%d}") for bound in date_range)
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    has_valid_month = key.between(min_key, max_key) & month.between(1, 12)
    return when(
        has_valid_month,
        when(day.between(1, days_in_month), make_date(year, month, day)),
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date(int_div(midnight_micros, _MICROS_PER_DAY).cast("int"))


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full English month name for a date."""
    return try_element_at(lit(MONTH_NAMES), F.month(date_col))


def month_number(date_col: ColumnOrName) -> Column:
    """Convert a date to a sequential month index."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Convert a month index to the first day of that month."""
    index = column(month_index)
    return make_date(int_div(index, 12).cast("int"), index % 12 + 1, lit(1))


def month_label(month_index: ColumnOrName) -> Column:
    """Format a month index as a label such as 2022-01."""
    index = column(month_index)
    return concat(
        lpad(int_div(index, 12), 4, "0"), lit("-"), lpad(index % 12 + 1, 2, "0")
    )


def quarter_number(month_index: ColumnOrName) -> Column:
    """Convert a month index to a sequential quarter index."""
    return int_div(month_index, 3).cast("int")


def quarter_label(quarter_index: ColumnOrName) -> Column:
    """Format a quarter index as a label such as 2022-Q1."""
    index = column(quarter_index)
    return concat(int_div(index, 4), lit("-Q"), index % 4 + 1)


def adjacent_period_value(
    value: ColumnOrName, period_col: str, window: WindowSpec, offset: int
) -> Column:
    """Return the value for the previous (``offset`` -1) or next (1) period, or null if that period has no row."""
    is_adjacent = lead(period_col, offset).over(window) == col(period_col) + offset
    return when(is_adjacent, lead(value, offset).over(window))
