"""Date expressions for a weekly calendar in which each week is identified by its Friday."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    date_add,
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    lit,
    sin,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

FRIDAY = 4
SECONDS_PER_DAY = 86_400

# Year-end sales peaks. Black Friday is a range of days in November; the others are ISO weeks.
BLACK_FRIDAY_DAYS = (23, 29)
PRE_CHRISTMAS_WEEK = 51
THANKSGIVING_WEEKS = (46, 48)
CHRISTMAS_WEEKS = (50, 52)


def is_friday(date_col: Column | str) -> Column:
    return weekday(date_col) == FRIDAY


def is_before(cutoff: date | str, date_col: Column | None = None) -> Column:
    """Check whether ``date_col`` (``week_date`` by default) is before the cutoff, i.e. in the training period."""
    return (col("week_date") if date_col is None else date_col) < lit(str(cutoff)).cast(
        "date"
    )


def weeks_after(date_col: Column | str, weeks: Column | int) -> Column:
    return date_add(date_col, lit(7 * weeks).cast("int"))


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of weeks from ``start`` to ``end``, rounded down."""
    return floor(datediff(end, start) / 7).cast("int")


def forecast_step(last_date: Column | str, date_col: Column | str) -> Column:
    """Return the weekly forecast step after ``last_date`` that falls on ``date_col``, or null if none does."""
    days = datediff(date_col, last_date)
    return when((days > 0) & (days % 7 == 0), weeks_between(last_date, date_col))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def calendar_columns(date_col: Column | str = "week_date") -> dict[str, Column]:
    """Return the covariates known for any future week: date parts and their cyclical sine/cosine encodings.

    The ISO week is paired with the calendar year. Its encoding has a period of 52, so week 53 maps to week 1.
    """
    month = F.month(date_col)
    week = weekofyear(date_col)
    columns = {
        "cal_year": year(date_col),
        "cal_month": month,
        "iso_week": week,
        "cal_day": dayofmonth(date_col),
    }
    for name, angle in (
        ("month", math.tau * month / 12),
        ("week", math.tau * week / 52),
    ):
        columns |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    return columns


def retail_week_columns(date_col: Column | str = "week_date") -> dict[str, Column]:
    """Return the ISO week and 0/1 flags for the two busiest weeks: Black Friday and the week before Christmas."""
    is_black_friday = (F.month(date_col) == 11) & dayofmonth(date_col).between(
        *BLACK_FRIDAY_DAYS
    )
    return {
        "iso_week": weekofyear(date_col),
        "is_black_friday": is_black_friday.cast("int"),
        "pre_christmas": (weekofyear(date_col) == PRE_CHRISTMAS_WEEK).cast("int"),
    }


def peak_season_name(date_col: Column | str) -> Column:
    """Return the name of the year-end peak season that contains the date's week, or null."""
    week = weekofyear(date_col)
    return when(week.between(*THANKSGIVING_WEEKS), "thanksgiving").when(
        week.between(*CHRISTMAS_WEEKS), "christmas"
    )
