"""Dates, departure times and the calendar features derived from them."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last day of each peak travel period, as MMDD.
HOLIDAY_PERIODS = ((101, 107), (325, 410), (601, 607), (701, 907), (1220, 1231))
SUMMER_MONTHS = (6, 7, 8, 9)

# Labels shown in the reports, which are in Spanish.
HOUR_BIN_NAMES = ("madrugada", "manana", "tarde", "noche")
UNKNOWN_HOUR_BIN = "desconocido"
MONTH_NAMES = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)
DAY_NAMES = ("Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo")

_SATURDAY = 5
_HOURS_PER_BIN = 6
_DATE_PATTERN = r"\A(?!0000)(\d{4}-\d{2}-\d{2}|\d{8})\z"


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd or yyyyMMdd string. Other formats and invalid dates return null."""
    hyphenated = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    iso_date = F.when(F.length(text) == 8, hyphenated).otherwise(text)
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def hour_of(hhmm: Column) -> Column:
    """Extract the hour from an HHMM time. 2400 is hour 24, and negative times round down."""
    return F.floor(hhmm / 100).cast("int")


def hour_bin(hour: Column) -> Column:
    """Return the six-hour bin label for an hour from 0 to 23, or null if it is out of range."""
    return _name_at(HOUR_BIN_NAMES, F.floor(hour / _HOURS_PER_BIN).cast("int"))


def month_name(month: Column) -> Column:
    """Return the label for a month number (January = 1)."""
    return _name_at(MONTH_NAMES, month - 1)


def day_name(day_of_week: Column) -> Column:
    """Return the label for a weekday number (Monday = 0)."""
    return _name_at(DAY_NAMES, day_of_week)


def years_since(date_str: Column, year: int) -> Column:
    """Return the number of calendar years from a date string to `year`."""
    return year - F.year(parse_date(date_str))


def calendar_columns(date: Column) -> dict[str, Column]:
    """Derive date parts and 0/1 weekend, summer and holiday flags. A null date yields null parts and 0 flags."""
    month_day = F.month(date) * 100 + F.dayofmonth(date)
    is_holiday = reduce(
        operator.or_, (month_day.between(start, end) for start, end in HOLIDAY_PERIODS)
    )
    return {
        "day_of_week": F.weekday(date),
        "month": F.month(date),
        "year": F.year(date),
        "day_of_year": F.dayofyear(date),
        "is_weekend": _flag(F.weekday(date) >= _SATURDAY),
        "is_summer": _flag(F.month(date).isin(*SUMMER_MONTHS)),
        "is_holiday_period": _flag(is_holiday),
    }


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _name_at(names: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(names)), index)
