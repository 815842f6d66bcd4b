"""UTC date helpers, including parsing and formatting for user input, archive paths and lake partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    date_from_unix_date,
    explode,
    expr,
    floor,
    format_string,
    get,
    lit,
    pmod,
    regexp_extract,
    split,
    translate,
    trunc,
    unix_date,
    when,
)

from wakeline.functions.columns import ColumnOrName, as_column

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600

# Matches a date partition folder: YYYY/MM/DD, YYYY-MM-DD or day=YYYYMMDD.
DAY_FOLDER_PATTERN = r"\d{4}/\d\d/\d\d|\d{4}-\d\d-\d\d|day=\d{8}"

_EPOCH_DAY_BOUNDS = [(day - date(1970, 1, 1)).days for day in (date.min, date.max)]
_INPUT_DATE_PATTERN = r"\A(\d{4})-(\d\d?)-(\d\d?)\z"
_FOLDER_DATE_PARTS_PATTERN = r"(\d{4})\D?(\d\d)\D?(\d\d)\z"


def utc_day(ts: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_day = floor(as_column(ts) / DAY_SECONDS).try_cast("int")
    return when(epoch_day.between(*_EPOCH_DAY_BOUNDS), date_from_unix_date(epoch_day))


def utc_hour(ts: ColumnOrName) -> Column:
    return pmod(floor(as_column(ts) / HOUR_SECONDS), 24).cast("int")


def day_start(day: ColumnOrName) -> Column:
    """Return a date's UTC midnight in epoch seconds."""
    return unix_date(day).cast("bigint") * DAY_SECONDS


def parse_day(text: ColumnOrName) -> Column:
    """Parse a year-month-day string with optional zero padding. Return null for invalid input."""
    return _try_parse_date(text, _INPUT_DATE_PATTERN)


def parse_folder_day(folder: ColumnOrName) -> Column:
    """Parse the date from a string matching `DAY_FOLDER_PATTERN`. Return null if the date is invalid."""
    return _try_parse_date(folder, _FOLDER_DATE_PARTS_PATTERN)


def day_path(day: ColumnOrName) -> Column:
    """Format a date as YYYY/MM/DD."""
    return translate(as_column(day).cast("string"), "-", "/")


def source_day(day: ColumnOrName) -> Column:
    """Truncate a date to the first of its month, the only day the archive retains."""
    return trunc(day, "month")


def source_days(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month that overlaps the inclusive date range."""
    if end_date < start_date:
        raise ValueError(f"The range from {start_date} to {end_date} is empty.")
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def first_days(months: Iterable[date] | None) -> list[date] | None:
    """Return the sorted, distinct month starts of the given dates. None (all months) is passed through."""
    return (
        None if months is None else sorted({month.replace(day=1) for month in months})
    )


def day_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


class Calendar:
    """Lookup expressions over a sorted array of event dates, such as registry dump dates."""

    def __init__(self, days: Iterable[date]):
        days_csv = ",".join(sorted(day.isoformat() for day in days))
        self._days = array_remove(split(lit(days_csv), ","), "").cast("array<date>")

    def each(self) -> Column:
        return explode(self._days)

    def before(self, day: ColumnOrName) -> Column:
        """Return the entry before `day`, or null if it is the first. `day` must be in the calendar."""
        return get(self._days, self._place(day) - 2)

    def after(self, day: ColumnOrName) -> Column:
        """Return the entry after `day`, or null if it is the last. `day` must be in the calendar."""
        return get(self._days, self._place(day))

    def in_force_on(self, day: ColumnOrName) -> Column:
        """Return the latest entry on or before `day` (an as-of lookup). `day` can be any date."""
        return array_max(F.filter(self._days, lambda entry: entry <= as_column(day)))

    def _place(self, day: ColumnOrName) -> Column:
        return array_position(self._days, as_column(day)).cast("int")


def _try_parse_date(text: ColumnOrName, pattern: str) -> Column:
    year, month, day = (
        regexp_extract(text, pattern, group).try_cast("int") for group in (1, 2, 3)
    )
    iso_date = format_string("%04d-%02d-%02d", year, month, day)
    return when(year > 0, iso_date.try_cast("date"))
