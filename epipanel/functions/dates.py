"""Date parsing, ages and epidemiological weeks as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading day-first date: day and month of one or two digits, four-digit year.
_DAY_FIRST = r"^(\d{1,2}/\d{1,2}/\d{4})"
# A whole month-first date, nothing before or after it.
_MONTH_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """Leading ``d/M/yyyy`` date of the text; text after it is ignored.

    Other text, empty text and impossible dates (31/02) give null.
    """
    return F.try_to_date(F.regexp_extract(_col(c), _DAY_FIRST, 1), "d/M/yyyy")


def parse_month_first(c: Column | str) -> Column:
    """Whole ``M/d/yyyy`` text as a date; any other text gives null."""
    text = _col(c)
    return F.when(text.rlike(_MONTH_FIRST), F.try_to_date(text, "M/d/yyyy"))


def age_years(birth: Column | str, on: Column | str) -> Column:
    """Completed years from ``birth`` to ``on``.

    Someone born on 29 February turns a year older on 1 March.
    """
    born, day = _col(birth), _col(on)
    before = (F.month(day) * 100 + F.dayofmonth(day)) < (F.month(born) * 100 + F.dayofmonth(born))
    return F.year(day) - F.year(born) - before.cast("int")


def week_start(d: Column | str) -> Column:
    """The Sunday that opens the Sunday-to-Saturday week of ``d``."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def _week_wednesday(d: Column | str) -> Column:
    return F.date_add(week_start(d), 3)


def epi_week(d: Column | str) -> Column:
    """Epidemiological week number: (day of year of the week's Wednesday - 1) div 7 + 1."""
    return (F.floor((F.dayofyear(_week_wednesday(d)) - 1) / 7) + 1).cast("int")


def epi_year(d: Column | str) -> Column:
    """Epidemiological year: the calendar year of the week's Wednesday."""
    return F.year(_week_wednesday(d))


def calendar_days(start: str, end: str) -> Column:
    """Array of every date from ``start`` to ``end`` inclusive (ISO text)."""
    return F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))
