"""Calendar labels of a date column: month names, year and period texts.

Month names are English, as Spark's date formatter writes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(d: Column | str) -> Column:
    """Full English month name ('February')."""
    return F.date_format(_col(d), "MMMM")


def month_abbr(d: Column | str) -> Column:
    """Three-letter English month ('Mar')."""
    return F.date_format(_col(d), "MMM")


def year_text(d: Column | str) -> Column:
    """Four-digit calendar year as text ('2020')."""
    return F.date_format(_col(d), "yyyy")


def month_text(d: Column | str) -> Column:
    """Two-digit month as text ('03')."""
    return F.date_format(_col(d), "MM")


def calendar_period(d: Column | str) -> Column:
    """Calendar year and two-digit month as one text ('202003'); null for a null date."""
    return F.date_format(_col(d), "yyyyMM")


def week_year(d: Column | str) -> Column:
    """Week-based year with weeks from Sunday to Saturday and week 1 holding 1 January.

    It is the calendar year of the Saturday that ends the date's week, so
    2020-12-28 belongs to 2021.  This is the year that the 'YYYY' pattern gave
    under US week rules in older Spark releases, which now reject that pattern.
    """
    d = _col(d)
    return F.year(F.date_add(d, F.lit(7) - F.dayofweek(d)))


def week_year_period(d: Column | str) -> Column:
    """Week-based year followed by the two-digit calendar month ('202112' for 2020-12-28)."""
    d = _col(d)
    return F.concat(F.lpad(week_year(d).cast("string"), 4, "0"), month_text(d))
