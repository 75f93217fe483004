"""Lenient parsing of the export's text values.

The export writes ages and dates as text, with padding, placeholders and the
odd day-first date.  These expressions never raise on bad text: a value that
cannot be read becomes null, which is what every report expects.  All of them
are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A date at the start of a text: four-digit year, two-digit month and day.
_LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# ... followed by nothing, 'T' or a space (a milestone such as 2020-03-31T23:50:00.000).
_MILESTONE_DATE = _LEADING_DATE + r"([T ]|\z)"
# The day-first form that some dates have.
_DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}([T ]|\z)"
# A full local time: date, optionally 'T' or space and HH:mm:ss with an optional fraction.
_MILESTONE_TIME = _LEADING_DATE + r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

# Wide enough for any int with room for a long fraction, so truncation sees the
# written digits rather than a rounded double.
_AGE_DECIMAL = DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(c: Column | str) -> Column:
    """Age in whole years from its text.

    Outer white space is removed and the text read as a decimal number, which
    is truncated toward zero: ' 45 ' and '45.9' give 45.  Text that is not a
    number ('desconocido'), and numbers outside the int range, give null.
    """
    text = F.trim(_col(c))
    # Casts round long fractions, which could lift the age by a year.
    cut = F.regexp_replace(text, r"(\.[0-9]{9})[0-9]+", "$1")
    return F.when(F.length(text) > 10, cut).otherwise(text).try_cast(_AGE_DECIMAL).try_cast("int")


def milestone_date(c: Column | str) -> Column:
    """Calendar date written at the start of a milestone text.

    The text must begin with a valid yyyy-MM-dd followed by nothing, 'T' or a
    space.  The time of day is dropped as written, with no time-zone shift.
    The placeholder '-   -', day-first dates and null give null.
    """
    c = _col(c)
    return F.when(c.rlike(_MILESTONE_DATE), F.substring(c, 1, 10).try_cast("date"))


def readable_date(c: Column | str) -> Column:
    """Calendar date at the start of a text in either form of the export.

    Reads what ``milestone_date`` reads, and dates written day-first (dd/MM/yyyy)
    followed by nothing, 'T' or a space.  Anything else gives null.
    """
    c = _col(c)
    part = lambda start, length: F.substring(c, start, length)
    year_first = F.concat_ws("-", part(7, 4), part(4, 2), part(1, 2)).try_cast("date")
    return F.coalesce(milestone_date(c), F.when(c.rlike(_DAY_FIRST_DATE), year_first))


def leading_date(c: Column | str) -> Column:
    """Calendar date written at the start of a text, whatever follows it."""
    c = _col(c)
    return F.when(c.rlike(_LEADING_DATE), F.substring(c, 1, 10).try_cast("date"))


def milestone_timestamp(c: Column | str) -> Column:
    """Local time without zone from a milestone text.

    Accepts yyyy-MM-dd, optionally followed by 'T' or a space and HH:mm:ss with
    an optional fraction.  Anything else, including offsets, gives null.
    """
    c = _col(c)
    return F.when(c.rlike(_MILESTONE_TIME), c.try_cast("timestamp_ntz"))


def upper_sex(c: Column | str = "sex") -> Column:
    """Sex code upper-cased but not trimmed, so 'f' and 'F' form one group."""
    return F.upper(_col(c))


def age_band(age: Column | str, width: int) -> Column:
    """Lower bound of the age's band of the given width (floor, also for negatives)."""
    age = _col(age)
    return (F.floor(age / F.lit(width)) * F.lit(width)).cast("int")
