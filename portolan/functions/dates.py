"""Date expressions for SAS day numbers and the text dates found in arrival records.

All of them are native Spark expressions, so they stay inside whole-stage code
generation and never call into Python.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions.util import as_column

# SAS counts days from this date.
SAS_EPOCH = date(1960, 1, 1)
# Day numbers that land on 0001-01-01 and 9999-12-31, the range of a Spark date.
FIRST_SAS_DAY = (date(1, 1, 1) - SAS_EPOCH).days
LAST_SAS_DAY = (date(9999, 12, 31) - SAS_EPOCH).days


def sas_days_to_date(days: Column | str) -> Column:
    """SAS day number to a date: 1960-01-01 plus floor(days) days.

    Null, NaN and values whose date would fall outside years 1 to 9999 give
    null instead of raising, so one bad record never stops a load.
    """
    raw = as_column(days)
    # Tested on the raw double: floor(NaN) is 0 in Spark, while NaN fails this range.
    in_range = (raw >= F.lit(float(FIRST_SAS_DAY))) & (raw < F.lit(float(LAST_SAS_DAY + 1)))
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH), F.floor(raw).cast("int")))


def format_iso_date(days: Column | str) -> Column:
    """SAS day number to its ISO text form `YYYY-MM-DD` (null when out of range)."""
    return F.date_format(sas_days_to_date(days), "yyyy-MM-dd")


def _parse_fixed_digits(text: Column | str, pattern: str) -> Column:
    c = as_column(text)
    return F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, pattern))


def parse_yyyymmdd(text: Column | str) -> Column:
    """`YYYYMMDD` text (the record's date added to file) to a date; null if unreadable."""
    return _parse_fixed_digits(text, "yyyyMMdd")


def parse_mmddyyyy(text: Column | str) -> Column:
    """`MMDDYYYY` text (the admitted-until date) to a date; `D/S` and junk give null."""
    return _parse_fixed_digits(text, "MMddyyyy")


def first_day_of_month(year: Column | str, month: Column | str) -> Column:
    """First day of a year and month given as numbers; null when they name no month."""
    y = F.floor(as_column(year))
    m = F.floor(as_column(month))
    return F.when(
        y.between(1, 9999) & m.between(1, 12),
        F.make_date(y.cast("int"), m.cast("int"), F.lit(1)),
    )
