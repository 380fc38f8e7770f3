"""Strict text-to-number parsing for the string-typed measures of the CSV sources.

A value is read only if, once trimmed, it is a plain decimal number such as
`-12`, `3.50` or `.5`.  Anything else (`n/a`, empty text, `1e5`, `12 000`)
gives null rather than an error, which keeps ANSI mode on everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions.labels import strip_whitespace
from portolan.functions.util import as_column

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A decimal number whose fractional digits are all zero.
INTEGRAL_PATTERN = r"^[+-]?(\d+(\.0*)?|\.0+)$"


def parse_decimal(text: Column | str) -> Column:
    """Trimmed decimal text to double; null when it is not a decimal number."""
    t = strip_whitespace(as_column(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Trimmed integral text (`42`, `42.00`) to bigint; null otherwise or on overflow."""
    t = strip_whitespace(as_column(text))
    whole = F.regexp_replace(t, r"\.0*$", "")
    whole = F.when(whole.rlike(r"^[+-]?$"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(INTEGRAL_PATTERN), whole.try_cast("bigint"))
