"""Column expressions: SAS day numbers, text-to-number parsing and label-line parsing."""

from portolan.functions.dates import (
    format_iso_date,
    parse_mmddyyyy,
    parse_yyyymmdd,
    sas_days_to_date,
)
from portolan.functions.numbers import parse_decimal, parse_integer
from portolan.functions.labels import (
    label_code,
    label_text,
    split_city_state,
    strip_whitespace,
)

__all__ = [
    "format_iso_date",
    "parse_mmddyyyy",
    "parse_yyyymmdd",
    "sas_days_to_date",
    "parse_decimal",
    "parse_integer",
    "label_code",
    "label_text",
    "split_city_state",
    "strip_whitespace",
]
