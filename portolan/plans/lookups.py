"""Country and port lookups parsed from the code-label description file.

The label file is fixed lookup data whose sections are set line ranges, so
these lookups are bounded by the range widths (288 countries, 659 ports): that
bound is what makes it safe to broadcast them into the large arrival joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions.labels import label_code, label_text, split_city_state

# Label prefixes that mark country codes as not a real country of origin.
INVALID_COUNTRY_PREFIXES = ("INVALID", "No Country Code", "Collapsed")


def label_pairs(label_lines: DataFrame, first: int, last: int, clean: bool = True) -> DataFrame:
    """(code, label, id) for the lines `[first, last)` that hold a `code = label` pair.

    A code given on several lines keeps the label of its last line; its id is
    the number of its first line, which is unique and repeatable.
    """
    lines = label_lines.where(
        (F.col("line_no") >= first) & (F.col("line_no") < last) & F.col("line").contains("=")
    )
    parsed = lines.select(
        "line_no",
        label_code("line").alias("code"),
        label_text("line", clean).alias("label"),
    )
    return parsed.groupBy("code").agg(
        F.min("line_no").cast("bigint").alias("id"),
        F.max_by("label", "line_no").alias("label"),
    )


def countries(label_lines: DataFrame, lines: tuple[int, int] = schemas.COUNTRY_LINES, clean: bool = True) -> DataFrame:
    """Country lookup: (id, code, country), one row per code."""
    pairs = label_pairs(label_lines, *lines, clean=clean)
    return pairs.select("id", "code", F.col("label").alias("country"))


def cities(label_lines: DataFrame, lines: tuple[int, int] = schemas.PORT_LINES, clean: bool = True) -> DataFrame:
    """Port lookup: (id, code, city, state), one row per port code.

    The label `CITY, STATE` is split on commas; a label without a comma gets a
    null state and text after a second comma is dropped.
    """
    pairs = label_pairs(label_lines, *lines, clean=clean)
    return pairs.select(
        "id",
        "code",
        split_city_state("label", 0, clean).alias("city"),
        split_city_state("label", 1, clean).alias("state"),
    )


def country_codes(countries_df: DataFrame) -> DataFrame:
    """(code_num double, country, valid): countries keyed for joins on double codes.

    A label code matches a double when the code read as an integer equals it.
    Should two code texts read as the same integer, the later one is kept, so
    the lookup never multiplies the rows it is joined to.
    """
    keyed = countries_df.select(
        F.col("code").try_cast("bigint").cast("double").alias("code_num"), "country", "id"
    ).where(F.col("code_num").isNotNull())
    best = keyed.groupBy("code_num").agg(F.max_by("country", "id").alias("country"))
    return _with_validity(best)


def country_lookup(label_lines: DataFrame, lines: tuple[int, int] = schemas.COUNTRY_LINES) -> DataFrame:
    """The join form of `country_codes`, parsed straight from the label lines in one
    aggregation: per integer code, the label of its last line."""
    first, last = lines
    parsed = label_lines.where(
        (F.col("line_no") >= first) & (F.col("line_no") < last) & F.col("line").contains("=")
    ).select(
        "line_no",
        label_code("line").try_cast("bigint").cast("double").alias("code_num"),
        label_text("line").alias("country"),
    ).where(F.col("code_num").isNotNull())
    best = parsed.groupBy("code_num").agg(F.max_by("country", "line_no").alias("country"))
    return _with_validity(best)


def _with_validity(best: DataFrame) -> DataFrame:
    invalid = F.lit(False)
    for prefix in INVALID_COUNTRY_PREFIXES:
        invalid = invalid | F.col("country").startswith(prefix)
    return best.select("code_num", "country", (~invalid).alias("valid"))


def with_country(df: DataFrame, code_col: str, lookup_df: DataFrame, name: str = "country") -> DataFrame:
    """Add the country label of the double code `code_col` (null when unknown).

    `lookup_df` is the countries table or its join form from `country_lookup`.
    The lookup holds at most one row per code of the label file's bounded
    country section, which is what makes broadcasting it safe.
    """
    keyed = lookup_df if "code_num" in lookup_df.columns else country_codes(lookup_df)
    lookup = F.broadcast(keyed.select(F.col("code_num").alias("_code_num"), F.col("country").alias(name)))
    return df.join(lookup, F.col(code_col) == F.col("_code_num"), "left").drop("_code_num")
