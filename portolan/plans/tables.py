"""Builders of the nine warehouse tables, each a pure DataFrame-to-DataFrame function."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions.dates import sas_days_to_date
from portolan.operators.columns import rename_by_map
from portolan.operators.dedup import latest_by_key
from portolan.operators.filters import filter_include_exclude
from portolan.operators.keys import repeatable_surrogate_key, surrogate_key

FACT_COLUMNS = [n for n, _ in schemas.WAREHOUSE_TABLES["fact_immigration"]]


def warehouse_arrivals(arrivals: DataFrame) -> DataFrame:
    """Raw arrivals under warehouse names, with arrival and departure as real dates.

    All renames happen in one projection, and the date conversion is a native
    expression, so the plan stays in generated code.
    """
    renamed = rename_by_map(arrivals, schemas.RENAME_MAP)
    return renamed.withColumns(
        {
            "arrival_date": sas_days_to_date("arrival_date"),
            "departure_date": sas_days_to_date("departure_date"),
        }
    )


def fact_rows(arrivals: DataFrame) -> DataFrame:
    """The seven fact columns of every raw arrival row (repeats kept)."""
    return warehouse_arrivals(arrivals).select(*FACT_COLUMNS)


def fact_immigration(arrivals: DataFrame, by: str = "key") -> DataFrame:
    """Fact table of arrivals.

    `by="key"`: one row per cic_id; its other six columns come together from one
    of its rows (the greatest, which makes the choice repeatable).
    `by="row"`: only exact repeats of the seven columns are removed.
    """
    rows = fact_rows(arrivals)
    if by == "key":
        return latest_by_key(rows, ["cic_id"])
    if by == "row":
        return rows.distinct()
    raise ValueError(f"by must be 'key' or 'row', not {by!r}")


IMMIGRANT_SOURCE = {
    "cic_id": "cic_id", "cit": "i94cit", "res": "i94res", "visa": "i94visa",
    "age": "i94age", "occupation": "occup", "gender": "gender",
    "address": "i94addr", "INS_number": "insnum",
}
FLIGHT_SOURCE = {"cic_id": "cic_id", "flight_number": "fltno", "airline": "airline"}


def _dimension(arrivals: DataFrame, source: dict[str, str], dedupe: bool, repeatable: bool) -> DataFrame:
    cols = arrivals.select(*[F.col(src).alias(name) for name, src in source.items()])
    if dedupe:
        cols = cols.distinct()
    if repeatable and dedupe:
        return repeatable_surrogate_key(cols, "id")
    return surrogate_key(cols, "id")


def dim_immigrants(arrivals: DataFrame, dedupe: bool = True, repeatable: bool = False) -> DataFrame:
    """Traveller attributes per record: distinct rows, then a surrogate id.

    Deduplicating before the id is generated is what makes repeats disappear;
    `dedupe=False` keeps one row per input row.  `repeatable=True` numbers the
    rows 0..n-1 the same way on every rerun over the same input, at the cost of
    one more pass.
    """
    return _dimension(arrivals, IMMIGRANT_SOURCE, dedupe, repeatable)


def dim_flight_details(arrivals: DataFrame, dedupe: bool = True, repeatable: bool = False) -> DataFrame:
    """Flight number and airline per record: distinct rows, then a surrogate id."""
    return _dimension(arrivals, FLIGHT_SOURCE, dedupe, repeatable)


def city_demography(demographics: DataFrame) -> DataFrame:
    """Distinct population make-up rows per city and race, values kept as text."""
    cols = [n for n, _ in schemas.WAREHOUSE_TABLES["city_demography"]]
    return demographics.select(*cols).distinct()


def city_stats(demographics: DataFrame) -> DataFrame:
    """Distinct rows of city, state code, median age, household size and count."""
    cols = [n for n, _ in schemas.WAREHOUSE_TABLES["city_stats"]]
    return demographics.select(*cols).distinct()


def us_open_airports(airports: DataFrame) -> DataFrame:
    """Airport rows in the US (exactly 'US') whose type is not 'closed'."""
    return filter_include_exclude(airports, {"iso_country": "US"}, {"type": "closed"})


def check_unique_airports(airports: DataFrame) -> None:
    """Raise if an ident among the US airports that are not closed is null, or stands on rows
    that differ in any column.  Run it before anything is written."""
    kept = us_open_airports(airports)
    row = F.struct(*[F.col(c) for c in kept.columns])
    keys = kept.groupBy("ident").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    bad = keys.where(F.col("ident").isNull() | ~F.col("_lo").eqNullSafe(F.col("_hi"))).select("ident").limit(5).collect()
    if bad:
        raise ValueError(f"airport codes: null or repeated ident among kept rows: {[r.ident for r in bad]}")


def airports_dim(airports: DataFrame) -> DataFrame:
    """Names and codes of US airports that are not closed, one row per ident."""
    return us_open_airports(airports).select(*[n for n, _ in schemas.WAREHOUSE_TABLES["airports_dim"]]).distinct()


def airports_stats(airports: DataFrame) -> DataFrame:
    """Elevation and coordinates of the same airports, one row per ident."""
    return us_open_airports(airports).select(*[n for n, _ in schemas.WAREHOUSE_TABLES["airports_stats"]]).distinct()
