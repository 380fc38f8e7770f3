"""Jobs that run once per monthly file: loads that stop, repeat or arrive twice change nothing else.

All rows are made up.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators import common, ledger
from portolan.plans import deliveries, lookups
from portolan.session import new_run_dir
from tests.conftest import duck


def arrivals(spark, rows):
    """(cic_id, gender, port, depdate) as arrival rows of one file."""
    blank = {c: None for c in schemas.ARRIVAL_COLUMNS}
    made = [{**blank, "cic_id": c, "gender": g, "i94port": p, "depdate": d, "i94cit": 101.0} for c, g, p, d in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.ARRIVAL_COLUMNS) for r in made], schemas.ARRIVALS)


def count_searches(patch):
    """The key columns of each search for common keys from now on."""
    searches, search = [], common.common_keys
    for module in (common, deliveries):
        patch.setattr(module, "common_keys", lambda left, right, keys: searches.append(list(keys)) or search(left, right, keys))
    return searches


def test_dimension_rows_keep_their_ids(spark, monkeypatch):
    state = new_run_dir(spark, "dimension-test")
    january = arrivals(spark, [(1.0, "F", "A", None), (1.0, "F", "B", None), (2.0, None, "A", None)])
    february = arrivals(spark, [(1.0, "F", "A", None), (1.0, "M", "A", None), (0.0, None, "A", None), (None, None, "A", None)])
    load = lambda number, rows: deliveries.load_dimensions(spark, state, number, rows)
    ids = lambda: {(r.cic_id, r.gender): (r.id, r.first_year, r.first_month) for r in deliveries.read_dimension(spark, state, "dim_immigrants").collect()}
    load(201601, january)
    first = ids()
    assert sorted(v[0] for v in first.values()) == [0, 1] and set(first) == {(1.0, "F"), (2.0, None)}

    # The rows are written, but the load stops before it is listed as finished.
    stopped = lambda *a: (_ for _ in ()).throw(RuntimeError("stopped"))
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "add_delivery", lambda s, t, n, rows: rows.write.parquet(f"{t}/rows/delivery={n}") or stopped())
        with pytest.raises(RuntimeError, match="stopped"):
            load(201602, february)
    assert ids() == first
    load(201602, february)
    second = ids()
    assert {k: second[k] for k in first} == first and sorted(v[0] for v in second.values()) == [0, 1, 2, 3, 4]
    assert {v[1:] for k, v in second.items() if k not in first} == {(2016, 2)}
    load(201602, february)
    load(201601, january)
    assert ids() == second
    flights = deliveries.read_dimension(spark, state, "dim_flight_details")
    assert flights.count() == 4 and ledger.finished(spark, f"{state}/dim_flight_details") == [201601, 201602]


def test_totals_follow_records_that_depart_later(spark):
    state = new_run_dir(spark, "totals-test")
    countries = lookups.country_lookup(spark.createDataFrame([(10, "  101 = 'ONE'")], "line_no long, line string"))
    files = {
        201601: [(1.0, "F", "A", None), (2.0, "F", "A", 5.0), (2.0, "F", None, None)],
        201602: [(1.0, "F", "B", 7.0), (3.0, "F", "A", None)],
        201603: [],
    }
    for number in [201601, 201602, 201602, 201603]:
        deliveries.refresh_totals(spark, state, number, arrivals(spark, files[number]), countries)
    totals = ledger.read_deliveries(spark, f"{state}/totals")
    got = {(r.delivery % 100, r.value): (r.arrivals, r.departed) for r in totals.where("view = 'port'").collect()}
    later = {"A": (3, 2), "B": (1, 1), None: (1, 1)}
    assert got == {(1, "A"): (2, 1), (1, None): (1, 1)} | {(m, v): n for m in (2, 3) for v, n in later.items()}
    assert [tuple(r) for r in totals.where("view = 'country' and delivery = 201603").select("value", "arrivals", "departed").collect()] == [("ONE", 3, 2)]


def test_one_search_for_returning_records_serves_both_dimensions(spark, monkeypatch):
    state = new_run_dir(spark, "search-test")
    load = lambda number, rows: deliveries.load_dimensions(spark, state, number, arrivals(spark, rows))
    sizes = lambda: [deliveries.read_dimension(spark, state, n).count() for n in ("dim_immigrants", "dim_flight_details")]
    load(201601, [(1.0, "F", "A", None), (2.0, "F", "A", None)])
    searches = count_searches(monkeypatch)
    load(201602, [(1.0, "M", "A", None), (2.0, "F", "A", None), (3.0, "F", "A", None)])
    assert searches == [["cic_id"]] and sizes() == [4, 3]

    # A load stops between the dimensions, and the next file comes before it is run again.
    def stop_at_flights(session, table, number, rows):
        if table.endswith("dim_flight_details"):
            raise RuntimeError("stopped")
        ledger.add_delivery(session, table, number, rows)

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "add_delivery", stop_at_flights)
        with pytest.raises(RuntimeError, match="stopped"):
            load(201603, [(4.0, "F", "A", None)])
    load(201604, [(4.0, "F", "A", None), (3.0, "F", "A", None)])
    assert sizes() == [5, 4]


def test_totals_search_for_returning_records_once(spark, monkeypatch):
    state = new_run_dir(spark, "totals-search-test")
    countries = lookups.country_lookup(spark.createDataFrame([(10, "  101 = 'ONE'")], "line_no long, line string"))
    refresh = lambda number, rows: deliveries.refresh_totals(spark, state, number, arrivals(spark, rows), countries)
    refresh(201601, [(1.0, "F", "A", None), (2.0, "F", "A", 5.0)])
    february = [(1.0, "F", "A", 7.0), (2.0, "F", "B", None), (3.0, "F", "B", None)]

    def stop_at_totals(session, table, number, rows):
        if table.endswith("totals"):
            raise RuntimeError("stopped")
        ledger.add_delivery(session, table, number, rows)

    searches = count_searches(monkeypatch)
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "add_delivery", stop_at_totals)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh(201602, february)
    assert searches == [["cic_id"]]
    refresh(201602, february)
    ports = ledger.read_deliveries(spark, f"{state}/totals", [201602]).where("view = 'port'")
    assert {r.value: (r.arrivals, r.departed) for r in ports.collect()} == {"A": (2, 2), "B": (2, 1)}


def test_waiting_files_are_compared_in_one_pass(spark):
    files = {
        201601: [(1.0, "F", "A", 0.0), (1.0, "F", "", -0.0), (2.0, None, "A", float("nan"))],
        201602: [(2.0, "M", "A", 5.0), (3.0, "F", "B", None)],
        201603: [(3.0, "M", "C", 5.0), (4.0, "F", "B", 7.0)],
    }
    profiles = []
    for batches in ([[201601], [201602, 201603], []], [[201601, 201602, 201603]]):
        state = new_run_dir(spark, "drift-test")
        for batch in batches:
            for number in batch:
                deliveries.profile_file(spark, state, number, arrivals(spark, files[number]))
            deliveries.compare_files(spark, state)
        assert ledger.finished(spark, f"{state}/values") == [b[-1] for b in batches if b]
        profiles.append({(r.month, r.column_name): tuple(r)[3:] for r in deliveries.read_drift(spark, state).collect()})
    assert profiles[0] == profiles[1] and len(profiles[0]) == 3 * 28
    assert [profiles[0][m, "depdate"] for m in (1, 2, 3)] == [(3, 1, 1, 1, None), (2, 1, 1, 1, 1 / 3), (2, 0, 2, 1, 2 / 5)]
    assert [profiles[0][m, "i94port"] for m in (1, 2, 3)] == [(3, 0, 2, 2, None), (2, 0, 2, 1, 0.0), (2, 0, 2, 1, 0.0)]
    assert [profiles[0][m, "cic_id"][3] for m in (1, 2, 3)] == [2, 1, 1]


def test_grown_dimension_holds_every_combination_once(spark, small_root):
    got = deliveries.run_incremental_dimension_load(spark, small_root)
    columns = [n for n, _ in schemas.WAREHOUSE_TABLES["dim_immigrants"]]
    assert got.columns == [*columns, "first_year", "first_month"]
    n, files = duck(small_root).execute(
        "SELECT count(*), sum(f) FROM (SELECT min(i94yr * 100 + i94mon) AS f FROM arrivals GROUP BY cic_id, i94cit, i94res, i94visa, i94age, occup, gender, i94addr, insnum)"
    ).fetchall()[0]
    row = got.agg(F.count_distinct("id"), F.min("id"), F.max("id"), F.sum(F.col("first_year") * 100 + F.col("first_month"))).first()
    assert tuple(row) == (n, 0, n - 1, files) and got.count() == got.select(*columns[1:]).distinct().count() == n
    spans = got.groupBy("first_year", "first_month").agg(F.min("id").alias("low"), F.max("id").alias("high")).orderBy("first_year", "first_month").collect()
    assert all(a.high + 1 == b.low for a, b in zip(spans, spans[1:]))
