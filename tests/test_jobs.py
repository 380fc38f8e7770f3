"""Jobs whose results are open in part, checked by their properties and against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from portolan import schemas
from portolan.plans import analysis, incremental, linkage, loads, models, places, publish, quality, records
from portolan.plans import arrivals as A
from portolan.session import new_run_dir
from portolan.sources.files import scan_csv_inferred, write_delimited_text
from portolan.sources.raw import read_airports, read_arrivals
from tests.conftest import data_dir, duck


def test_fact_immigration_rows_come_from_input(spark, root):
    fact = loads.run_fact_immigration(spark, root)
    assert [n for n, _ in fact.dtypes] == [n for n, _ in schemas.WAREHOUSE_TABLES["fact_immigration"]]
    assert fact.count() == fact.select("cic_id").distinct().count()
    assert fact.count() == read_arrivals(spark, root).select("cic_id").distinct().count()
    by_row = loads.run_fact_immigration_by_row(spark, root)
    assert fact.exceptAll(by_row).count() == 0


@pytest.mark.parametrize("name", ["dim_immigrants", "dim_flight_details", "countries", "cities"])
def test_surrogate_ids_unique(spark, root, name):
    df = getattr(loads, f"run_{name}")(spark, root)
    assert df.where(F.col("id").isNull()).count() == 0
    assert df.select("id").distinct().count() == df.count()
    if name.startswith("dim_"):
        content = df.drop("id")
        assert content.count() == content.distinct().count()


def test_dimensions_match_sql_without_ids(spark, root):
    con = duck(root)
    imm = loads.run_dim_immigrants(spark, root).drop("id")
    want = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT cic_id, i94cit, i94res, i94visa, i94age, occup, gender, i94addr, insnum FROM arrivals)"
    ).fetchall()[0][0]
    assert imm.count() == want


def test_build_warehouse_twice_gives_same_counts(spark, small_root):
    out = new_run_dir(spark, "warehouse-twice")
    first = {r.table_name: r.n_rows for r in loads.build_warehouse(spark, small_root, out).collect()}
    second = {r.table_name: r.n_rows for r in loads.build_warehouse(spark, small_root, out).collect()}
    assert first == second and len(first) == 9
    checks = quality.validate_warehouse(spark, out).collect()
    assert len(checks) == 18 and all(r.passed for r in checks)
    exact = quality.check_schema_exact(spark, out).collect()
    assert all(r.passed for r in exact)


def test_validation_reports_and_raises(spark, small_root):
    out = new_run_dir(spark, "warehouse-broken")
    loads.demographics_load(spark, small_root, out)
    bad = spark.read.parquet(loads.table_path(out, "city_stats")).withColumn("count", F.lit(1))
    bad.write.parquet(loads.table_path(out, "city_stats_bad"))
    spark.read.parquet(loads.table_path(out, "city_stats_bad")).write.mode("overwrite").parquet(
        loads.table_path(out, "city_stats")
    )
    report = {(r.table_name, r.check_name): r.passed for r in quality.validate_warehouse(spark, out).collect()}
    assert report[("city_demography", "schema")] and not report[("city_stats", "schema")]
    assert not report[("fact_immigration", "schema")] and not report[("fact_immigration", "not_empty")]
    with pytest.raises(ValueError, match="fact_immigration"):
        quality.validate_warehouse(spark, out, raise_on_failure=True)
    exact = quality.check_schema_exact(spark, out).where("table_name = 'city_stats'").collect()
    assert not all(r.passed for r in exact)


def test_rejected_airports_leave_the_earlier_tables(spark, small_root):
    out = new_run_dir(spark, "airports")
    airports = read_airports(spark, small_root)
    loads.write_tables(spark, out, loads.airport_tables(airports))
    before = spark.read.parquet(loads.table_path(out, "airports_dim")).count()
    # A copy of one airport that differs only in a column no table keeps.
    one = airports.where("iso_country = 'US' and type <> 'closed'").limit(1)
    faulty = airports.unionByName(one.withColumn("municipality", F.lit("elsewhere")))
    with pytest.raises(ValueError, match="repeated ident"):
        loads.write_tables(spark, out, loads.airport_tables(faulty))
    with pytest.raises(ValueError, match="ident"):
        loads.airport_tables(airports.unionByName(one.withColumn("ident", F.lit(None).cast("string"))))
    assert spark.read.parquet(loads.table_path(out, "airports_dim")).count() == before > 0


def test_audit_counts_below_a_folder_with_blanks(spark):
    out = new_run_dir(spark, "audit") + "/a b+c"
    spark.range(3).write.parquet(f"{out}/some table.parquet")
    spark.range(0).write.parquet(f"{out}/none.parquet")
    got = {r.table_name: (r.n_rows, r.status) for r in quality.audit_lake_tables(spark, out).collect()}
    assert got == {"some table": (3, "ok"), "none": (0, "empty")}


def test_quarantine_without_bad_rows_is_empty(spark, small_root):
    out = new_run_dir(spark, "quarantine-none")
    good = read_arrivals(spark, small_root).limit(5).withColumn("reason", F.lit(None).cast("string"))
    records.split_invalid_codes(good, out)
    assert records.read_quarantined(spark, out).count() == 0


def test_inferred_types_are_int_double_or_string(spark):
    path = new_run_dir(spark, "infer")
    rows = [("1", "3000000000", "true", "2016-01-01", None), ("-2", "1.5", "false", "2016-01-02", None)]
    write_delimited_text(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), path)
    assert dict(scan_csv_inferred(spark, path).dtypes) == {"a": "int", "b": "double", "c": "string", "d": "string", "e": "string"}


def test_anomalies_of_very_large_counts(spark, monkeypatch):
    days = [(f"p{i % 2}", i, 2_000_000_000 + i % 7) for i in range(60)] + [("p0", 61, 3_000_000_000)]
    daily = spark.createDataFrame(days, "port string, d int, arrivals bigint").select(
        "port", F.date_from_unix_date("d").alias("arrival_date"), "arrivals")
    monkeypatch.setattr(A, "_daily_port_counts", lambda a: daily)
    got = A.daily_port_volume_anomalies(daily).collect()
    assert [(r.port, r.arrivals) for r in got] == [("p0", 3_000_000_000)]


def test_monthly_loads_tell_years_apart_and_resume(spark, small_root):
    run = new_run_dir(spark, "two-years")
    rows = read_arrivals(spark, small_root).where("i94mon <= 2")
    later = rows.limit(20).withColumn("i94yr", F.col("i94yr") + 1).withColumn("i94mon", F.lit(1.0))
    incremental.stage_by_month(rows, run + "/staged")
    incremental.incremental_month_load(spark, run + "/staged", run)
    incremental.stage_by_month(rows.unionByName(later), run + "/staged-later")
    got = incremental.incremental_month_load(spark, run + "/staged-later", run)
    assert got.count() == got.select("cic_id").distinct().count() == rows.select("cic_id").distinct().count()
    assert got.where("year = 2017").count() == later.select("cic_id").distinct().count() > 0
    again = incremental.incremental_month_load(spark, run + "/staged-later", run)
    assert again.exceptAll(got).count() == 0 and again.count() == got.count()


def test_primary_keys_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "id int, v string")
    got = {r.table_name: tuple(r)[2:] for r in publish.primary_key_report({"bad": (df, "id"), "good": (df, "v"), "empty": (df.limit(0), "id")}).collect()}
    assert got == {"bad": (4, 1, 1, False), "good": (4, 0, 0, True), "empty": (0, 0, 0, True)}


def test_visitors_present_on_made_up_stays(spark):
    rows = [(1.0, 10.0, 12.0, "NY"), (1.0, 11.0, None, None), (2.0, 12.0, None, "NY"), (3.0, 13.0, 9.0, "CA")]
    df = spark.createDataFrame(rows, "cic_id double, arrdate double, depdate double, i94addr string")
    got = {(r.date.day, r.address): r.n_present for r in analysis.visitors_present_daily(df).collect()}
    assert got == {
        (11, "NY"): 1, (12, "NY"): 1, (13, "NY"): 2, (14, "NY"): 1, (11, None): 1, (12, None): 1, (13, None): 1,
        (14, None): 0, (11, "CA"): 0, (12, "CA"): 0, (13, "CA"): 0, (14, "CA"): 0,
    }


def test_change_feed_on_made_up_deliveries(spark):
    rows = [(1.0, 2016.0, 1.0, "x", "a"), (1.0, 2016.0, 2.0, "y", "a"), (1.0, 2016.0, 3.0, "z", None), (2.0, 2016.0, 3.0, "z", "a"),
            (1.0, 2017.0, 1.0, "z", None), (1.0, 2017.0, 1.0, "q", None)]
    df = spark.createDataFrame(rows, "cic_id double, i94yr double, i94mon double, dtadfile string, airline string")
    got = sorted((r.year, r.month, r.cic_id, r.change) for r in analysis.monthly_change_feed(df).collect())
    assert got == [(2016, 1, 1.0, "new"), (2016, 3, 1.0, "changed"), (2016, 3, 2.0, "new")]


def test_sink_create_refuses_existing(spark, small_root):
    from portolan.sources.files import sink_parquet_create

    got = records.run_sink_parquet_create(spark, small_root)
    assert got.count() == read_arrivals(spark, small_root).count()
    path = new_run_dir(spark, "create-twice") + "/t.parquet"
    df = spark.createDataFrame([(1,)], "x int")
    sink_parquet_create(df, path)
    with pytest.raises(Exception):
        sink_parquet_create(spark.createDataFrame([(2,)], "x int"), path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]


def test_approx_distinct_within_five_percent(spark, root):
    est = {r.cit: r.est_arrivals for r in A.run_approx_distinct_arrivals_by_country(spark, root).collect()}
    exact = dict(duck(root).execute("SELECT i94cit, count(DISTINCT cic_id) FROM arrivals GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_stay_quantiles_rank_bounds(spark, root):
    got = {r.visatype: r for r in A.run_approx_stay_quantiles(spark, root).collect()}
    stays = duck(root).execute(
        """WITH rec AS (SELECT cic_id, min(arrdate) arr, max(depdate) dep FROM arrivals GROUP BY 1),
           p AS (SELECT DISTINCT cic_id, visatype FROM arrivals)
           SELECT visatype, dep - arr FROM p JOIN rec USING (cic_id) WHERE dep - arr >= 0"""
    ).fetchall()
    per = {}
    for v, s in stays:
        per.setdefault(v, []).append(s)
    assert set(got) == set(per)
    for v, values in per.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[v].n_stays == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            q = getattr(got[v], name)
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            assert hi > lo, "not an observed stay"
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_top_ports_bounds(spark, root):
    got = {r.port: r.est_rows for r in places.run_approx_top_ports(spark, root).collect()}
    con = duck(root)
    n = con.execute("SELECT count(*) FROM arrivals").fetchall()[0][0]
    exact = dict(con.execute("SELECT i94port, count(*) FROM arrivals WHERE i94port IS NOT NULL GROUP BY 1").fetchall())
    for port, c in exact.items():
        if c >= 0.02 * n:
            assert port in got
    for port, est in got.items():
        assert exact[port] >= 0.01 * n
        assert abs(est - exact[port]) <= 0.005 * n


def test_stratified_sample_is_repeatable(spark, root):
    first = A.run_stratified_sample_arrivals(spark, root)
    second = A.stratified_sample_arrivals(read_arrivals(spark, root).repartition(5))
    assert first.count() == first.distinct().count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    pairs = read_arrivals(spark, root).select("cic_id", "visatype").distinct()
    assert first.join(pairs, ["cic_id", "visatype"], "left_anti").count() == 0


def test_sample_rate_on_large_strata(spark):
    from portolan.plans.arrivals import stratified_sample_arrivals

    df = spark.range(200_000).select(F.col("id").cast("double").alias("cic_id"), F.lit("WT").alias("visatype"))
    n = stratified_sample_arrivals(df).count()
    assert abs(n - 2000) <= 0.2 * 2000


def test_record_linkage_brute_force(spark, root):
    got = {r.cic_id: (r.component_id, r.component_size) for r in linkage.run_traveler_record_linkage(spark, root).collect()}
    rows = duck(root).execute("SELECT DISTINCT cic_id, admnum, insnum FROM arrivals WHERE cic_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cic, adm, ins in rows:
        find(cic)
        for key in ((("a", adm) if adm is not None else None), (("i", ins) if ins is not None else None)):
            if key is not None:
                a, b = find(cic), find(key)
                if a != b:
                    parent[b] = a
    members = {}
    for cic, _, _ in rows:
        members.setdefault(find(cic), set()).add(cic)
    want = {}
    for group in members.values():
        for cic in group:
            want[cic] = (min(group), len(group))
    assert got == want


def test_incremental_load_keeps_latest_delivery(spark, small_root):
    got = incremental.run_incremental_month_load(spark, small_root)
    want = duck(small_root).execute(
        """SELECT cic_id, i94mon FROM (SELECT *, row_number() OVER (PARTITION BY cic_id ORDER BY i94mon DESC,
           dtadfile DESC NULLS LAST) rn FROM arrivals) WHERE rn = 1"""
    ).fetchall()
    assert sorted((r.cic_id, r.month) for r in got.select("cic_id", "month").collect()) == sorted(want)
    assert got.columns == [n for n, _ in schemas.WAREHOUSE_TABLES["fact_immigration"]]


def test_overstay_model_scores(spark, small_root):
    scored = models.run_overstay_risk_model(spark, small_root)
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
    assert scored.count() == scored.select("cic_id").distinct().count() > 0


def test_overstay_model_ranks_overstays_first(spark):
    arrivals = read_arrivals(spark, os.path.join(data_dir(), "sf0.01"))
    labels = models.overstay_records(arrivals).select("cic_id", "label")
    scored = models.overstay_risk_model(arrivals).join(labels, "cic_id").where("label is not null")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert auc >= 0.6


def test_forecast_covers_ports(spark, small_root):
    got = models.run_arrival_volume_forecast(spark, small_root)
    ports = read_arrivals(spark, small_root).where("i94port IS NOT NULL").select("i94port").distinct().count()
    assert got.count() == ports
    assert got.where("forecast_arrivals < 0").count() == 0


def test_quarantine_partitions_input(spark, small_root):
    from portolan.plans import lookups
    from portolan.sources.raw import read_label_lines

    labels = read_label_lines(spark, small_root)
    flagged = records.flag_invalid_codes(read_arrivals(spark, small_root), lookups.cities(labels), lookups.countries(labels))
    accepted, quarantined = records.split_invalid_codes(flagged, new_run_dir(spark, "quarantine-test"))
    a, q = spark.read.parquet(accepted), spark.read.parquet(quarantined)
    assert a.count() + q.count() == read_arrivals(spark, small_root).count()
    assert a.where("reason IS NOT NULL").count() == 0 and q.where("reason IS NULL").count() == 0


def test_repeatable_ids(spark, small_root):
    from portolan.plans import tables

    first = tables.dim_flight_details(read_arrivals(spark, small_root), repeatable=True)
    second = tables.dim_flight_details(read_arrivals(spark, small_root), repeatable=True)
    a = {(r.cic_id, r.flight_number, r.airline): r.id for r in first.collect()}
    b = {(r.cic_id, r.flight_number, r.airline): r.id for r in second.collect()}
    assert a == b and sorted(a.values()) == list(range(len(a)))
    no_dedupe = tables.dim_immigrants(spark.createDataFrame(
        [r for r in read_arrivals(spark, small_root).limit(3).collect()] * 2, read_arrivals(spark, small_root).schema
    ), dedupe=False)
    assert no_dedupe.count() == 6


def test_build_modes_and_partitioned_fact(spark, small_root):
    out = new_run_dir(spark, "warehouse-modes")
    counts = {r.table_name: r.n_rows for r in loads.build_warehouse(
        spark, small_root, out, mode="errorifexists", partition_by={"fact_immigration": ["year", "month"]}
    ).collect()}
    fact = spark.read.parquet(loads.table_path(out, "fact_immigration"))
    assert fact.count() == counts["fact_immigration"]
    assert fact.columns[-2:] == ["year", "month"]
    with pytest.raises(Exception):
        loads.build_warehouse(spark, small_root, out, mode="errorifexists")


def _made_up_arrival(**values):
    # Made-up arrival record with every column filled unless overridden.
    base = {}
    for name, typ in schemas.ARRIVAL_FIELDS:
        base[name] = 1.0 if typ.simpleString() == "double" else "X"
    base.update(values)
    return tuple(base[c] for c in schemas.ARRIVAL_COLUMNS)


def test_cleaning_drops_sparse_columns_before_incomplete_rows(spark):
    rows = [
        _made_up_arrival(cic_id=1.0, occup=None),
        _made_up_arrival(cic_id=2.0, gender=None),
        _made_up_arrival(cic_id=3.0, i94port="XXX"),
        _made_up_arrival(cic_id=4.0, i94port=None),
        _made_up_arrival(cic_id=5.0, i94port="UNK"),
    ]
    df = spark.createDataFrame(rows, schemas.ARRIVALS)
    kept = records.clean_arrivals(df)
    assert sorted(r.cic_id for r in kept.collect()) == [1.0]
    assert "occup" not in kept.columns and len(kept.columns) == 24


def test_fact_by_key_and_by_row(spark):
    from portolan.plans import tables

    rows = [_made_up_arrival(cic_id=7.0, visatype="B1"), _made_up_arrival(cic_id=7.0, visatype="ZZ"),
            _made_up_arrival(cic_id=7.0, visatype="ZZ")]
    df = spark.createDataFrame(rows, schemas.ARRIVALS)
    assert tables.fact_immigration(df).count() == 1
    assert tables.fact_immigration(df, by="row").count() == 2


def test_audit_reports_empty_and_partitioned_tables(spark, small_root):
    out = new_run_dir(spark, "audit-odd-layouts")
    loads.demographics_load(spark, small_root, out)
    spark.createDataFrame([], "x int").write.parquet(loads.table_path(out, "nothing_yet"))
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "x int, p string").write.partitionBy("p").parquet(
        loads.table_path(out, "split")
    )
    got = {r.table_name: (r.n_rows, r.status) for r in quality.audit_lake_tables(spark, out).collect()}
    assert got["nothing_yet"] == (0, "empty")
    assert got["split"] == (3, "ok")
    assert got["city_stats"][1] == "ok" and len(got) == 4


def test_reconciliation_uses_more_tasks_for_more_rows(spark, small_root, monkeypatch):
    arrivals = read_arrivals(spark, small_root)
    want = sorted(quality.reconcile_counts(arrivals).collect())
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    report = quality.reconcile_counts(arrivals)
    tasks = 1 + arrivals.count() // 100
    assert f"], {tasks}" in report._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(report.collect()) == want


def test_scorecard_compares_whole_rows_by_digest(spark, small_root):
    from portolan.plans import lookups
    from portolan.sources.raw import read_label_lines

    arrivals = read_arrivals(spark, small_root)
    card = records.monthly_quality_scorecard(arrivals.unionAll(arrivals), lookups.cities(read_label_lines(spark, small_root)))
    plan = card._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "occup#" in line]
    assert sum(r.n_exact_repeats for r in card.collect()) == 2 * arrivals.count() - arrivals.distinct().count()
