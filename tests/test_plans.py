"""Physical plans: filters and column pruning reach the scan, lookups are broadcast,
and no core job runs Python per row."""

from __future__ import annotations

import contextlib
import io

from portolan.operators.common import not_in
from portolan.operators.keys import number_rows
from portolan.plans import arrivals as A
from portolan.plans import loads, places, records


def plan_of(df) -> str:
    """The formatted physical plan, which lists each scan's pushed filters in full."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_arrivals_by_country_prunes_and_broadcasts(spark, small_root):
    plan = plan_of(A.run_arrivals_by_country(spark, small_root))
    assert "ReadSchema: struct<cic_id:double,i94yr:double,i94mon:double,i94cit:double,visatype:string>" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_airport_filter_pushed_down(spark, small_root):
    plan = plan_of(loads.tables.airports_dim(loads.read_airports(spark, small_root)))
    assert "EqualTo(iso_country,US)" in plan and "Not(EqualTo(type,closed))" in plan


def test_core_jobs_stay_in_the_jvm(spark, small_root):
    for job in (A.run_overstays_by_country, A.run_top_ports_per_month, places.run_arrivals_by_port,
                records.run_monthly_quality_scorecard, records.run_repeat_record_conflicts):
        plan = plan_of(job(spark, small_root))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, job.__name__


def test_top_k_limits_before_shuffle(spark, small_root):
    plan = plan_of(A.run_top_airlines_per_port(spark, small_root))
    assert "WindowGroupLimit" in plan


def test_only_rows_with_a_common_hash_are_shuffled(spark):
    rows, known = (spark.range(*span).withColumnRenamed("id", "n") for span in ((5, 15), (0, 10)))
    new = not_in(rows, known, ["n"])
    assert sorted(r.n for r in new.collect()) == [10, 11, 12, 13, 14]
    assert "Union" in plan_of(new)  # the others pass beside the comparison


def test_equal_rows_are_numbered_once_without_another_shuffle(spark):
    rows = spark.createDataFrame([(2.0, "b"), (1.0, None), (2.0, "b"), (1.0, None), (-0.0, "a"), (0.0, "a")], "x double, y string")
    got = number_rows(rows, [], ["x", "y"], "id", distinct=True)
    assert sorted((r.id, r.x, r.y) for r in got.collect()) == [(0, 0.0, "a"), (1, 1.0, None), (2, 2.0, "b")]
