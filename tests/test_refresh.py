"""The scheduled monthly run and withdrawals of monthly files.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.operators import merge
from portolan.plans import incremental, refresh
from portolan.session import new_run_dir
from tests.test_deliveries import arrivals


def in_file(rows, month):
    return rows.withColumns({"i94yr": F.lit(2016.0), "i94mon": F.lit(float(month))})


def test_tables_change_together_or_not_at_all(spark, monkeypatch):
    place = new_run_dir(spark, "refresh-test")
    sizes = lambda: tuple(df.count() for df in refresh.live_tables(spark, place).values())
    load = lambda month, rows: refresh.refresh_warehouse(spark, place, 201600 + month, rows)
    january = in_file(arrivals(spark, [(1.0, "F", "A", None), (2.0, "M", "A", None)]), 1)
    february = in_file(arrivals(spark, [(1.0, "M", "B", 5.0), (3.0, None, "A", None)]), 2)
    assert load(1, january.limit(0)) == "empty" and load(1, january.drop("visatype")) == "missing column"
    assert sizes() == ()
    assert load(1, january) is None and sizes() == (2, 2, 2)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "load_dimensions", stop)  # the fact table is already merged by then
        with pytest.raises(RuntimeError, match="stopped"):
            load(2, february)
    assert sizes() == (2, 2, 2)
    with pytest.raises(RuntimeError, match="201602 has stopped"):
        load(3, in_file(february, 3))
    assert load(2, february) is None and sizes() == (3, 4, 3)
    assert load(2, february) is None and load(1, january) is None and sizes() == (3, 4, 3)


def test_merge_looks_up_its_number_once(spark, monkeypatch):
    table = new_run_dir(spark, "merge-test")
    looked_up, last_merge = [], merge.last_merge
    monkeypatch.setattr(merge, "last_merge", lambda *args: looked_up.append(args) or last_merge(*args))
    for rows in ([(1, 1), (2, 1)], [(1, 2), (3, 2)]):
        merge.merge_latest(spark, table, spark.createDataFrame(rows, "k int, v int"), "k", ["v"])
    assert len(looked_up) == 2
    assert {tuple(r) for r in merge.read_merged(spark, table).collect()} == {(1, 2), (2, 1), (3, 2)}


def test_withdrawn_file_leaves_no_trace(spark):
    run = new_run_dir(spark, "withdraw-test")
    files = {
        1: [(1.0, "F", "A", None), (2.0, "F", "A", None), (4.0, "F", "A", None)],
        2: [(1.0, "F", "A", 2.0), (2.0, "F", "A", 2.0), (3.0, "F", "A", 2.0)],
        3: [(1.0, "F", "A", 3.0)],
    }
    rows = [in_file(arrivals(spark, r), m) for m, r in files.items()]
    incremental.stage_by_month(rows[0].unionByName(rows[1]).unionByName(rows[2]), run + "/staged")
    months = lambda df: {r.cic_id: r.month for r in df.collect()}
    withdraw = lambda month: months(incremental.withdraw_month(spark, run + "/staged", run, 2016, month))
    load = lambda: months(incremental.incremental_month_load(spark, run + "/staged", run))
    assert load() == {1.0: 3, 2.0: 2, 3.0: 2, 4.0: 1}
    without = {1.0: 3, 2.0: 1, 4.0: 1}
    assert withdraw(2) == without and withdraw(2) == without and load() == without
    assert withdraw(3) == {1.0: 1, 2.0: 1, 4.0: 1}  # not the version of the file withdrawn before
    assert withdraw(1) == {} and load() == {}
