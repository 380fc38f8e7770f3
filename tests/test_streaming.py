"""Streams over small arrival files written by the test into a landing folder."""

from __future__ import annotations

from pathlib import Path

import pytest

from portolan import schemas
from portolan.operators import ledger
from portolan.session import join_path, new_run_dir
from portolan.streaming import jobs


def _row(cic, mon, port, dtadfile, gender="F", dep=20500.0):
    # Made-up arrival record; only the columns the streams read carry meaning.
    values = {c: None for c in schemas.ARRIVAL_COLUMNS}
    values.update(
        cic_id=cic, i94yr=2016.0, i94mon=mon, i94cit=101.0, i94port=port, arrdate=20480.0,
        i94mode=1.0, depdate=dep, i94visa=2.0, count=1.0, dtadfile=dtadfile, gender=gender,
        admnum=5e10 + cic, visatype="WT",
    )
    return tuple(values[c] for c in schemas.ARRIVAL_COLUMNS)


def test_streams_over_landed_files(spark):
    run = new_run_dir(spark, "stream-test")
    landing = join_path(run, "landing")
    jan = [_row(1.0, 1.0, "AAA", "20160105"), _row(1.0, 1.0, "AAA", "20160105"), _row(2.0, 1.0, None, None, gender=None)]
    feb = [_row(1.0, 2.0, "BBB", "20160203", dep=None), _row(3.0, 2.0, "AAA", "20160210")]
    spark.createDataFrame(jan, schemas.ARRIVALS).write.parquet(join_path(landing, "month-01"))

    monitor = join_path(run, "monitor")
    running = jobs.quality_monitor(spark, join_path(landing, "month-*"), monitor, join_path(run, "m-ckpt"), every="1 second")
    running.processAllAvailable()
    first = {(r.year, r.month): (r.n_rows, r.n_null_port, r.n_null_gender) for r in jobs.read_quality_monitor(spark, monitor).collect()}
    assert first == {(2016, 1): (3, 1, 1)}
    spark.createDataFrame(feb, schemas.ARRIVALS).write.parquet(join_path(landing, "month-02"))
    running.processAllAvailable()
    running.stop()
    second = {(r.year, r.month): (r.n_rows, r.n_null_departure) for r in jobs.read_quality_monitor(spark, monitor).collect()}
    assert second == {(2016, 1): (3, 0), (2016, 2): (2, 1)}

    # The second file's batch writes its own counters alone.
    assert ledger.read_deliveries(spark, monitor).where("month = 1").count() == 1

    table = join_path(run, "latest")
    jobs.dedup_arrivals(spark, join_path(landing, "month-*"), table, join_path(run, "d-ckpt"), files_per_batch=1)
    latest = {r.cic_id: (r.i94mon, r.i94port) for r in jobs.read_keyed(spark, table).collect()}
    assert latest == {1.0: (2.0, "BBB"), 2.0: (1.0, None), 3.0: (2.0, "AAA")}

    facts = join_path(run, "facts")
    jobs.ingest_fact_rows(spark, join_path(landing, "month-*"), facts, join_path(run, "f-ckpt"))
    jobs.ingest_fact_rows(spark, join_path(landing, "month-*"), facts, join_path(run, "f-ckpt"))
    assert spark.read.parquet(facts).count() == 4


def test_fact_ingest_deduplicating_in_the_table(spark):
    run = new_run_dir(spark, "stream-table")
    landing = join_path(run, "landing")
    jan = [_row(1.0, 1.0, "AAA", "20160105"), _row(1.0, 1.0, "AAA", "20160105"), _row(2.0, 1.0, None, None)]
    feb = [_row(1.0, 1.0, "AAA", "20160105"), _row(3.0, 2.0, "AAA", "20160210", dep=None)]
    spark.createDataFrame(jan, schemas.ARRIVALS).write.parquet(join_path(landing, "month-01"))
    spark.createDataFrame(feb, schemas.ARRIVALS).write.parquet(join_path(landing, "month-02"))
    table = join_path(run, "facts")
    for _ in range(2):
        jobs.ingest_fact_rows(spark, join_path(landing, "month-*"), table, join_path(run, "ckpt"),
                              files_per_batch=1, dedupe_in="table")
    facts = jobs.read_fact_table(spark, table)
    assert facts.count() == 3 == facts.distinct().count()
    assert facts.where("departure_date IS NULL").count() == 1


def _state_partitions(checkpoint):
    """How many partitions of state a stream keeps below its local checkpoint folder."""
    state = Path(checkpoint.removeprefix("file:"), "state", "0")
    return sum(p.name.isdigit() for p in state.iterdir()) if state.exists() else 0


def test_port_counts_keep_their_records_in_a_table(spark, monkeypatch):
    run = new_run_dir(spark, "stream-counts")
    landing, out, checkpoint = (join_path(run, n) for n in ("landing", "counts", "ckpt"))
    counts = lambda: {r.port: r.arrivals for r in jobs.read_port_counts(spark, out).collect()}
    land = lambda name, rows: spark.createDataFrame(rows, schemas.ARRIVALS).write.parquet(join_path(landing, name))
    land("month-01", [_row(1.0, 1.0, "AAA", "20160105"), _row(1.0, 1.0, "AAA", "20160106"), _row(2.0, 1.0, None, None)])
    jobs.daily_port_counts(spark, join_path(landing, "month-*"), out, checkpoint)
    assert counts() == {"AAA": 1, None: 1} and _state_partitions(checkpoint) == 0

    # The second batch stops after its records are stored, but before they are counted.
    add = jobs.add_delivery
    land("month-02", [_row(1.0, 2.0, "AAA", None), _row(2.0, 2.0, None, None), _row(3.0, 2.0, "AAA", None)])
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "add_delivery", lambda s, table, n, rows: add(s, table, n, rows) if table.endswith("counted") else 1 / 0)
        with pytest.raises(Exception):
            jobs.daily_port_counts(spark, join_path(landing, "month-*"), out, checkpoint)
    assert counts() == {"AAA": 1, None: 1}
    jobs.daily_port_counts(spark, join_path(landing, "month-*"), out, checkpoint)
    assert counts() == {"AAA": 2, None: 1}


def test_fact_folder_takes_only_rows_it_lacks(spark):
    run = new_run_dir(spark, "stream-folder")
    landing, facts = join_path(run, "landing"), join_path(run, "facts")
    rows = [_row(1.0, 1.0, "AAA", None), _row(1.0, 1.0, "BBB", None), _row(2.0, None, "AAA", None), _row(3.0, 2.0, None, None, dep=None)]
    spark.createDataFrame(rows, schemas.ARRIVALS).write.parquet(join_path(landing, "month-01"))
    for checkpoint in ("first", "again"):  # the second stream knows nothing of the first
        jobs.ingest_fact_rows(spark, join_path(landing, "month-*"), facts, join_path(run, checkpoint))
        assert spark.read.parquet(facts).count() == 3 and _state_partitions(join_path(run, checkpoint)) == 0


def test_quality_monitor_keeps_few_state_partitions(spark):
    run = new_run_dir(spark, "stream-monitor")
    spark.createDataFrame([_row(1.0, 1.0, None, None)], schemas.ARRIVALS).write.parquet(join_path(run, "landing", "month-01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.quality_monitor(spark, join_path(run, "landing", "month-*"), join_path(run, "out"), join_path(run, "ckpt"))
    assert 0 < _state_partitions(join_path(run, "ckpt")) <= 4 < int(before) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert jobs.read_quality_monitor(spark, join_path(run, "out")).first().n_null_port == 1
