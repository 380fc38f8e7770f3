"""Readers, sinks and checks on files written by the tests into fresh folders."""

from __future__ import annotations

import pytest

from portolan.operators.checks import check_not_empty, check_schema_subset, read_if_present
from portolan.operators.filters import dropna_subset
from portolan.session import join_path, new_run_dir
from portolan.sources.files import (
    lookup_from_pairs,
    scan_csv,
    scan_line_range,
    sink_parquet_create,
    sink_parquet_overwrite,
    stage_to_parquet,
)


def _local(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def test_csv_quotes_nulls_and_na(spark):
    folder = _local(new_run_dir(spark, "csv-edge"))
    import os

    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('a,b,c,d\nNA,,"1, 2","x ""y"" z"\n')
    row = scan_csv(spark, folder).collect()[0]
    assert tuple(row) == ("NA", None, "1, 2", 'x "y" z')


def test_line_ranges_lf_and_crlf(spark):
    import os

    folder = _local(new_run_dir(spark, "lines"))
    os.makedirs(folder)
    with open(os.path.join(folder, "lf.txt"), "w", newline="") as fh:
        fh.write("zero\none\ntwo\nthree\nfour\n")
    with open(os.path.join(folder, "crlf.txt"), "w", newline="") as fh:
        fh.write("zero\r\none\r\ntwo\r\nthree\r\nfour\r\n")
    got = sorted((r.file.rsplit("/", 1)[-1], r.line_no, r.line) for r in scan_line_range(spark, folder, 1, 3).collect())
    assert got == [("crlf.txt", 1, "one\r"), ("crlf.txt", 2, "two\r"), ("lf.txt", 1, "one"), ("lf.txt", 2, "two")]


def test_one_large_file_is_numbered_over_many_splits(spark):
    import os

    folder = _local(new_run_dir(spark, "long-lines"))
    os.makedirs(folder)
    lines = ["" if i % 7 == 0 else f"line {i} " + "é" * (i * 37 % 400) for i in range(4000)]
    for name, end in (("a.txt", "\n"), ("b.txt", "")):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        found = scan_line_range(spark, folder, 990, 3500)
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        got = sorted((r.file[-5:], r.line_no, r.line) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(name, i, lines[i]) for name in ("a.txt", "b.txt") for i in range(990, 3500)]


def test_text_values_with_line_breaks(spark):
    from portolan import schemas
    from portolan.sources.files import scan_csv_inferred, write_delimited_text
    from portolan.sources.raw import read_airports_csv

    path = new_run_dir(spark, "line-breaks")
    values = {c: "x" for c in schemas.AIRPORT_COLUMNS} | {"name": 'North\n"Field", east\r\nside '}
    write_delimited_text(spark.createDataFrame([tuple(values.values())] * 2, schemas.AIRPORTS), path)
    assert [r.name for r in read_airports_csv(spark, path).collect()] == [values["name"]] * 2
    assert [r.name for r in scan_csv_inferred(spark, path, multiLine="true").collect()] == [values["name"]] * 2


def test_lookup_from_pairs(spark):
    df = lookup_from_pairs(spark, [("101", "A"), ("102", "B")], "country")
    assert df.columns == ["code", "country"] and df.count() == 2


def test_sinks_replace_and_refuse(spark):
    path = join_path(new_run_dir(spark, "sinks"), "t.parquet")
    sink_parquet_overwrite(spark.createDataFrame([(1,)], "x int"), path)
    sink_parquet_overwrite(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [2, 3]
    with pytest.raises(Exception):
        sink_parquet_create(spark.createDataFrame([(9,)], "x int"), path)
    staged = stage_to_parquet(spark, spark.createDataFrame([(4,)], "x int"), path)
    assert [r.x for r in staged.collect()] == [4]


def test_dropna_subset(spark):
    df = spark.createDataFrame([("A", "x"), (None, "y"), ("", "z")], "iata string, v string")
    assert [r.v for r in dropna_subset(df, ["iata"]).collect()] == ["x", "z"]


def test_schema_subset_and_emptiness(spark):
    folder = new_run_dir(spark, "checks")
    full = join_path(folder, "full.parquet")
    empty = join_path(folder, "empty.parquet")
    spark.createDataFrame([(1.0, "a", 5)], "cic_id double, visatype string, extra int").write.parquet(full)
    spark.createDataFrame([], "cic_id bigint").write.parquet(empty)
    tables = {n: read_if_present(spark, join_path(folder, f"{n}.parquet")) for n in ("full", "empty", "absent")}
    expected = {"full": [("visatype", "string"), ("cic_id", "double")], "empty": [("cic_id", "double")], "absent": [("x", "string")]}
    report = {(r.table_name, r.field): r.passed for r in check_schema_subset(spark, tables, expected).collect()}
    assert report == {("full", "visatype"): True, ("full", "cic_id"): True, ("empty", "cic_id"): False, ("absent", "x"): False}
    with pytest.raises(ValueError, match="empty.*cic_id"):
        check_schema_subset(spark, tables, expected, raise_on_failure=True)
    status = {r.table_name: (r.n_rows, r.status) for r in check_not_empty(spark, tables).collect()}
    assert status == {"full": (1, "ok"), "empty": (0, "empty"), "absent": (None, "missing")}


def test_raw_text_sources(spark):
    import os

    from portolan.plans import lookups
    from portolan.sources.raw import read_airports_csv, read_demographics_csv, read_label_file

    folder = _local(new_run_dir(spark, "raw-text"))
    os.makedirs(folder)
    # Made-up rows in the layout of the raw files.
    with open(os.path.join(folder, "demo.csv"), "w") as fh:
        fh.write("City;State;Median Age;Male Population;Female Population;Total Population;"
                 "Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count\n")
        fh.write("Town ;Statia;33.1;100;;200;7;9;2.5;ST;Asian;n/a\n")
    with open(os.path.join(folder, "air.csv"), "w") as fh:
        fh.write("ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,local_code,coordinates\n")
        fh.write('X1,small_airport,"Field, ""North""",12,NA,US,US-ST,Town,GX1,,LX1,"-70.5, 25.25"\n')
    with open(os.path.join(folder, "labels.sas"), "w") as fh:
        fh.write("/* header */\n   101 =  'ONE'\r\n   101 = 'UNO' ;\n")
    demo = read_demographics_csv(spark, os.path.join(folder, "demo.csv")).collect()[0]
    assert (demo.city, demo.female_population, demo.state_code, demo["count"]) == ("Town ", None, "ST", "n/a")
    air = read_airports_csv(spark, os.path.join(folder, "air.csv")).collect()[0]
    assert (air.name, air.iata_code, air.coordinates) == ('Field, "North"', None, "-70.5, 25.25")
    labels = read_label_file(spark, os.path.join(folder, "labels.sas"))
    got = lookups.countries(labels, lines=(1, 3)).collect()
    assert [(r.id, r.code, r.country) for r in got] == [(1, "101", "UNO")]
