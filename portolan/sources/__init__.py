"""Readers and writers: raw sources, Parquet, delimited text, label files and SAS datasets."""

from portolan.sources.raw import (
    read_airports,
    read_airports_csv,
    read_arrivals,
    read_demographics,
    read_demographics_csv,
    read_label_file,
    read_label_lines,
    read_table,
    snake_case_columns,
)
from portolan.sources.files import (
    scan_csv,
    scan_csv_delimited,
    scan_csv_inferred,
    scan_line_range,
    scan_parquet,
    sink_parquet_create,
    sink_parquet_overwrite,
    stage_to_parquet,
    write_delimited_text,
    lookup_from_pairs,
)

__all__ = [
    "read_airports",
    "read_airports_csv",
    "read_demographics_csv",
    "read_label_file",
    "snake_case_columns",
    "read_arrivals",
    "read_demographics",
    "read_label_lines",
    "read_table",
    "scan_csv",
    "scan_csv_delimited",
    "scan_csv_inferred",
    "scan_line_range",
    "scan_parquet",
    "sink_parquet_create",
    "sink_parquet_overwrite",
    "stage_to_parquet",
    "write_delimited_text",
    "lookup_from_pairs",
]
