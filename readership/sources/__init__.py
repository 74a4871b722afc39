"""Sources and sinks: files, folders of month partitions, dated snapshots and JDBC."""

from readership.sources.files import (
    latest_snapshot,
    month_window,
    scan_csv_gzip,
    scan_csv_header,
    scan_csv_infer,
    scan_csv_positional,
    scan_csv_schema,
    scan_glob,
    scan_latest_snapshot,
    scan_month_range,
    scan_parquet,
    scan_parquet_schema,
    scan_snapshots,
)
from readership.sources.jdbc import scan_jdbc, sink_jdbc_truncate
from readership.sources.sinks import sink_csv, sink_json, sink_parquet
from readership.sources.tables import read_table

__all__ = [
    "latest_snapshot",
    "month_window",
    "read_table",
    "scan_csv_gzip",
    "scan_csv_header",
    "scan_csv_infer",
    "scan_csv_positional",
    "scan_csv_schema",
    "scan_glob",
    "scan_jdbc",
    "scan_latest_snapshot",
    "scan_snapshots",
    "scan_month_range",
    "scan_parquet",
    "scan_parquet_schema",
    "sink_csv",
    "sink_jdbc_truncate",
    "sink_json",
    "sink_parquet",
]
