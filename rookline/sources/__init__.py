"""Table, JSON and Parquet I/O and the SQL catalog."""

from rookline.sources.buckets import buckets_in, merge_buckets, read_buckets, write_buckets
from rookline.sources.catalog import publish_table
from rookline.sources.storage import (
    dense_index,
    scan_json,
    scan_parquet,
    scan_written,
    write_json_arrays,
    write_json_batches,
    write_json_lines,
    write_parquet,
)
from rookline.sources.tables import fresh_dir, read_table, shared_dir, stored, table_path, work_dir

__all__ = [
    "buckets_in",
    "dense_index",
    "fresh_dir",
    "merge_buckets",
    "publish_table",
    "read_buckets",
    "read_table",
    "scan_json",
    "scan_parquet",
    "scan_written",
    "shared_dir",
    "stored",
    "table_path",
    "work_dir",
    "write_buckets",
    "write_json_arrays",
    "write_json_batches",
    "write_json_lines",
    "write_parquet",
]
