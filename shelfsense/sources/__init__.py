"""Sources and sinks: file discovery, CSV/Parquet readers, feed tables, partitioned writers."""

from shelfsense.sources.files import (
    file_format,
    is_compressed,
    list_files,
    read_csv_by_header,
    read_files,
    read_parquet_files,
    supported_paths,
    union_by_name,
)
from shelfsense.sources.tables import (
    PROVIDERS,
    load_feed_table,
    load_feed_tables,
    read_master_table,
    supported_rows,
)

__all__ = [
    "PROVIDERS",
    "file_format",
    "is_compressed",
    "list_files",
    "load_feed_table",
    "load_feed_tables",
    "read_csv_by_header",
    "read_files",
    "read_master_table",
    "read_parquet_files",
    "supported_paths",
    "supported_rows",
    "union_by_name",
]
