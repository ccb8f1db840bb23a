"""Reading and writing meter tables: raw zones, single files and layered tables."""

from meterflow.sources.files import (
    read_table,
    scan_date_range,
    scan_evolving,
    scan_file,
    scan_partitioned,
    scan_table,
    stack_by_name,
    table_path,
)
from meterflow.sources.tables import (
    append_partitioned,
    compact_partitions,
    file_counts,
    overwrite_partitions,
    replace_table,
)

__all__ = [
    "append_partitioned",
    "compact_partitions",
    "file_counts",
    "overwrite_partitions",
    "read_table",
    "replace_table",
    "scan_date_range",
    "scan_evolving",
    "scan_file",
    "scan_partitioned",
    "scan_table",
    "stack_by_name",
    "table_path",
]
