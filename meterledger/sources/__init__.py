"""Table schemas, readers and writers."""

from meterledger.sources.sinks import (
    checkpoint_root,
    scratch_path,
    write_documents,
    write_month_partitioned,
    write_rows,
)
from meterledger.sources.tables import SCHEMAS, TABLE_NAMES, LedgerTables, read_files, read_table, table_path

__all__ = [
    "SCHEMAS", "TABLE_NAMES", "LedgerTables", "read_files", "read_table", "table_path",
    "write_rows", "write_documents", "write_month_partitioned",
    "checkpoint_root", "scratch_path",
]
