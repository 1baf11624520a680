"""Readers, writers, table stores and the shared working folder."""

from churnlens.sources.files import (
    infer_csv_schema,
    read_csv,
    read_customer_csv,
    read_customer_deliveries,
    read_table,
    write_csv,
)
from churnlens.sources.stores import JdbcStore, ParquetStore, load_batched
from churnlens.sources.workspace import new_work_dir, shared_root

__all__ = [
    "JdbcStore",
    "ParquetStore",
    "infer_csv_schema",
    "load_batched",
    "new_work_dir",
    "read_csv",
    "read_customer_csv",
    "read_customer_deliveries",
    "read_table",
    "shared_root",
    "write_csv",
]
