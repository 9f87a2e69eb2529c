"""Scans and sinks: declared-schema table loading, CSV in and out, tables and views."""

from quarry.sources.tables import (SCHEMAS, load_table, load_tables, read_csv,
                                   read_csv_batch, table_path)

__all__ = ["SCHEMAS", "load_table", "load_tables", "read_csv", "read_csv_batch",
           "table_path"
           ]
