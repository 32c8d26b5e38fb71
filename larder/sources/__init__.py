"""Readers and writers: typed table reads, exports, snapshots and copies."""

from larder.sources.tables import (CHANGE_COLUMNS, JSON_COLUMNS, SCHEMAS,
                                   TABLE_NAMES, Tables, load_tables,
                                   read_table, table_path)

__all__ = ["CHANGE_COLUMNS", "JSON_COLUMNS", "SCHEMAS", "TABLE_NAMES",
           "Tables", "load_tables", "read_table", "table_path"]
