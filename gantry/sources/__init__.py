"""Reading the raw schedule extracts and writing job results."""

from gantry.sources.tables import (
    SCHEMAS,
    TABLE_FILES,
    ScheduleTables,
    load_tables,
    read_table,
    write_version,
)

__all__ = ["SCHEMAS", "TABLE_FILES", "ScheduleTables", "load_tables", "read_table", "write_version"]
