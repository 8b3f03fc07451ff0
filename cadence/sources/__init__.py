"""Table readers and database extraction."""
from cadence.sources.tables import (PREMIUM_PAYMENTS_SCHEMA, read_table, register_tables,
                                    table_extract, table_path)

__all__ = [ "PREMIUM_PAYMENTS_SCHEMA",
           "read_table", "register_tables", "table_extract", "table_path"]
