"""Table sources: declared schemas and checked Parquet readers."""

from patronage.sources.tables import (
    TABLE_SCHEMAS,
    SchemaMismatchError,
    check_schema,
    declared_schema,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "TABLE_SCHEMAS",
    "SchemaMismatchError",
    "check_schema",
    "declared_schema",
    "read_table",
    "read_tables",
    "table_path",
]
