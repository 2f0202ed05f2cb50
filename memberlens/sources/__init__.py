"""Input tables: declared schemas and schema-checked readers."""

from memberlens.sources.schemas import SCHEMAS, TABLE_NAMES
from memberlens.sources.tables import SchemaMismatch, Tables, conform, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "SchemaMismatch", "Tables", "conform", "load_tables", "read_table"]
