"""Source tables: declared schemas and typed readers."""

from bankstar.sources.schemas import SOURCE_TABLES, DECLARED, declared_schema
from bankstar.sources.bank import BankSource, read_table, typed_columns

__all__ = ["SOURCE_TABLES", "DECLARED", "declared_schema", "BankSource", "read_table",
           "typed_columns"]
