"""Input sources: Parquet tables by name, and raw CSV logs by path or pattern."""
from daymart.sources.tables import read_table, read_tables, table_path

__all__ = ["read_table", "read_tables", "table_path"]
