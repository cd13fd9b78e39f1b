"""Source schemas, readers and sinks."""

from lendlake.sources.schemas import SCHEMAS, SOURCE_TABLES
from lendlake.sources.tables import Sources, read_table, table_path

__all__ = ["SCHEMAS", "SOURCE_TABLES", "Sources", "read_table", "table_path"]
