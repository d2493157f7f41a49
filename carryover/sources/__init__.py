"""Reading input tables and writing export files."""

from carryover.sources.delimited import delimited_lines, quote_field, write_delimited
from carryover.sources.tables import DECLARED_COLUMNS, InputTables, read_table

__all__ = ["DECLARED_COLUMNS", "InputTables", "delimited_lines", "quote_field", "read_table", "write_delimited"]
