"""Reading raw extracts and stored layer tables, and writing them back."""

from churnflow.sources.raw import read_raw_table, read_raw_tables
from churnflow.sources.store import land_tables, read_table, write_table
from churnflow.sources.csvio import read_csv_table, write_csv_table

__all__ = [
    "land_tables",
    "read_csv_table",
    "read_raw_table",
    "read_raw_tables",
    "read_table",
    "write_csv_table",
    "write_table",
]
