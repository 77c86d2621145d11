"""Reading raw deliveries and reading / writing the layered tables."""

from shiftbook.sources.lakehouse import Lakehouse, TableLayout, lake_root
from shiftbook.sources.raw import read_raw_csv, read_raw_table, read_table_file

__all__ = ["Lakehouse", "TableLayout", "lake_root", "read_raw_csv", "read_raw_table", "read_table_file"]
