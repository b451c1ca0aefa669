"""Readers for the stored tables and the file bodies they hold."""

from dealtrail.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
