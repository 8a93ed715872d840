"""Readers and writers: landed tables, delimited and JSON files, databases."""

from quire.sources.tables import TableSource

__all__ = ["TableSource"]
