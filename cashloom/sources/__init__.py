"""Readers and writers: landed input tables, report tables and documents."""

from cashloom.sources.tables import SCHEMAS, LedgerInputs

__all__ = ["SCHEMAS", "LedgerInputs"]
