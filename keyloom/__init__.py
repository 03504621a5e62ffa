"""Keyed tables, bulk loads, search and streaming jobs on PySpark."""

from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import Load

__all__ = ["KeyedTable", "Load", "Store", "TableSpec"]
