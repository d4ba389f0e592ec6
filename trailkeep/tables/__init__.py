"""Persistent Parquet tables with atomic batch writes."""

from trailkeep.tables.batches import BatchTable
from trailkeep.tables.keyed import KeyedTable
from trailkeep.tables.partitioning import Partitioning, Period
from trailkeep.tables.table import Table

__all__ = ["BatchTable", "KeyedTable", "Partitioning", "Period", "Table"]
