"""Merge-on-read tables for per-key results that may be much larger than a micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from vaultloom.model import Table
from vaultloom.operators.relational import union_by_name
from vaultloom.sources.warehouse import Transaction, View


@dataclass(frozen=True)
class KeyedTable:
    """An append-only, merge-on-read table. ``combine`` reduces rows to one per key, regardless of order.

    Appending a batch never reads or rewrites existing rows, so its cost is independent of table size.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self, view: View) -> DataFrame:
        """Return one merged row per key."""
        # Older warehouses store some rows in a legacy updates table, which is no longer written.
        legacy_table = replace(self.table, name=f"{self.table.name}_updates")
        df = view.read(self.table)
        return self.combine(
            union_by_name(df, view.read(legacy_table)) if view.has(legacy_table) else df
        )

    def append(self, tx: Transaction, rows: DataFrame) -> None:
        tx.append(self.table, self.combine(rows))
