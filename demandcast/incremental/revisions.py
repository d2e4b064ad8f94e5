"""Merge-on-read tables, for scattered updates where any batch would touch every partition.

A batch only appends its changes, and readers resolve them by grouping on the keys. Compaction
overwrites the table with the resolved rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from demandcast.operators.joins import join_null_safe
from demandcast.sources.store import MAX_FOLDERS, Snapshot, Transaction


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table.

    ``resolve`` merges rows with equal ``keys`` into their current state. It must accept any mix of
    new and previously resolved rows.
    """

    name: str
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]

    def read(self, tables: Snapshot) -> DataFrame:
        """Return the resolved rows."""
        return self.resolve(tables.read(self.name))

    def read_keys(self, tables: Snapshot, lookup_df: DataFrame) -> DataFrame:
        """Return the resolved rows for the keys present in ``lookup_df``."""
        keys_df = lookup_df.select(*self.keys).distinct()
        return self.resolve(
            join_null_safe(tables.read(self.name), keys_df, self.keys, "left_semi")
        )

    def revise(self, tables: Transaction, changes: DataFrame) -> None:
        """Append ``changes``, and compact the table once it has over ``MAX_FOLDERS`` batches."""
        tables.append(self.name, changes)
        if sum(map(len, tables.folders(self.name).values())) > MAX_FOLDERS:
            tables.overwrite(self.name, self.read(tables))
