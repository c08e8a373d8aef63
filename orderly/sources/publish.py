"""Publishing a table as changes, so that copies follow without a full reload.

The published state is the log of its changes: each refresh appends the rows
that were added, changed or removed since the last one, in one step. A refresh
that finds no difference appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.operators.dedupe import latest_by_key
from orderly.sources.storage import LOAD, LoadStore, TableStore

CHANGE = "change"


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two states with one row per ``key``: the new
    values and ``change`` = insert, update or delete (then only the key is set).
    All columns are compared, NULL equal to NULL."""
    columns = new.columns
    left = old.select(F.struct(*columns).alias("old"))
    right = new.select(F.struct(*columns).alias("new"))
    both = left.join(right, F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.when(F.col("new").isNull(), F.col(f"old.{key}")).otherwise(F.col(f"new.{key}")).alias(key),
        change.alias(CHANGE), *[F.col(f"new.{c}").alias(c) for c in columns if c != key],
    )


class PublishedTable:
    """A table with one row per ``key``, stored as its changes."""

    def __init__(self, store: LoadStore, table: str, key: str):
        self.store, self.table, self.key = store, table, key

    def _log(self) -> DataFrame:
        return TableStore.read(self.store, self.table)

    def read(self) -> DataFrame:
        """The current rows: the last change of every key, if it is no delete."""
        latest = latest_by_key(self._log(), [self.key], [LOAD])
        return latest.where(F.col(CHANGE) != "delete").drop(CHANGE, LOAD)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Append what changed since the last refresh, and return it."""
        known = self.store.exists(self.table)
        old = self.read() if known else rows.where("false")
        before = self._log().agg(F.max(LOAD)).first()[0] if known else None
        self.store.write(table_changes(old, rows, self.key), self.table)
        return self._log().where(F.col(LOAD) > (-1 if before is None else before)).drop(LOAD)
