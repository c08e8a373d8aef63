"""Closing gaps between a source table and its bronze copy.

A load by cursor never looks at or below its mark again, so lost batches, late
commits and rows without a cursor stay missing. Here both tables are compared as
multisets of whole rows. Each day of the cursor is first reduced to a row count
and two sums of row hashes. Only days that differ are compared row by row, so
what is shuffled grows with the gaps, not with the tables.

The comparison looks at what the target holds now. A run after one that stopped
while appending therefore adds only what is still missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.sources.bronze import CURSOR_COLUMN
from orderly.sources.ingest import append_rows
from orderly.sources.storage import TableStore

_DAY = "__day"


@dataclass
class BackfillResult:
    table: str
    source_rows: int
    rows_before: int
    rows_added: int


def _day(cursor: str) -> Column:
    """The cursor's UTC day as a number; rows without a cursor share one."""
    return F.coalesce(F.floor(F.unix_micros(F.col(cursor).cast("timestamp")) / 86_400_000_000), F.lit(-(1 << 40)))


def _digests(rows: DataFrame, cursor: str, side: str) -> DataFrame:
    """Row count and hash sums per day. Sums count copies, and no order."""
    names = rows.columns
    hashes = [F.xxhash64(*names), F.xxhash64(F.lit(1), *reversed(names))]
    sums = [F.sum(h.cast("decimal(20,0)")) for h in hashes]
    return rows.groupBy(_day(cursor).alias(_DAY)).agg(
        F.count(F.lit(1)).alias(f"{side}_rows"), F.array(*sums).alias(f"{side}_hashes")
    )


def differing_days(source: DataFrame, target: DataFrame, cursor: str = CURSOR_COLUMN) -> DataFrame:
    """All days of both tables: row counts and whether their rows differ."""
    both = _digests(source, cursor, "source").join(_digests(target, cursor, "target"), _DAY, "full")
    same = F.col("source_rows").eqNullSafe(F.col("target_rows")) & F.col("source_hashes").eqNullSafe(F.col("target_hashes"))
    return both.select(_DAY, "source_rows", "target_rows", (~same).alias("differs"))


def missing_rows(source: DataFrame, target: DataFrame, days: DataFrame, cursor: str = CURSOR_COLUMN) -> DataFrame:
    """Each source row of ``days`` as often as the target lacks it. Whole rows
    are compared: NULL equals NULL, NaN equals NaN, text exactly."""
    def within(rows: DataFrame) -> DataFrame:
        return rows.withColumn(_DAY, _day(cursor)).join(days, _DAY, "left_semi").drop(_DAY)

    return within(source).exceptAll(within(target.select(*source.columns)))


def backfill(store: TableStore, source: DataFrame, table: str, cursor: str = CURSOR_COLUMN) -> BackfillResult:
    """Append the rows of ``source`` that the stored ``table`` lacks. Rows
    already there, also such that the source no longer has, are not touched."""
    if not store.exists(table):
        raise ValueError(f"table {table} does not exist; load it first")
    target = store.read(table).select(*source.columns)
    days = differing_days(source, target, cursor).persist()  # one small row a day
    try:
        total = days.agg(F.sum("source_rows"), F.sum("target_rows"), F.count_if("differs")).first()
        added = 0
        if total[2]:
            added = append_rows(store, table, missing_rows(source, target, days.where("differs").select(_DAY), cursor))
    finally:
        days.unpersist()
    return BackfillResult(table, total[0] or 0, total[1] or 0, added)
