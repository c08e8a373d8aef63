"""Keyed deduplication.

``latest_by_key`` keeps one row per key with a grouped ``max`` over a struct
of (ordering columns, remaining columns). Unlike ``row_number`` over a
window, the aggregate combines map-side before the shuffle, so a key holding
a third of all rows is reduced on every partition instead of landing whole
on one task. Structs compare field by field with NULL lowest and strings by
code point, and the trailing columns make the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "__row"


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exclude_from_ties: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the greatest ``order_by`` tuple (NULL lowest).

    Remaining equal rows are decided by the other columns in order, except
    ``exclude_from_ties`` (e.g. a processing timestamp), which ride along.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by and c not in exclude_from_ties]
    tail = [c for c in exclude_from_ties if c in df.columns]
    packed = F.struct(*[F.col(c) for c in order_by + rest + tail])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias(_PACKED))
        .select(*keys, *[F.col(f"{_PACKED}.{c}").alias(c) for c in order_by + rest + tail])
        .select(*df.columns)
    )


def first_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the least ``order_by`` tuple (NULL lowest); the
    batch counterpart of keeping the first row seen per key."""
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias(_PACKED))
        .select(*keys, *[F.col(f"{_PACKED}.{c}").alias(c) for c in order_by + rest])
        .select(*df.columns)
    )
