"""Type-2 slowly changing dimension history.

Output: the source columns plus ``valid_from`` (the sequence value),
``valid_to`` (the key's next sequence value, NULL for the last) and
``is_current``. Intervals are half-open and one version exists per
(keys, sequence), even if nothing else changed. Conflicting rows at one
sequence value resolve to the greatest struct of the tie columns (NULL
lowest), so the result depends neither on arrival order nor on batch
boundaries, and recomputing from (old history + new rows) equals
recomputing from all rows -- which is what the incremental maintenance in
``orderly.streaming.changes`` relies on.

The "next value within a key" step is skew-safe: rows are ordered within
(key, time bucket) groups, and only the small per-bucket summary is ordered
per key, so a key holding a large share of all versions is still split
across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderly.operators.dedupe import latest_by_key

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"

# Width of the time buckets that split one key's versions across tasks.
DEFAULT_BUCKET_MICROS = 86_400 * 1_000_000  # one day


def next_in_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    name: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``name`` = the next greater ``sequence`` value of the same key.

    Expects at most one row per (keys, sequence) and a timestamp sequence.
    """
    keys = list(keys)
    bucket = "__seq_bucket"
    first = "__bucket_first"
    following = "__next_bucket_first"
    local_next = "__local_next"

    with_bucket = df.withColumn(
        bucket, F.floor(F.unix_micros(F.col(sequence)) / F.lit(bucket_micros))
    )
    within = Window.partitionBy(*keys, bucket).orderBy(sequence)
    local = with_bucket.withColumn(local_next, F.lead(sequence).over(within))

    # One row per (key, bucket): bounded by the time span, not the data size.
    # Derived from the windowed rows, which are already partitioned by
    # (key, bucket), so the input is scanned and shuffled only once.
    buckets = local.groupBy(*keys, bucket).agg(F.min(sequence).alias(first))
    across = Window.partitionBy(*keys).orderBy(bucket)
    buckets = buckets.withColumn(following, F.lead(first).over(across)).drop(first)

    joined = local.join(buckets, on=[*keys, bucket], how="inner")
    return joined.withColumn(name, F.coalesce(F.col(local_next), F.col(following))).select(
        *df.columns, name
    )


def scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tie_columns: Sequence[str],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Batch type-2 history of ``df``.

    Rows with a NULL key part or NULL sequence are dropped (count them with
    ``dropped_rows`` if needed). ``exclude`` columns (e.g. an audit
    timestamp) are left out of the output.
    """
    keys = list(keys)
    valid = F.col(sequence).isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    payload = [c for c in df.columns if c not in exclude]
    versions = latest_by_key(
        df.where(valid).select(*payload), keys=[*keys, sequence], order_by=list(tie_columns)
    )
    hist = next_in_key(versions, keys, sequence, VALID_TO)
    return hist.select(
        *payload,
        F.col(sequence).alias(VALID_FROM),
        F.col(VALID_TO),
        F.col(VALID_TO).isNull().alias(IS_CURRENT),
    )


def dropped_rows(df: DataFrame, keys: Sequence[str], sequence: str):
    """Column counting rows that a history drops (NULL key or sequence)."""
    bad = F.col(sequence).isNull()
    for k in keys:
        bad = bad | F.col(k).isNull()
    return F.count_if(bad)


def current_versions(history: DataFrame) -> DataFrame:
    """The current row of every key, without the interval end and flag."""
    return history.where(F.col(IS_CURRENT)).drop(VALID_TO, IS_CURRENT)


def versions_as_of(history: DataFrame, instant) -> DataFrame:
    """The version of each key valid at ``instant`` (a timestamp Column)."""
    inside = (F.col(VALID_FROM) <= instant) & (
        F.col(VALID_TO).isNull() | (instant < F.col(VALID_TO))
    )
    return history.where(inside).drop(IS_CURRENT)


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    fact_key: str,
    fact_time: str,
    history_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left-join each fact to the history version whose [valid_from,
    valid_to) contains its time; facts without one (unknown or NULL key,
    time before the first version, or in a gap) get NULLs. Each fact row is
    kept exactly once.

    Only the distinct (key, time) pairs of the facts are matched to versions
    in order (``as_of_merge``). The result is joined back to the facts by
    equality, which adaptive execution splits for hot keys; whole fact rows
    are never sorted within a key.
    """
    moments = facts.select(F.col(fact_key).alias("_key"), F.col(fact_time).alias("_time")).where(
        "_key IS NOT NULL AND _time IS NOT NULL"
    ).distinct()
    matched = as_of_merge(moments, history, "_key", "_time", history_key, columns).select(
        "_key", "_time", *[F.col(c).alias(f"_version_{c}") for c in columns]
    )
    return facts.join(
        matched, (F.col(fact_key) == F.col("_key")) & (F.col(fact_time) == F.col("_time")), "left"
    ).select(*[facts[c] for c in facts.columns], *[F.col(f"_version_{c}").alias(c) for c in columns])


def as_of_merge(
    facts: DataFrame,
    history: DataFrame,
    fact_key: str,
    fact_time: str,
    history_key: str,
    columns: Sequence[str],
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """``as_of_join`` as a sort-merge "as of" rather than a range join: facts and versions are
    ordered together within (key, time bucket) and each fact takes the last
    version at or before it; a fact whose version started in an earlier
    bucket takes it from a per-(key, bucket) carry-in computed over the
    bucket summaries. No (fact, version) pairs are ever formed, and a hot
    key is spread over its time buckets.
    """
    columns = list(columns)
    key, t, kind, b = "__k", "__t", "__kind", "__b"
    fact_struct = F.struct(*[F.col(c) for c in facts.columns])
    ver_struct = F.struct(F.col(VALID_TO).alias("__vt"), *[F.col(c) for c in columns])
    fact_type = facts.select(fact_struct.alias("s")).schema["s"].dataType
    ver_type = history.select(ver_struct.alias("s")).schema["s"].dataType

    matchable = F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()
    f = facts.where(matchable).select(
        F.col(fact_key).alias(key), F.col(fact_time).alias(t), F.lit(1).alias(kind),
        fact_struct.alias("__fact"), F.lit(None).cast(ver_type).alias("__ver"),
    )
    v = history.where(F.col(history_key).isNotNull() & F.col(VALID_FROM).isNotNull()).select(
        F.col(history_key).cast(facts.schema[fact_key].dataType).alias(key), F.col(VALID_FROM).alias(t),
        F.lit(0).alias(kind), F.lit(None).cast(fact_type).alias("__fact"), ver_struct.alias("__ver"),
    )
    rows = f.unionByName(v).withColumn(b, F.floor(F.unix_micros(F.col(t)) / F.lit(bucket_micros)))

    # Last version at or before each row inside its (key, bucket).
    upto = Window.partitionBy(key, b).orderBy(t, kind).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__in_bucket", F.last("__ver", ignorenulls=True).over(upto))

    # Last version of every earlier bucket of the key: one row per (key, bucket).
    last_of_bucket = F.max(F.when(F.col(kind) == 0, F.struct(F.col(t).alias("t"), F.col("__ver").alias("v"))))
    summary = rows.groupBy(key, b).agg(last_of_bucket.alias("__last"))
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        F.col(key).alias("__ck"), F.col(b).alias("__cb"),
        F.last(F.col("__last.v"), ignorenulls=True).over(before).alias("__carry"),
    )

    matched = rows.where(F.col(kind) == 1).join(
        carry, (F.col(key) == F.col("__ck")) & (F.col(b) == F.col("__cb")), "left"
    )
    ver = F.coalesce(F.col("__in_bucket"), F.col("__carry"))
    valid = ver.isNotNull() & (ver["__vt"].isNull() | (F.col(t) < ver["__vt"]))
    hit = F.when(valid, ver)
    out = matched.select(
        *[F.col("__fact")[c].alias(c) for c in facts.columns],
        *[hit[c].alias(c) for c in columns],
    )
    unmatched = facts.where(~matchable).select(
        *facts.columns, *[F.lit(None).cast(ver_type[c].dataType).alias(c) for c in columns]
    )
    return out.unionByName(unmatched)


def close_deleted(history: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """End the current version of every ``key`` in ``deleted`` (one row each) at
    its ``deleted_at``. Versions that began later stay current: the row came back."""
    ends = deleted.select(F.col(key).alias("__deleted"), "deleted_at")
    ended = F.col(IS_CURRENT) & F.coalesce(F.col(VALID_FROM) <= F.col("deleted_at"), F.lit(False))
    return (
        history.join(ends, F.col(key) == F.col("__deleted"), "left")
        .withColumn(VALID_TO, F.when(ended, F.col("deleted_at")).otherwise(F.col(VALID_TO)))
        .withColumn(IS_CURRENT, F.col(IS_CURRENT) & ~ended)
        .select(*history.columns)
    )
