"""Bronze-to-silver cleaning steps.

Every step is a ``DataFrame -> DataFrame`` function that inspects the
schema when the plan is built, so one recipe cleans any entity. All steps
are built-in expressions that stay inside whole-stage code generation; the
only shuffle is the whole-row deduplication.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_COLUMN = "silver_processed_ts"

# Text accepted as a calendar date: 'YYYY-MM-DD', optionally followed by a
# ' HH:MM:SS' time of day from 00:00:00 to 23:59:59. \z is the very end: $
# would also accept a newline behind the date.
DATE_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def string_columns(df: DataFrame) -> list[str]:
    """Names of the top-level string columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lower-case every top-level column name in one projection."""
    return df.toDF(*[name.lower() for name in df.columns])


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL, NaN
    equals NaN). Works on streams too, where the seen rows live in state."""
    return df.dropDuplicates()


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn strings that are exactly '' into NULL; ' ' and others stay."""
    empty = F.lit("")
    return df.withColumns({c: F.nullif(F.col(c), empty) for c in string_columns(df)})


def parse_date_text(col: Column) -> Column:
    """'YYYY-MM-DD[ HH:MM:SS]' text to DATE; anything else (other layouts,
    invalid calendar dates, '', NULL) to NULL, never an error."""
    return F.when(
        col.rlike(DATE_TEXT_PATTERN),
        F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"),
    )


def parse_date_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Convert date text to DATE.

    By default every string column whose lower-cased name contains 'date'
    is converted; timestamps are left alone. ``columns`` overrides the
    name heuristic.
    """
    names = columns if columns is not None else [
        c for c in string_columns(df) if "date" in c.lower()
    ]
    return df.withColumns({c: parse_date_text(F.col(c)) for c in names})


def add_audit_timestamp(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add (or replace) the processing time; one value per query run."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return df.withColumn(AUDIT_COLUMN, stamp.cast("timestamp"))


def generic_clean(
    df: DataFrame,
    processed_at: Column | None = None,
    date_columns: list[str] | None = None,
    cluster_by: list[str] | None = None,
    keep_copies: bool = False,
) -> DataFrame:
    """The silver recipe: lower-case names, drop exact duplicates, '' to
    NULL, parse date text, stamp the processing time -- in that order, so
    rows differing only by '' versus NULL both survive deduplication.

    ``cluster_by`` hash-partitions rows by a join key before deduplicating:
    the deduplication then needs no shuffle of its own and a later join on
    that key reuses the partitioning, saving one full shuffle per side.
    Use it only for keys without hot values -- every row of one key lands
    in one task, which adaptive execution cannot split. By default rows are
    deduplicated on a hash of all columns, which spreads any hot key.

    ``keep_copies`` leaves exact duplicates in, and with them the shuffle out.
    Use it where copies cannot change the result, as for the latest row per key.
    """
    if cluster_by:
        df = df.repartition(*[F.col(c) for c in cluster_by])
    df = lowercase_names(df)
    if not keep_copies:
        df = dedupe_exact(df)
    df = empty_to_null(df)
    df = parse_date_columns(df, date_columns)
    return add_audit_timestamp(df, processed_at)


def cast_columns(df: DataFrame, cast_map: Mapping[str, T.DataType | str]) -> DataFrame:
    """Cast the mapped columns in place; names and positions are kept."""
    return df.select(
        *[
            F.col(c).cast(cast_map[c]).alias(c) if c in cast_map else F.col(c)
            for c in df.columns
        ]
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Per-column defaults for NULL (and NaN in floating columns); the
    value is cast to the column's type. Identity for no defaults."""
    if not defaults:
        return df
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.na.fill(dict(defaults))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from every string column.
    Tabs and other white space stay; all-space text becomes ''."""
    space = F.lit(" ")
    return df.withColumns({c: F.btrim(F.col(c), space) for c in string_columns(df)})
