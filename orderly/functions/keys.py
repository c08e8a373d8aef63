"""Deterministic surrogate keys and hashing of personal fields.

Keys and masks are SHA-256 digests as 64 lower-case hex digits. Numbers are
hashed through their decimal text so that equal ids give equal keys across
engines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator between the parts of a composite key.
COMPOSITE_SEPARATOR = "||"


def sha256_text(col: Column) -> Column:
    """SHA-256 hex of a value's text; NULL stays NULL."""
    return F.sha2(col.cast("string"), 256)


def mask_pii(df: DataFrame, columns: Sequence[str], salt: str | None = None) -> DataFrame:
    """Replace each listed column by the SHA-256 of (salt ||) its text.

    NULL stays NULL. Without a salt equal texts give equal digests, which
    can be enumerated for short values such as phone numbers; pass a salt
    for anything exposed beyond silver.
    """
    def digest(c: str) -> Column:
        text = F.col(c).cast("string")
        if salt is not None:
            text = F.concat(F.lit(salt), text)
        return F.sha2(text, 256)

    return df.withColumns({c: digest(c) for c in columns})


def surrogate_key(df: DataFrame, natural_key: str, name: str) -> DataFrame:
    """SHA-256 of one natural key as text; a NULL key gives a NULL key."""
    return df.withColumn(name, sha256_text(F.col(natural_key)))


def composite_key(columns: Sequence[str]) -> Column:
    """SHA-256 of the parts as text joined by '||'; NULL parts are skipped
    with their separator, so (NULL, 1) and (1, NULL) collide and an
    all-NULL key hashes the empty string. Never assume uniqueness."""
    return F.sha2(
        F.concat_ws(COMPOSITE_SEPARATOR, *[F.col(c).cast("string") for c in columns]), 256
    )


def composite_surrogate_key(df: DataFrame, natural_keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = ``composite_key(natural_keys)``."""
    return df.withColumn(name, composite_key(natural_keys))
