"""A fixed-size filter for rows whose id may be in another table.

Joining a few ids to a table with long texts would shuffle every text. A
bitmap over hashed ids, never larger than 8 MB whatever the number of ids, is
broadcast first and drops most other rows where they are read. It lets some
extra rows through, so an exact join must follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def _slot(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SLOTS)) + 1


def possible_rows(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``column`` may be among ``ids`` (one column)."""
    slot = _slot(ids[ids.columns[0]])
    bitmaps = (
        ids.select(F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_bit"))
        .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    bit = F.bitmap_bit_position(_slot(F.col(column)))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(
        F.broadcast(bitmaps), (F.bitmap_bucket_number(_slot(F.col(column))) == F.col("_bucket")) & hit, "left_semi"
    )
