"""Walking parent links of a tree stored as (id, parent) rows.

Pointer doubling: every round joins each node's frontier to the frontier's
own state, so the covered chain length doubles and a tree of depth d needs
about log2(d) joins. A node with several parents, an ancestor that does not
exist, or a cycle gets no root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.session import shared_dir

OPEN, ROOT, BAD = "open", "root", "bad"


def walk_to_root(edges: DataFrame, id_col: str, parent_col: str, separator: str = "/") -> DataFrame:
    """One row per id: ``root_id``, ``depth`` (0 at a root) and ``id_path``
    (ids from the root down to the node joined by ``separator``); all NULL
    when the root cannot be reached unambiguously."""
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).distinct()
    nodes = pairs.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_parents"), F.max("parent").alias("parent")
    )
    state = nodes.select(
        "id",
        F.col("id").alias("top"),
        F.col("parent").alias("nxt"),
        F.col("id").cast("string").alias("path"),
        F.lit(0).alias("hops"),
        F.when(F.col("n_parents") > 1, F.lit(BAD))
        .when(F.col("parent").isNull(), F.lit(ROOT))
        .otherwise(F.lit(OPEN))
        .alias("status"),
    ).checkpoint(eager=True)

    n_nodes = state.count()
    rounds = max(1, math.ceil(math.log2(n_nodes + 1)) + 1)
    for _ in range(rounds):
        up = state.select(
            F.col("id").alias("u_id"),
            F.col("top").alias("u_top"),
            F.col("nxt").alias("u_nxt"),
            F.col("path").alias("u_path"),
            F.col("hops").alias("u_hops"),
            F.col("status").alias("u_status"),
        )
        moving = F.col("status") == OPEN
        joined = state.join(up, (F.col("nxt") == F.col("u_id")) & moving, "left")
        found = F.col("u_id").isNotNull()
        state = joined.select(
            "id",
            F.when(moving & found, F.col("u_top")).otherwise(F.col("top")).alias("top"),
            F.when(moving & found, F.col("u_nxt")).otherwise(F.col("nxt")).alias("nxt"),
            F.when(moving & found, F.concat_ws(separator, "u_path", "path"))
            .otherwise(F.col("path"))
            .alias("path"),
            F.when(moving & found, F.col("hops") + F.col("u_hops") + 1)
            .otherwise(F.col("hops"))
            .alias("hops"),
            F.when(moving & ~found, F.lit(BAD))
            .when(moving, F.col("u_status"))
            .otherwise(F.col("status"))
            .alias("status"),
        ).checkpoint(eager=True)

    ok = F.col("status") == ROOT  # still open after all rounds: a cycle
    return state.select(
        F.col("id").alias(id_col),
        F.when(ok, F.col("top")).alias("root_id"),
        F.when(ok, F.col("hops")).cast("int").alias("depth"),
        F.when(ok, F.col("path")).alias("id_path"),
    )
