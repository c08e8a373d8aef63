"""A trie of conversations: how much they share from their first turn on.

Each distinct sequence of first turns is a node. Totals over subtrees come from
a rollup in bands of ``HEIGHT`` levels: a node adds its values to its ancestors
within its band only. Then the tops of the bands, now with their band's totals,
form a trie that is ``HEIGHT`` times lower and is summed in the same way, and the
complete totals of the tops go to the nodes of the band above. So a row is never
copied more than ``HEIGHT`` times, and the number of steps grows with the
logarithm of the longest conversation.

Nodes are named by a running hash of their turns. Turns are sorted over all
tasks, so even one endless conversation is spread; where it continues in the
next task, the hash so far is handed over, one row a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.textbytes import WORD_PATTERN
from orderly.sources.scratch import Scratch

HEIGHT = 32
ID_BITS_PER_PIECE = 16

NODE = "struct<depth: long, a: long, b: long>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WRAP = (1 << 64) - 1


def _running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Place and running hashes of sorted turns, as far as this task sees."""
    task = TaskContext.get().partitionId()
    last, count, sums = None, 0, {"a": np.uint64(0), "b": np.uint64(0)}
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["conv_id"].to_numpy()
        begins = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        sizes = np.diff(np.r_[begins, len(ids)])
        place = np.arange(len(ids)) - np.repeat(begins, sizes)
        first = sizes[0] if ids[0] == last else 0  # rows that continue the batch before
        place[:first] += count
        weight = np.power(_BASE, place.astype(np.uint64))
        out = {"task": task, "conv_id": ids, "place": place, "n_words": batch["n_words"].to_numpy()}
        for name in sums:
            terms = batch[name].to_numpy().view(np.uint64) * weight
            total = np.cumsum(terms, dtype=np.uint64)
            total -= np.repeat(total[begins] - terms[begins], sizes)
            total[:first] += sums[name]
            out[name], out[f"up_{name}"] = total.view(np.int64), (total - terms).view(np.int64)
            sums[name] = total[-1]
        last, count = ids[-1], int(place[-1]) + 1
        yield pd.DataFrame(out)


def _handed_over(tasks: list) -> dict[int, tuple]:
    """For each task that continues a conversation, its id and what the tasks
    before saw of it: number of turns and both hashes."""
    handed, before = {}, None
    for row in sorted(tasks, key=lambda r: r.task):
        end = (row.last.conv_id, row.last.place + 1, row.last.a & _WRAP, row.last.b & _WRAP)
        if before and before[0] == row.first:
            handed[row.task] = before
            if end[0] == row.first:
                shift = pow(int(_BASE), before[1], 1 << 64)
                end = (end[0], before[1] + end[1], *((x + shift * y) & _WRAP for x, y in zip(before[2:], end[2:])))
        before = end
    return handed


def numbered_prefixes(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per turn: ``conv_id``, its ``node``, the node ``up`` before it,
    and ``n_words`` of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "a"]
    local = scratch.save(
        turns.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
            F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
            F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
        )
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "a", "b", "n_words")
        .mapInPandas(_running, "task int, conv_id long, place long, n_words long, a long, up_a long, b long, up_b long")
    )
    handed = _handed_over(local.groupBy("task").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place", "a", "b")).alias("last")
    ).collect())

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task in batch["task"].unique():
                if task not in handed:
                    continue
                conv_id, count, *sums = handed[task]
                rows = ((batch["task"] == task) & (batch["conv_id"] == conv_id)).to_numpy()
                shift = np.uint64(pow(int(_BASE), count, 1 << 64))
                batch.loc[rows, "place"] += count
                for name, before in zip("ab", sums):
                    for column in (name, f"up_{name}"):
                        values = batch[column].to_numpy().view(np.uint64)
                        batch[column] = np.where(rows, np.uint64(before) + shift * values, values).view(np.int64)
            yield batch

    whole = local.mapInPandas(complete, local.schema) if handed else local
    return whole.select(
        "conv_id", "n_words",
        F.struct((F.col("place") + 1).alias("depth"), "a", "b").alias("node"),
        F.struct(F.col("place").alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).alias("up"),
    )


def subtree_sums(nodes: DataFrame, rows: DataFrame, values: list[str], scratch: Scratch, height: int, step: int = 1) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree.

    ``nodes`` has ``node``, ``conv_id`` (any member) and the values, ``rows``
    every member's nodes; both have every ``step``-th level only.
    """
    depth = F.col("node.depth")
    band = F.floor(depth / (step * height)).alias("band")
    paths = rows.groupBy("conv_id", band).agg(F.sort_array(F.collect_list("node")).alias("path"))
    sums = [F.sum(v).alias(v) for v in values]
    placed = scratch.save(
        nodes.withColumn("band", band).join(paths, ["conv_id", "band"])
        .withColumn("path", F.slice("path", 1, (depth / step % height).cast("int") + 1))
    )
    within = scratch.save(placed.select(F.explode("path").alias("node"), *values).groupBy("node").agg(*sums))
    top = depth % (step * height) == 0
    if placed.where(top & (depth > 0)).isEmpty():
        return within
    tops = placed.where(top).select("node", "conv_id")
    complete = subtree_sums(tops.join(within, "node"), rows.where(top), values, scratch, height, step * height)
    above = rows.select("conv_id", (depth + step).alias("depth"), F.col("node").alias("up"))
    # Tops below one node are summed before they meet its path.
    below = (
        tops.withColumn("depth", depth).join(above, ["conv_id", "depth"]).join(complete, "node")
        .groupBy(F.col("up").alias("node")).agg(*sums)
        .join(placed.select("node", "path"), "node")
        .select(F.explode("path").alias("node"), *values)
    )
    return scratch.save(within.union(below).groupBy("node").agg(*sums))


def _digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids that end there, ascending, joined by
    commas. Ids are joined in pieces of bounded size, then hashed in a stream."""
    pieces = ends.groupBy("node", F.shiftright("conv_id", ID_BITS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(batch["depth"], batch["a"], batch["b"], batch["ids"]):
                if key == node:
                    digest.update(f",{ids}".encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "a", "b", "ends_sha256"])

    return (
        pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.*", "ids")
        .mapInPandas(run, "depth long, a long, b long, ends_sha256 string")
        .select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered
    by ``turn``, null first, equal ones by role and a hash of the text; a null
    role or text is empty; turns without ``conv_id`` are left out and repeated
    rows are repeated turns. ``conversations`` may name further ``conv_id``
    values, whose conversations have no turns.

    ``conv_id`` is the least member and ``parent_conv_id`` that of the node one
    turn shorter; ``n_convs`` counts members, ``n_children`` nodes one turn
    longer, ``n_leaves`` the childless nodes in the subtree. ``saved_tokens``
    sums over the subtree the words that members need not repeat: those of the
    last text, once for every member but one. ``ends_sha256`` is a digest of the
    members that end here. No conversations give no rows.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    found = numbered_prefixes(turns, scratch)
    ids = found.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    root = F.struct(*(F.lit(0).cast("long").alias(n) for n in ("depth", "a", "b")))
    rows = scratch.save(found.union(ids.distinct().select(
        "conv_id", F.lit(0).cast("long"), root, F.lit(None).cast(NODE)
    )))
    counted = scratch.save(rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("up").alias("up"), F.first("n_words").alias("n_words"),
    ))
    children = counted.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = scratch.save(counted.join(children, "node", "left").select(
        "node", "conv_id", "up", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"),
    ))
    values = ["n_leaves", "saved_tokens"]
    sums = subtree_sums(nodes.select("node", "conv_id", *values), rows, values, scratch, height)
    ends = _digests(rows.groupBy("conv_id").agg(F.max("node").alias("node")))
    parents = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop(*values).join(sums, "node").join(ends, "node", "left").join(parents, "up", "left")
        .select(
            "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", *values,
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
