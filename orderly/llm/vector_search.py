"""Nearest neighbours among embeddings through balanced posting lists.

Vectors are filed in lists around centroids. A vector near the border between
clusters is filed in several lists. A query walks a graph of the centroids in
memory to find the closest ones, and searches every list whose centroid is
not much farther than the closest (a bound on the ratio of distances): few
lists where clusters are clear, many where they are not.

Nearness is the inner product. With one added coordinate that gives all
vectors the same length, the greatest inner product becomes the least
distance, so the same centroids serve.

Each query searches its closest list first. Its last result there is a bound: other
lists return only vectors that are at least as near, so results do not grow with
the number of lists.

Centroids are fitted on a bounded sample (``SAMPLE_VECTORS``); every vector is
indexed. Long lists are cut into parts of bounded size, as are the queries of
a list, and each combination is a group of its own.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.llm.tables import read_table
from orderly.llm.vectors import matrix, usable_vectors
from orderly.sources.scratch import Scratch

NEIGHBOURS = 20
QUERY_STEP = 20
SAMPLE_VECTORS = 16_384
MAX_CENTROIDS = 2048
ROUNDS = 8
COPIES = 4
BORDER_RATIO = 1.05
SEARCH_RATIO = 1.12
LEAST_LISTS = 8
PART_VECTORS = 8192
PART_QUERIES = 4096
GRAPH_LINKS = 16

RESULT = "query_id long, vec_id long, score double"


def lift(points: np.ndarray, longest: float) -> np.ndarray:
    """Add the coordinate that brings every vector to length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", points, points), 0))
    return np.hstack([points, rest[:, None]])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def balanced_centroids(points: np.ndarray, count: int, seed: int = 5) -> np.ndarray:
    """K-means whose distances carry a penalty for full clusters."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    load = np.zeros(len(centres))
    for _ in range(ROUNDS):
        far = squared_distances(points, centres)
        owner = (far + far.mean() * 0.1 * load).argmin(axis=1)
        sizes = np.bincount(owner, minlength=len(centres))
        load = sizes / max(sizes.mean(), 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class CentroidGraph:
    """Centroids linked to their nearest ones, searched best first."""

    def __init__(self, centres: np.ndarray, links: int = GRAPH_LINKS):
        self.centres = centres
        far = squared_distances(centres, centres)
        near = np.argsort(far, axis=1, kind="stable")[:, 1 : links + 1]
        linked = [set(row.tolist()) for row in near]
        for i, row in enumerate(near.tolist()):
            for j in row:
                linked[j].add(i)
        # A chain through all centroids keeps the graph connected.
        for i in range(1, len(centres)):
            linked[i].add(i - 1)
            linked[i - 1].add(i)
        self.links = [np.array(sorted(s - {i}), dtype=int) for i, s in enumerate(linked)]

    def within(self, point: np.ndarray, ratio: float) -> list[int]:
        """Centroids no farther than ``ratio`` times the closest one found,
        but at least ``LEAST_LISTS``; the closest first."""
        def far(nodes: np.ndarray) -> np.ndarray:
            gap = self.centres[nodes] - point
            return np.sqrt(np.einsum("ij,ij->i", gap, gap))

        first = float(far(np.array([0]))[0])
        seen = np.zeros(len(self.centres), dtype=bool)
        seen[0] = True
        found, best = [(first, 0)], first
        queue = [(first, 0)]
        while queue:
            distance, node = heapq.heappop(queue)
            # Slack lets the walk leave a dead end and start far away.
            if distance > best * ratio * 1.1 and len(found) > 4 * GRAPH_LINKS:
                break
            new = self.links[node][~seen[self.links[node]]]
            if len(new):
                seen[new] = True
                for d, n in zip(far(new).tolist(), new.tolist()):
                    heapq.heappush(queue, (d, n))
                    found.append((d, n))
                    best = min(best, d)
        return [n for i, (d, n) in enumerate(sorted(found)) if d <= best * ratio or i < LEAST_LISTS]


def fit_centroids(vectors: DataFrame, total: int, longest: float) -> np.ndarray:
    """Centroids from the ``SAMPLE_VECTORS`` rows that come first in a hashed
    order. Their number grows with the square root of the table's, as does the
    length of a list."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()
    count = min(math.ceil(math.sqrt(total) / 2), MAX_CENTROIDS)
    return balanced_centroids(lift(matrix(sample["vector"]), longest), count)


def _filed(vectors: DataFrame, graph_of, ratio: float, copies: int | None, longest: float) -> DataFrame:
    """One row per vector and list; ``first`` marks a query's closest list."""

    def run(batches):
        graph = graph_of()
        for batch in batches:
            if not len(batch):
                continue
            points = matrix(batch["vector"])
            if copies:
                far = np.sqrt(squared_distances(lift(points, longest), graph.centres))
                near = np.argsort(far, axis=1, kind="stable")[:, :copies]
                close = np.take_along_axis(far, near, axis=1)
                rows, place = np.nonzero(close <= close[:, :1] * ratio)
                lists, first = near[rows, place], place == 0
            else:
                flat = np.hstack([points, np.zeros((len(points), 1))])
                # Only a query's direction matters; bring it to the common length.
                flat *= longest / np.linalg.norm(flat, axis=1, keepdims=True)
                found = [graph.within(p, ratio) for p in flat]
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                lists, first = np.concatenate(found), np.concatenate([np.arange(len(f)) == 0 for f in found])
            yield batch.iloc[rows].assign(list=lists.astype(np.int32), first=first)

    return vectors.mapInPandas(run, "id long, vector array<float>, list int, first boolean")


def _parts(filed: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Deal long lists into parts; also the number of parts per list (at most
    ``MAX_CENTROIDS`` rows)."""
    counts = filed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"))
    dealt = filed.join(F.broadcast(counts), "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    return dealt.drop("parts"), counts


def _best(left: pd.DataFrame, right: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The ``neighbours`` best rows of ``right`` for each row of ``left``, as far
    as they reach its ``bound``. Rows repeated under one id count once."""
    owners, found, values = [], [], []
    left, right = left.drop_duplicates("id"), right.drop_duplicates("id")
    if len(left) and len(right):
        queries, points, ids = matrix(left["vector"]), matrix(right["vector"]), right["id"].to_numpy()
        for start in range(0, len(queries), 256):
            scores = queries[start : start + 256] @ points.T
            part = left.iloc[start : start + 256]
            for own, bound, query, row in zip(part["id"], part["bound"], queries[start : start + 256], scores):
                row[ids == own] = -np.inf
                kept = np.arange(len(ids))
                cut = max(bound, np.partition(row, -neighbours)[-neighbours] if len(ids) > neighbours else -np.inf)
                if cut > -np.inf:
                    kept = np.flatnonzero(row >= cut - 1e-9 * max(1.0, abs(cut)))
                kept = kept[ids[kept] != own]
                # The same sum for equal vectors, whatever their place.
                exact = (points[kept] * query).sum(axis=1)
                first = np.lexsort((ids[kept], -exact))[:neighbours]
                owners.append(np.full(len(first), own))
                found.append(ids[kept[first]])
                values.append(exact[first])
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return pd.DataFrame({
        "query_id": np.concatenate(owners), "vec_id": np.concatenate(found), "score": np.concatenate(values)
    })


def _search(queries: DataFrame, filed: DataFrame, neighbours: int) -> DataFrame:
    """The best rows of ``filed`` for every row of ``queries`` in its list."""
    points, point_parts = _parts(filed.select("list", "id", "vector"), PART_VECTORS)
    asked, query_parts = _parts(queries.select("list", "id", "vector", "bound"), PART_QUERIES)

    def against(side: DataFrame, own: str, others: DataFrame, other: str):
        """Repeat every row for each part of the other side's list."""
        return side.join(F.broadcast(others), "list").withColumnRenamed("part", own).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        ).drop("parts").groupBy("list", "query_part", "point_part")

    left = against(asked, "query_part", point_parts, "point_part")
    right = against(points, "point_part", query_parts, "query_part")
    return left.cogroup(right).applyInPandas(lambda a, b: _best(a, b, neighbours), RESULT)


def nearest(rows: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS, search_ratio: float = SEARCH_RATIO) -> DataFrame:
    """For every row of ``rows`` (vec_id, embedding) with ``is_query``, the
    ``neighbours`` other rows found with the largest inner product:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller vec_id.

    Vectors that are null, zero or hold null or non-finite numbers take no
    part. All others must have the same length. Without candidates a query has
    no rows. Rows repeated under one id are one vector.
    """
    scratch = Scratch(rows.sparkSession, "vector-search")
    vectors = scratch.save(usable_vectors(rows))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    total, longest = vectors.agg(F.count(F.lit(1)), F.sqrt(F.max(squares))).first()
    if not total:
        found = rows.sparkSession.createDataFrame([], RESULT)
    else:
        centres = fit_centroids(vectors, total, longest)

        def graph_of() -> CentroidGraph:
            return CentroidGraph(centres)

        asked = usable_vectors(rows.where(is_query))
        filed = scratch.save(_filed(vectors, graph_of, BORDER_RATIO, COPIES, longest))
        queries = scratch.save(_filed(asked, graph_of, search_ratio, None, longest))
        nearby = queries.where("first").withColumn("bound", F.lit(float("-inf")))
        first = scratch.save(_search(nearby, filed, neighbours))
        bounds = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("last"))
        bound = F.when(F.col("found") >= neighbours, F.col("last")).otherwise(float("-inf"))
        others = queries.where("not first").join(bounds, F.col("id") == F.col("query_id"), "left")
        found = scratch.save(first.union(_search(others.withColumn("bound", bound), filed, neighbours)))
        # A query whose lists hold too few vectors searches all of them.
        enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= neighbours)
        short = scratch.save(asked.join(enough, F.col("id") == F.col("query_id"), "left_anti"))
        if not short.isEmpty():
            everywhere = short.withColumn("bound", F.lit(float("-inf"))).withColumn(
                "list", F.explode(F.sequence(F.lit(0), F.lit(len(centres) - 1)))
            )
            found = found.union(_search(everywhere, filed, neighbours))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    return nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
