"""Near-duplicate embeddings by dual traversal of cover trees.

On unit vectors a cosine of at least t is a distance of at most
sqrt(2 - 2t), so triangle bounds apply. Every block of vectors gets a cover
tree: levels of centres with halving radii, each vector within the radius of
its centre. Two trees are walked together from the top. A pair of nodes is
dropped when its centres are farther apart than both covering radii and the
threshold together; what remains at the bottom is compared exactly, in double
precision.

Blocks have a bounded number of vectors, and each pair of blocks is a group of
its own. A group returns no pairs: only how many links each vector has, and
links that connect what the pair of blocks connects (a spanning forest). Equal
vectors collapse into one beforehand.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.tables import read_table
from orderly.llm.vectors import matrix, usable_vectors
from orderly.operators.components import connected_components
from orderly.sources.scratch import Scratch

THRESHOLD = 0.95
BLOCK_VECTORS = 8192
RADII = (1.0, 0.5, 0.25)
ROWS_AT_A_TIME = 512
# Above this share of surviving node pairs, the next level is compared as one
# matrix; below it, node by node.
DENSE = 0.05


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres (row numbers) more than ``radius`` apart, and each point's
    centre, which lies within ``radius``."""
    owner = np.full(len(points), -1)
    open_rows = np.arange(len(points))
    centres: list[int] = []
    while len(open_rows):
        part = open_rows[:ROWS_AT_A_TIME]
        near = distances(points[part], points[part]) <= radius
        free = np.ones(len(part), dtype=bool)
        chosen = []
        for i in range(len(part)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i]
        new = part[chosen]
        for start in range(0, len(open_rows), ROWS_AT_A_TIME):
            rows = open_rows[start : start + ROWS_AT_A_TIME]
            far = distances(points[rows], points[new])
            best = far.argmin(axis=1)
            inside = far[np.arange(len(rows)), best] <= radius
            owner[rows[inside]] = new[best[inside]]
        owner[new] = new
        centres += new.tolist()
        open_rows = open_rows[owner[open_rows] < 0]
    return np.array(centres, dtype=int), owner


def unit_rows(points: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest entry first keeps very
    large and very small vectors finite."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def tree_paths(points: np.ndarray) -> np.ndarray:
    """For every point, its centre on each level from the widest radius down,
    as row numbers. A level covers the centres of the level below it, so a
    node's points lie within the sum of the radii down from it."""
    paths = []
    members, centre = np.arange(len(points)), np.arange(len(points))
    for radius in reversed(RADII):
        centres, owner = cover(points[members], radius)
        parent = np.empty(len(points), dtype=int)
        parent[members] = members[owner]
        centre = parent[centre]
        paths.append(centre)
        members = members[np.sort(centres)]
    return np.stack(paths[::-1], axis=1)


class CoverTree:
    """Points ordered so that every node of every level is a range of rows.
    A level holds its nodes' centres, covering radii and bounds; the last one
    has every point as a node of radius 0."""

    def __init__(self, points: np.ndarray, paths: np.ndarray):
        paths = np.hstack([paths, np.arange(len(points))[:, None]])
        self.order = np.lexsort(paths.T[::-1])
        self.points = points[self.order]
        self.levels = []
        for path in paths[self.order].T:
            starts = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))
            bounds = np.append(starts, len(path))
            centres = points[path[starts]]
            own = np.repeat(np.arange(len(starts)), np.diff(bounds))
            cosines = np.einsum("ij,ij->i", self.points, centres[own])
            radii = np.maximum.reduceat(np.sqrt(np.maximum(2 - 2 * cosines, 0)), starts)
            self.levels.append((centres, radii, bounds))

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Nodes of the next level below ``nodes``."""
        bounds, below = self.levels[level][2], self.levels[level + 1][2]
        first = np.searchsorted(below, bounds[nodes])
        last = np.searchsorted(below, bounds[nodes + 1])
        return np.concatenate([np.arange(a, b) for a, b in zip(first, last)])


def linked_rows(a: CoverTree, b: CoverTree, threshold: float):
    """Walk both trees together; yield ``(i, j)`` arrays of rows of ``a`` and
    ``b`` with a cosine of at least ``threshold``, each pair once."""
    reach = math.sqrt(2 - 2 * threshold) + 1e-7
    last = len(a.levels) - 1
    stack = [(0, np.arange(len(a.levels[0][1])), np.arange(len(b.levels[0][1])))]
    while stack:
        level, rows, cols = stack.pop()
        (ca, ra, _), (cb, rb, _) = a.levels[level], b.levels[level]
        if level == last:
            for start in range(0, len(rows), ROWS_AT_A_TIME):
                part = rows[start : start + ROWS_AT_A_TIME]
                i, j = np.nonzero(a.points[part] @ b.points[cols].T >= threshold)
                if len(i):
                    yield part[i], cols[j]
            continue
        alive = np.concatenate([
            distances(ca[part], cb[cols]) <= ra[part, None] + rb[cols] + reach
            for part in np.array_split(rows, len(rows) // ROWS_AT_A_TIME + 1)
        ])
        if alive.mean() > DENSE:
            kept_rows, kept_cols = rows[alive.any(axis=1)], cols[alive.any(axis=0)]
            stack.append((level + 1, a.children(level, kept_rows), b.children(level, kept_cols)))
            continue
        for i in np.flatnonzero(alive.any(axis=1)):
            stack.append((level + 1, a.children(level, rows[i : i + 1]), b.children(level, cols[alive[i]])))


def merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of ``i`` and ``j``; ``root`` maps nodes to the least
    node of their group."""
    while True:
        a, b = root[i], root[j]
        open_links = a != b
        if not open_links.any():
            return root
        i, j, a, b = i[open_links], j[open_links], a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]


def _grow_trees(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(path=list(tree_paths(unit_rows(matrix(pdf["vector"]))).astype(np.int32)))


def _compare_blocks(threshold: float):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        sides = []
        for block in sorted({first, second}):
            part = pdf[pdf["block"] == block].sort_values("row")
            if not len(part):
                return pd.DataFrame({"id": [], "links": [], "hub": []}).astype("int64")
            tree = CoverTree(unit_rows(matrix(part["vector"])), np.vstack(part["path"]))
            sides.append((tree, part["id"].to_numpy()[tree.order], part["copies"].to_numpy()[tree.order]))
        (a, a_ids, a_copies), (b, b_ids, b_copies) = sides[0], sides[-1]
        ids, shift = (a_ids, 0) if first == second else (np.concatenate([a_ids, b_ids]), len(a_ids))
        links = np.zeros(len(ids), dtype=np.int64)
        root = np.arange(len(ids))
        for i, j in linked_rows(a, b, threshold):
            if first == second:
                i, j = i[i != j], j[i != j]
            else:
                np.add.at(links, j + shift, a_copies[i])
            np.add.at(links, i, b_copies[j])
            root = merge(root, i, j + shift)
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "hub": ids[root[found]]})

    return run


def similar_vectors(rows: DataFrame, threshold: float = THRESHOLD, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """For every row of ``rows`` (vec_id, embedding): ``n_links`` (other rows
    with a cosine of at least ``threshold``), ``component_id`` (the least
    vec_id that links reach) and ``kept`` (whether it is that one).

    Vectors that are null, zero or hold null or non-finite numbers link with
    nothing, nor do vectors of different lengths. A row without an id is kept.
    Every row is returned; repeated ones count as one vector, and the links of
    different vectors under one id add up.
    """
    scratch = Scratch(rows.sparkSession, "vectors")
    keyed = usable_vectors(rows).withColumn(
        "key", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    )
    # Rows repeated under one id are one vector.
    single = keyed.groupBy("key", "id").agg(F.first("vector").alias("vector"))
    classes = scratch.save(single.groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")
    ))
    blocks = classes.count() // block_vectors + 1
    dealt = classes.select(
        "id", "copies", "vector", F.size("vector").alias("dim"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("row"),
    )
    schema = "id long, copies long, vector array<float>, dim int, block long, row int, path array<int>"

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return _grow_trees(pdf.assign(row=np.arange(len(pdf))))

    trees = scratch.save(dealt.groupBy("dim", "block").applyInPandas(grow, schema))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    found = scratch.save(
        trees.withColumn("other", other)
        .groupBy("dim", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        .applyInPandas(_compare_blocks(threshold), "id long, links long, hub long")
    )
    copies = keyed.select("id", "key").distinct().join(
        classes.select("key", F.col("id").alias("hub"), "copies"), "key"
    ).select("id", "hub", "copies")
    groups = connected_components(found.select("id", "hub").union(copies.select("id", "hub")), "id", "hub")
    links = copies.join(
        found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "hub"), "hub", "left"
    ).groupBy(F.col("id").alias("_id")).agg(F.sum(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return (
        rows.select("vec_id")
        .join(links, F.col("vec_id") == F.col("_id"), "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(read_table(spark, source_dir, "embeddings"))
