"""Embedding operators against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from orderly.llm import vector_dedup, vector_search

ODD = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]


def vectors(spark, points):
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(len(points) + i, p) for i, p in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def clustered(seed, n, dim=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))
    points = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, dim)) * rng.choice([0.05, 0.3, 1.0], n)[:, None]
    points[-20:] = points[0]
    return points.astype(np.float32).astype(float)


def test_groups_and_link_counts_match_brute_force(spark):
    points = clustered(1, 700)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(points))
    while True:
        least = np.minimum(group, np.where(near, group, len(points)).min(axis=1))
        if (least == group).all():
            break
        group = least
    found = {r.vec_id: r for r in vector_dedup.similar_vectors(vectors(spark, points), block_vectors=200).collect()}
    assert len(found) == len(points) + len(ODD)
    assert [found[i].n_links for i in range(len(points))] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(points))] == group.tolist()
    assert all(found[len(points) + i].n_links == 0 and found[len(points) + i].kept for i in range(len(ODD)))


def test_recall_with_many_lists(spark):
    points = clustered(2, 10_500, dim=64)
    assert math.sqrt(len(points)) / 2 > 50  # number of lists
    found = vector_search.nearest(vectors(spark, points), F.col("vec_id") % 50 == 0).collect()
    lists = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, len(points), 50):
        scores = (points * points[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(points)), -scores))[:20]) & set(lists[q]))
        assert len(lists[q]) == 20
    assert hits / (20 * len(lists)) >= 0.9, hits / (20 * len(lists))


def test_repeated_rows_are_one_vector(spark):
    rows = vectors(spark, clustered(3, 60))
    again = rows.union(rows.where("vec_id < 3")).union(rows.where("vec_id = 1"))
    one, other = (
        sorted(map(tuple, vector_search.nearest(df, F.col("vec_id") < 10).collect())) for df in (rows, again)
    )
    assert len(one) == len(other) == 200
    assert len({r[:1] + r[2:3] for r in other}) == 200
    one, other = (vector_dedup.similar_vectors(df).collect() for df in (rows, again))
    assert len(other) == len(one) + 4 and set(one) == set(other)
    assert vector_dedup.similar_vectors(rows.where("false")).count() == 0


def test_few_or_no_candidates(spark):
    assert vector_search.nearest(vectors(spark, []), F.lit(True)).count() == 0
    few = vector_search.nearest(vectors(spark, [[1.0] * 8, [1.0] * 8, [2.0] * 8]), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in few] == [(1, 2, 16.0), (2, 1, 8.0)]
