"""Relational operators against brute-force versions on built rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderly.operators.components import bipartite_components
from orderly.operators.dedupe import first_by_key, latest_by_key
from orderly.operators.hierarchy import walk_to_root
from orderly.operators.history import as_of_join, as_of_merge, next_in_key, scd2_history
from orderly.operators.ranking import global_row_number, ntile_of, ntile_scores
from orderly.operators.sketches import heavy_hitters


def ts(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def test_latest_by_key_null_lowest_and_ties(spark):
    df = spark.createDataFrame(
        [(1, None, "z"), (1, ts(1), "a"), (1, ts(1), "b"), (2, None, "x"), (2, None, None)],
        "k int, t timestamp, v string",
    )
    got = {r.k: (r.t, r.v) for r in latest_by_key(df, ["k"], ["t"]).collect()}
    assert got == {1: (ts(1), "b"), 2: (None, "x")}
    first = {r.k: (r.t, r.v) for r in first_by_key(df, ["k"], ["t"]).collect()}
    assert first == {1: (None, "z"), 2: (None, None)}


def test_scd2_late_and_replayed_batches(spark):
    schema = "k int, seq timestamp, v string"
    batch_a = [(1, ts(10), "a"), (1, ts(30), "c")]
    batch_b = [(1, ts(20), "b"), (1, ts(30), "d"), (1, None, "x")]
    rows = batch_a + batch_b + batch_b
    random.Random(7).shuffle(rows)
    hist = scd2_history(spark.createDataFrame(rows, schema), ["k"], "seq", ["v"])
    got = sorted((r.v, r.valid_from, r.valid_to, r.is_current) for r in hist.collect())
    assert got == [
        ("a", ts(10), ts(20), False),
        ("b", ts(20), ts(30), False),
        ("d", ts(30), None, True),
    ]


def test_next_in_key_matches_brute_force_across_buckets(spark):
    rng = random.Random(3)
    rows = set()
    for _ in range(600):
        # One hot key with most of the versions, spread over many days.
        k = 0 if rng.random() < 0.6 else rng.randint(1, 20)
        rows.add((k, ts(rng.randint(0, 200)) + dt.timedelta(minutes=rng.randint(0, 2000))))
    df = spark.createDataFrame(sorted(rows), "k int, seq timestamp")
    got = {(r.k, r.seq): r.nxt for r in next_in_key(df, ["k"], "seq", "nxt").collect()}
    by_key = defaultdict(list)
    for k, s in rows:
        by_key[k].append(s)
    expected = {}
    for k, seqs in by_key.items():
        seqs.sort()
        for i, s in enumerate(seqs):
            expected[(k, s)] = seqs[i + 1] if i + 1 < len(seqs) else None
    assert got == expected


def test_history_intervals_never_overlap(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 5), ts(rng.randint(0, 30)), rng.choice("abc")) for _ in range(200)]
    hist = scd2_history(spark.createDataFrame(rows, "k int, seq timestamp, v string"), ["k"], "seq", ["v"]).collect()
    per_key = defaultdict(list)
    for r in hist:
        per_key[r.k].append((r.valid_from, r.valid_to, r.is_current))
    for k, spans in per_key.items():
        spans.sort()
        assert sum(1 for s in spans if s[2]) == 1
        for (f1, t1, _), (f2, _, _) in zip(spans, spans[1:]):
            assert t1 == f2
        assert spans[-1][1] is None


def test_as_of_join_keeps_each_fact_once(spark):
    hist = spark.createDataFrame(
        [(1, ts(0), ts(10), "old"), (1, ts(10), None, "new"), (2, ts(5), None, "only")],
        "k int, valid_from timestamp, valid_to timestamp, v string",
    )
    facts = spark.createDataFrame(
        [(1, ts(3)), (1, ts(10)), (1, ts(50)), (2, ts(1)), (3, ts(4)), (None, ts(4))], "k int, t timestamp"
    )
    for join in (as_of_merge, as_of_join):
        got = sorted(
            (r.k if r.k is not None else -1, r.t, r.v)
            for r in join(facts, hist, "k", "t", "k", ["v"]).collect()
        )
        assert got == [
            (-1, ts(4), None), (1, ts(3), "old"), (1, ts(10), "new"), (1, ts(50), "new"),
            (2, ts(1), None), (3, ts(4), None),
        ]


def test_ntile_formula_matches_sql(spark):
    for total in [1, 2, 4, 5, 6, 7, 11, 23]:
        df = spark.range(1, total + 1).withColumnRenamed("id", "pos")
        mine = df.select("pos", ntile_of(F.col("pos"), F.lit(total), 5).alias("g"))
        sql = df.selectExpr("pos", "ntile(5) OVER (ORDER BY pos) AS g")
        assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, sql.collect()))


def test_global_row_number_over_many_partitions(spark):
    rng = random.Random(5)
    values = [(i, rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(values, "id int, v int").repartition(7)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id")], "pos").collect()
    expected = {vid: i + 1 for i, (vid, _) in enumerate(sorted(values, key=lambda r: (-r[1], r[0])))}
    assert {r.id: r.pos for r in ranked} == expected
    assert {r.pos_total for r in ranked} == {500}
    scored = ntile_scores(df, [F.col("v"), F.col("id")], 5, "q").collect()
    assert Counter(r.q for r in scored) == {1: 100, 2: 100, 3: 100, 4: 100, 5: 100}


def test_walk_to_root_odd_trees(spark):
    edges = spark.createDataFrame(
        [
            (1, None), (2, 1), (3, 2), (4, 3), (5, 4),  # a chain
            (6, 99),  # unknown parent
            (7, 8), (8, 7),  # a cycle
            (9, 1), (9, 2),  # two parents
            (10, 9),  # below the ambiguous node
            (11, None), (11, None),  # repeated root row
        ],
        "id int, parent int",
    )
    got = {r.id: (r.root_id, r.depth, r.id_path) for r in walk_to_root(edges, "id", "parent").collect()}
    assert got[1] == (1, 0, "1")
    assert got[5] == (1, 4, "1/2/3/4/5")
    assert got[11] == (11, 0, "11")
    for bad in (6, 7, 8, 9, 10):
        assert got[bad] == (None, None, None)


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_right = defaultdict(list)
    for left, right in pairs:
        find(("l", left))
        by_right[right].append(left)
    for lefts in by_right.values():
        for other in lefts[1:]:
            a, b = find(("l", lefts[0])), find(("l", other))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for left, _ in pairs:
        groups[find(("l", left))].append(left)
    out = {}
    for members in groups.values():
        m = set(members)
        for x in m:
            out[x] = (min(m), len(m))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(9)
    pairs = [(c, rng.randint(0, 260)) for c in range(300)] + [(c, 1000) for c in range(0, 300, 37)]
    pairs += [(rng.randint(0, 299), rng.randint(0, 260)) for _ in range(60)]
    # A long chain: customer i shares an address with customer i + 1.
    pairs += [(500 + i, 2000 + i) for i in range(40)] + [(501 + i, 2000 + i) for i in range(40)]
    df = spark.createDataFrame(pairs, "customerid int, addressid int")
    got = {r.customerid: (r.component, r.component_size)
           for r in bipartite_components(df, "customerid", "addressid").collect()}
    assert got == brute_components(pairs)


def test_components_of_a_long_descending_chain(spark):
    n = 400
    pairs = [(n - i, i) for i in range(n)] + [(n - i - 1, i) for i in range(n - 1)]
    df = spark.createDataFrame(pairs, "customerid int, addressid int")
    found = bipartite_components(df, "customerid", "addressid").collect()
    assert {(r.component, r.component_size) for r in found} == {(1, n)}


def test_heavy_hitters_guarantees(spark):
    rng = random.Random(1)
    values = [703] * 3000 + [rng.choice([1, 2, 3]) for _ in range(800)]
    values += [rng.randint(10, 5000) for _ in range(6000)] + [42] * 80
    df = spark.createDataFrame([(v,) for v in values], "productid long").repartition(6)
    n = len(values)
    exact = Counter(values)
    got = {r.productid: r.approx_lines for r in heavy_hitters(df, "productid", 0.01, 0.005, "approx_lines").collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - exact[v]) <= 0.005 * n


def test_as_of_join_matches_brute_force_with_hot_key(spark):
    rng = random.Random(21)
    versions = {}
    for k in range(6):
        # Key 0 is hot: many versions spread over many days.
        n = 120 if k == 0 else rng.randint(1, 4)
        starts = sorted({ts(rng.randint(0, 90)) + dt.timedelta(hours=rng.randint(0, 23)) for _ in range(n)})
        versions[k] = [(s, starts[i + 1] if i + 1 < len(starts) else None, f"v{k}-{i}") for i, s in enumerate(starts)]
    hist_rows = [(k, vf, vt, name) for k, vs in versions.items() for vf, vt, name in vs]
    hist = spark.createDataFrame(hist_rows, "k int, valid_from timestamp, valid_to timestamp, v string")
    fact_rows = []
    for i in range(800):
        k = 0 if rng.random() < 0.5 else rng.choice([1, 2, 3, 4, 5, 9, None])
        when = ts(rng.randint(-5, 95)) + dt.timedelta(hours=rng.randint(0, 23))
        fact_rows.append((i, k, when))
    fact_rows.append((900, 0, versions[0][3][0]))  # exactly at a version start
    facts = spark.createDataFrame(fact_rows, "id int, k int, t timestamp")

    def expected(k, when):
        for vf, vt, name in versions.get(k, []):
            if vf <= when and (vt is None or when < vt):
                return name
        return None

    want = {i: expected(k, when) for i, k, when in fact_rows}
    for join in (as_of_join, as_of_merge):
        got = {r.id: r.v for r in join(facts, hist, "k", "t", "k", ["v"]).collect()}
        assert got == want, join.__name__
