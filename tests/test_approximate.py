"""Approximate reports checked against exact answers computed in the test."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderly.jobs import batch
from orderly.jobs.model import SalesModel
from orderly.functions.dates import utc_date, utc_month

from conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_distinct_customers_within_bounds(spark, folder):
    path = data_dir(folder)
    headers = SalesModel(spark, path).clean("orderheader").where(F.col("customerid").isNotNull())
    exact = {
        r.d: r.n
        for r in headers.groupBy(utc_date(F.col("orderdate")).alias("d"))
        .agg(F.count_distinct("customerid").alias("n"))
        .collect()
    }
    got = {r.order_day: r.approx_customers for r in batch.approx_daily_distinct_customers(spark, path).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 1:
            assert got[day] == n
        assert abs(got[day] - n) <= 0.2 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_percentiles_are_real_values_near_the_rank(spark, folder):
    path = data_dir(folder)
    latest = SalesModel(spark, path).latest_headers
    per_month = defaultdict(list)
    for r in latest.select(utc_month(F.col("orderdate")).alias("m"), F.col("totaldue").cast("double").alias("v")).collect():
        per_month[r.m].append(r.v)
    got = batch.approx_order_value_percentiles(spark, path).collect()
    assert {r.order_month for r in got} == set(per_month)
    for r in got:
        values = sorted(per_month[r.order_month])
        n = len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = max(1, -(-p * n // 1))  # exact rank, 1-based
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            distance = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            assert distance <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_on_order_lines(spark, folder):
    path = data_dir(folder)
    ids = [r.productid for r in SalesModel(spark, path).clean("orderdetail").select("productid").collect()
           if r.productid is not None]
    n = len(ids)
    exact = Counter(ids)
    got = {r.productid: r.approx_lines for r in batch.approx_product_heavy_hitters(spark, path).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.005 * n
