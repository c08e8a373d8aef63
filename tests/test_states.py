"""Deleted source rows, published changes and distinct counts. Rows are made up."""

import datetime as dt
import random
import uuid
from collections import defaultdict

import pytest

from orderly.operators.history import close_deleted
from orderly.plans import distinct_counts
from orderly.session import shared_dir
from orderly.sources.publish import PublishedTable, table_changes
from orderly.sources.storage import LoadStore

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def store(spark):
    return LoadStore(spark, f"{shared_dir(spark)}/tests-{uuid.uuid4().hex[:8]}")


def test_a_customer_who_came_back_stays_current(spark):
    schema = "customerid bigint, valid_from timestamp, valid_to timestamp, is_current boolean"
    history = spark.createDataFrame([(1, DAY + dt.timedelta(9), None, True)], schema)
    deleted = spark.createDataFrame([(1, DAY)], "customerid bigint, deleted_at timestamp")
    assert close_deleted(history, deleted, "customerid").collect() == history.collect()


def test_published_copy_follows_every_refresh(spark, store):
    rng = random.Random(5)
    table = PublishedTable(store, "mart", "id")
    schema = "id bigint, a string, b double"
    old = spark.createDataFrame([], schema)
    for _ in range(4):
        rows = [(i, rng.choice(["x", "", None]), rng.choice([None, float("nan"), 1.0])) for i in range(30) if rng.random() < 0.7]
        new = spark.createDataFrame(rows, schema)
        changes = {r.id: r for r in table.publish(new).collect()}
        before, after = ({r.id: repr(r) for r in df.collect()} for df in (old, new))
        assert {i: r.change for i, r in changes.items()} == {
            i: "insert" if i not in before else "delete" if i not in after else "update"
            for i in before | after if before.get(i) != after.get(i)
        }
        assert {r.id: repr(r) for r in table.read().collect()} == after
        loads = store.names("mart")
        assert table.publish(new).count() == 0 and store.names("mart") == loads
        old = new
    assert table_changes(old, old, "id").count() == 0


def test_distinct_counts_come_from_summaries_within_their_error(spark):
    rng = random.Random(6)
    start = dt.date(2024, 1, 1)
    rows = []
    for order in range(30_000):
        customer = int(rng.random() ** 2 * 12_000) if rng.random() < 0.99 else None
        rows += [(order, customer, start + dt.timedelta(rng.randrange(90)), rng.choice([None, "A", "A", "a"]))] * rng.randint(1, 2)
    lines = spark.createDataFrame(rows, "salesorderid bigint, customerid bigint, order_day date, ship_countryregion string")
    orders, customers = defaultdict(set), defaultdict(set)
    for order, customer, day, region in rows:
        for key in ((day.month, False, region), (day.month, True, None)):
            orders[key].add(order)
            customers[key] |= {customer} - {None}
    summaries = distinct_counts.daily_summaries(lines)
    assert summaries.count() == 90 * 3
    found = distinct_counts.monthly_distinct_counts(summaries).collect()
    assert len(found) == len(orders) == 12
    for r in found:
        key = (r.order_month.month, r.all_regions, r.ship_countryregion)
        earlier = customers.get((key[0] - 1, *key[1:]), set())
        assert abs(r.orders - len(orders[key])) <= 0.1 * len(orders[key])
        assert abs(r.customers - len(customers[key])) <= 0.1 * len(customers[key])
        assert abs(r.customers_again - len(customers[key] & earlier)) <= 0.1 * len(customers[key] | earlier)
