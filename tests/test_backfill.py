"""Backfilling bronze tables. All rows are made up."""

import datetime as dt
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderly.session import shared_dir
from orderly.sources import backfill as job
from orderly.sources.storage import TableStore

SCHEMA = "Id bigint, Text string, Size double, ModifiedDate timestamp"


def bag(df):
    return Counter((r.Id, r.Text, repr(r.Size), r.ModifiedDate) for r in df.collect())


@pytest.fixture
def store(spark):
    return TableStore(spark, f"{shared_dir(spark)}/tests-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def source_rows():
    rng = random.Random(2)
    days = [None, *(dt.datetime(1969, 12, 31, 23) + dt.timedelta(days=400 * i, hours=i) for i in range(9))]
    rows = [
        (rng.choice([None, 1, 2]), rng.choice([None, "", " ", "é"]), rng.choice([None, float("nan"), 0.5]), rng.choice(days))
        for _ in range(400)
    ]
    return rows + rows[:50]


def test_any_gap_is_closed_once(spark, store, source_rows):
    source = spark.createDataFrame(source_rows, SCHEMA)
    rng = random.Random(3)
    kept = [row for row in source_rows if rng.random() < 0.6]
    store.write(spark.createDataFrame(kept, SCHEMA), "t")
    found = job.backfill(store, source, "t")
    assert (found.source_rows, found.rows_before, found.rows_added) == (450, len(kept), 450 - len(kept))
    assert bag(store.read("t")) == bag(source)
    assert job.backfill(store, source, "t").rows_added == 0


def test_rows_unknown_to_the_source_stay(spark, store, source_rows):
    store.write(spark.createDataFrame([(99, "deleted since", None, None)], SCHEMA), "t")
    assert job.backfill(store, spark.createDataFrame(source_rows, SCHEMA), "t").rows_added == 450
    assert store.read("t").where("Id = 99").count() == 1


def test_a_stop_while_appending_adds_no_row_twice(spark, store, source_rows, monkeypatch):
    source = spark.createDataFrame(source_rows, SCHEMA)
    store.write(source.where("false"), "t")

    def part_of(store, table, rows):
        store.write(rows.where("Id = 1"), table, mode="append")
        raise RuntimeError("stopped half-way")

    with monkeypatch.context() as patched:
        patched.setattr(job, "append_rows", part_of)
        with pytest.raises(RuntimeError, match="half-way"):
            job.backfill(store, source, "t")
    found = job.backfill(store, source, "t")
    assert found.rows_before == source.where("Id = 1").count() and found.rows_before + found.rows_added == 450
    assert bag(store.read("t")) == bag(source)


def test_only_days_that_differ_are_compared(spark, source_rows):
    source = spark.createDataFrame(source_rows, SCHEMA)
    day = source.where("ModifiedDate is not null").agg(F.min("ModifiedDate")).first()[0]
    target = source.where((F.col("ModifiedDate") != F.lit(day)) | F.col("ModifiedDate").isNull())
    assert job.differing_days(source, target).where("differs").count() == 1
    assert job.differing_days(source, source).where("differs").count() == 0


def test_missing_target_is_an_error(spark, store, source_rows):
    with pytest.raises(ValueError, match="does not exist"):
        job.backfill(store, spark.createDataFrame(source_rows, SCHEMA), "t")
