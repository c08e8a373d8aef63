"""Streaming jobs on small files the tests write, run in several restarts."""

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest
from orderly.session import shared_dir
from orderly.sources.storage import TableStore
from orderly.streaming import dedupe
from orderly.streaming.common import read_stream, run_available

T0 = dt.datetime(2024, 1, 1)

HEADER = "SalesOrderID bigint, CustomerID bigint, OrderDate timestamp, TotalDue decimal(12,2), ModifiedDate timestamp"
LINE = ("SalesOrderID bigint, ProductID bigint, OrderQty smallint, UnitPrice decimal(12,2), "
        "UnitPriceDiscount decimal(3,2), LineTotal decimal(18,4), ModifiedDate timestamp")


def workspace(spark):
    return TableStore(spark, f"{shared_dir(spark)}/stream-tests-{uuid.uuid4().hex[:8]}")


def drop_rows(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def test_first_by_key_keeps_first_arrival(spark):
    ws = workspace(spark)
    schema = "K int, V string"
    land = ws.path("land")
    drop_rows(spark, land, [(1, "first")], schema)
    for rows in ([], [(1, "second"), (2, "x")]):
        if rows:
            drop_rows(spark, land, rows, schema)
        out = dedupe.first_by_key(read_stream(spark, land, spark.createDataFrame([], schema).schema), ["K"])
        run_available(out.writeStream.format("parquet").option("path", ws.path("out")), ws.path("ckpt"))
    got = sorted((r.K, r.V) for r in spark.read.parquet(ws.path("out")).collect())
    assert got == [(1, "first"), (2, "x")]


def test_dedupe_within_watermark_and_bounded_join(spark):
    ws = workspace(spark)
    schema = "rowguid string, ModifiedDate timestamp"
    land = ws.path("land")
    day = dt.timedelta(days=1)
    drop_rows(spark, land, [("a", T0), ("a", T0 + day), ("b", T0)], schema)
    out = dedupe.within_watermark(read_stream(spark, land, spark.createDataFrame([], schema).schema),
                                  ["rowguid"], "ModifiedDate", "30 days")
    run_available(out.writeStream.format("parquet").option("path", ws.path("dd")), ws.path("ck1"))
    assert sorted(r.rowguid for r in spark.read.parquet(ws.path("dd")).collect()) == ["a", "b"]

    from orderly.streaming.joins import time_bounded_order_join

    h = spark.createDataFrame([(1, 7, T0, D(1), T0), (2, 8, T0, D(1), T0)],
                              "salesorderid bigint, customerid bigint, orderdate timestamp, totaldue decimal(12,2), "
                              "modifieddate timestamp")
    d = spark.createDataFrame(
        [(1, 100, 1, D(1), D(0), D(1), T0 + 2 * day), (2, 100, 1, D(1), D(0), D(1), T0 + 900 * day)],
        "salesorderid bigint, productid bigint, orderqty smallint, unitprice decimal(12,2), "
        "unitpricediscount decimal(3,2), linetotal decimal(18,4), modifieddate timestamp")
    h.write.parquet(ws.path("h"))
    d.write.parquet(ws.path("d"))
    joined = time_bounded_order_join(read_stream(spark, ws.path("h"), h.schema),
                                     read_stream(spark, ws.path("d"), d.schema), bound="400 days")
    run_available(joined.writeStream.format("parquet").option("path", ws.path("j")), ws.path("ck2"))
    assert [r.salesorderid for r in spark.read.parquet(ws.path("j")).collect()] == [1]


def test_bronze_tables_as_named_streams(spark):
    from conftest import data_dir
    from orderly.sources.bronze import ENTITIES, bronze_streams

    folder = data_dir("sf0.001")
    streams = bronze_streams(spark, folder)
    assert set(streams) == set(ENTITIES)
    assert spark.table("bronze_product_stream").isStreaming
    ws = workspace(spark)
    run_available(streams["product"].writeStream.format("parquet").option("path", ws.path("p")), ws.path("ck"))
    assert spark.read.parquet(ws.path("p")).count() == spark.read.parquet(f"{folder}/bronze_product.parquet").count()
