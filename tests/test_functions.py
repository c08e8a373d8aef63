"""Row-level steps on small hand-built rows, odd cases included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderly.functions.cleaning import (
    cast_columns, fill_nulls, generic_clean, parse_date_columns, trim_strings,
)
from orderly.functions.dates import freshness_flag, utc_date
from orderly.functions.keys import composite_surrogate_key, mask_pii, surrogate_key
from orderly.functions.quality import DROP, WARN, Rule, expect, quality_report, require_parent_key
from pyspark.sql import Observation

EMPTY_SHA = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
ONE_SHA = "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"


def test_clean_dedupes_before_blanking(spark):
    df = spark.createDataFrame([(1, ""), (1, None), (2, " "), (2, " ")], "K int, V string")
    out = generic_clean(df, processed_at=F.lit(dt.datetime(2024, 1, 1)))
    assert out.columns == ["k", "v", "silver_processed_ts"]
    rows = sorted((r.k, r.v) for r in out.collect())
    assert rows == [(1, None), (1, None), (2, " ")]


def test_date_text_parsing(spark):
    df = spark.createDataFrame(
        [("2020-01-02 10:11:12",), ("01/02/2020",), ("junk",), ("2024-13-45",), ("2024-02-30",),
         ("2024-02-29",), ("",), (None,), (" 2024-01-01",)],
        "shipdate string",
    )
    got = [r.shipdate for r in parse_date_columns(df).collect()]
    assert got == [dt.date(2020, 1, 2), None, None, None, None, dt.date(2024, 2, 29), None, None, None]


def test_only_string_columns_named_like_dates_are_parsed(spark):
    df = spark.createDataFrame([("2020-01-02", "2020-01-02", dt.datetime(2020, 1, 2, 5))],
                               "updated_by string, note string, modifieddate timestamp")
    out = parse_date_columns(df)
    types = dict(out.dtypes)
    assert types == {"updated_by": "date", "note": "string", "modifieddate": "timestamp"}


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (None, None), (1, 2)], "a bigint, b bigint")
    single = [r.sk for r in surrogate_key(df, "a", "sk").collect()]
    assert single == [ONE_SHA, None, None, ONE_SHA]
    comp = [r.sk for r in composite_surrogate_key(df, ["a", "b"], "sk").collect()]
    assert comp[0] == comp[1] == ONE_SHA
    assert comp[2] == EMPTY_SHA
    import hashlib
    assert comp[3] == hashlib.sha256(b"1||2").hexdigest()


def test_mask_pii_with_and_without_salt(spark):
    import hashlib
    # Made-up phone numbers for the test.
    df = spark.createDataFrame([("555-0101",), (None,)], "phone string")
    plain = [r.phone for r in mask_pii(df, ["phone"]).collect()]
    assert plain == [hashlib.sha256(b"555-0101").hexdigest(), None]
    salted = [r.phone for r in mask_pii(df, ["phone"], salt="s1").collect()]
    assert salted == [hashlib.sha256(b"s1555-0101").hexdigest(), None]


def test_fill_nulls_casts_and_fills_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), None), (5, 1.5, "x")], "i int, d double, s string")
    out = fill_nulls(df, {"i": 1.9, "d": 0.0, "s": "NA"}).collect()
    assert (out[0].i, out[0].d, out[0].s) == (1, 0.0, "NA")
    assert (out[1].i, out[1].d, out[1].s) == (5, 1.5, "x")
    assert dict(fill_nulls(df, {"i": 1.9}).dtypes)["i"] == "int"
    with pytest.raises(ValueError):
        fill_nulls(df, {"nope": 1})
    assert fill_nulls(df, None) is df


def test_cast_columns_keeps_positions(spark):
    df = spark.createDataFrame([(1, "2", 3.5)], "a int, b string, c double")
    out = cast_columns(df, {"b": "int", "a": "string"})
    assert out.dtypes == [("a", "string"), ("b", "int"), ("c", "double")]


def test_trim_only_spaces(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\t",), ("   ",), (None,)], "s string")
    assert [r.s for r in trim_strings(df).collect()] == ["a b", "\ta\t", "", None]


def test_freshness_flag(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 3, 23),), (dt.datetime(2024, 3, 2),), (dt.datetime(2024, 3, 11),), (None,)],
        "orderdate timestamp",
    )
    got = [r.is_fresh for r in freshness_flag(df, "orderdate", 7, as_of=dt.date(2024, 3, 10)).collect()]
    assert got == [True, False, True, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(utc_date(F.col("ts")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2024, 1, 1)


def test_expectations_count_null_as_violation(spark):
    df = spark.createDataFrame([(1, 5), (None, 0), (2, None), (3, -1)], "id int, qty int")
    rules = [Rule("id_present", "id IS NOT NULL", DROP), Rule("qty_positive", "qty > 0", WARN)]
    obs = Observation("t")
    kept = expect(df, rules, obs).collect()
    assert sorted(r.id for r in kept) == [1, 2, 3]
    counts = obs.get
    assert (counts["id_present"], counts["qty_positive"], counts["input_rows"], counts["output_rows"]) == (1, 3, 4, 3)
    report = {r.rule: (r.action, r.violations, r.input_rows, r.output_rows) for r in quality_report(df, rules).collect()}
    assert report == {"id_present": ("drop", 1, 4, 3), "qty_positive": ("warn", 3, 4, 3)}


def test_require_parent_key_never_multiplies(spark):
    lines = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 99)], "line int, productid int")
    products = spark.createDataFrame([(10,), (10,), (11,)], "productid int")
    got = sorted(r.line for r in require_parent_key(lines, products, "productid").collect())
    assert got == [1, 2]


def test_clustered_cleaning_keeps_rows_and_saves_a_shuffle(spark):
    stamp = F.lit(dt.datetime(2024, 1, 1))
    rows = [(i % 7, i % 3, "x" if i % 2 else "") for i in range(60)] * 2
    df = spark.createDataFrame(rows, "K int, V int, S string")
    other = spark.createDataFrame([(k, k * 10) for k in range(7)] * 2, "K int, W int")
    plain = generic_clean(df, processed_at=stamp)
    clustered = generic_clean(df, processed_at=stamp, cluster_by=["K"])
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, clustered.collect()), key=repr)

    def exchanges(cluster):
        a = generic_clean(df, processed_at=stamp, cluster_by=cluster)
        b = generic_clean(other, processed_at=stamp, cluster_by=cluster).drop("silver_processed_ts")
        plan = a.join(b, "k")._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange hashpartitioning")

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert (exchanges(None), exchanges(["K"])) == (4, 2)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffle_partitions_follow_input_size(spark):
    from conftest import data_dir
    from orderly.session import input_bytes, shuffle_partitions_for

    size = input_bytes(spark, [f"{data_dir('sf0.001')}/bronze_orderdetail.parquet"])
    assert size > 0
    assert shuffle_partitions_for(size) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 3 * 100 * 1024**4 // (256 * 1024**2) + 1
    assert shuffle_partitions_for(10 * 1024**3) == 121


def test_date_text_ends_with_the_date_or_a_real_time(spark):
    texts = ["2024-01-02", "2024-01-02 23:59:59", "2024-01-02\n", "2024-01-02 99:99:99", "2024-01-02 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "shipdate string")
    got = [r.shipdate for r in parse_date_columns(df).collect()]
    assert got == [dt.date(2024, 1, 2)] * 2 + [None] * 3
