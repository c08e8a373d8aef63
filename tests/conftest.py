import os
import time
from decimal import Decimal
import datetime as dt
import math
import tempfile
from collections import Counter

import pytest

from orderly.session import build_session

# Collected timestamps are converted to the local zone of this process.
os.environ["TZ"] = "UTC"
time.tzset()

BRONZE_TABLES = (
    "bronze_productcategory", "bronze_product", "bronze_customer", "bronze_address",
    "bronze_customeraddress", "bronze_orderheader", "bronze_orderdetail",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A scale folder (``sf0.001`` ...) or the small odd-rows copy, which
    sits beside the scale folders."""
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test data folder {name}")
    return path


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="orderly-tests-")
    session = build_session(
        "local[*]", app_name="orderly-tests", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoints, "spark.sql.warehouse.dir": f"{checkpoints}/warehouse",
              "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c.lower() for c in rel.columns]
    return cols, rel.fetchall()


def as_multiset(cols, rows, keep):
    idx = [cols.index(c) for c in keep]
    return Counter(tuple(normalize(r[i]) for i in idx) for r in rows)


def assert_same_rows(df, folder, sql, not_fixed=()):
    """Compare a Spark result with reference SQL as multisets of rows."""
    got_cols = [c.lower() for c in df.columns]
    got_rows = [tuple(r) for r in df.collect()]
    exp_cols, exp_rows = duckdb_rows(folder, sql)
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    keep = [c for c in got_cols if c not in not_fixed]
    got = as_multiset(got_cols, got_rows, keep)
    exp = as_multiset(exp_cols, exp_rows, keep)
    if got != exp:
        missing = list((exp - got).items())[:5]
        extra = list((got - exp).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(exp.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
