"""JDBC sources.

The caller supplies the URL, driver class and credentials (from a secret
store, never logged); connection properties such as encryption or login
timeouts belong in the URL or ``options``. A cursor filter is applied as a
DataFrame predicate, which Spark pushes into the remote ``WHERE`` clause.
For large tables pass a numeric ``partition_column`` with bounds so the
read is split across ``num_partitions`` parallel connections instead of
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderly.sources.ingest import rows_after


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
    cursor: str | None = None,
    mark=None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetchsize: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a remote table; with ``cursor`` and ``mark``, only rows whose
    cursor is strictly greater than the mark (a full read otherwise)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    settings = {
        "driver": driver,
        "user": user,
        "password": password,
        "partitionColumn": partition_column,
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
        "numPartitions": num_partitions,
        "fetchsize": fetchsize,
    }
    for key, value in {**settings, **(options or {})}.items():
        if value is not None:
            reader = reader.option(key, str(value))
    df = reader.load()
    if cursor is None:
        return df
    return rows_after(df, cursor, mark)
