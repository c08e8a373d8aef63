"""Bronze tables: append-only raw copies of the seven source entities.

A bronze folder holds one Parquet dataset per entity named
``bronze_<entity>.parquet``. Column names keep the source's mixed case; the
cleaning step lower-cases them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The seven source entities, in dependency order (parents first).
ENTITIES = (
    "productcategory",
    "product",
    "customer",
    "address",
    "customeraddress",
    "orderheader",
    "orderdetail",
)

# Natural key of each entity (source-case column names).
NATURAL_KEYS = {
    "productcategory": ("ProductCategoryID",),
    "product": ("ProductID",),
    "customer": ("CustomerID",),
    "address": ("AddressID",),
    "customeraddress": ("CustomerID", "AddressID"),
    "orderheader": ("SalesOrderID",),
    "orderdetail": ("SalesOrderDetailID",),
}

# Change cursor used by the incremental copy.
CURSOR_COLUMN = "ModifiedDate"


def bronze_table_name(entity: str) -> str:
    """``bronze_<entity>``."""
    return f"bronze_{entity}"


def bronze_path(folder: str, entity: str) -> str:
    """Path of an entity's Parquet dataset in a bronze folder."""
    return f"{folder.rstrip('/')}/{bronze_table_name(entity)}.parquet"


def read_bronze(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Batch read of one bronze table from a folder of Parquet datasets."""
    return spark.read.parquet(bronze_path(folder, entity))


class BronzeSource:
    """Lazily opened bronze tables of one folder; with ``modified_before``,
    as they stood when only rows modified before that time were known."""

    def __init__(self, spark: SparkSession, folder: str, modified_before: dt.datetime | None = None):
        self.spark = spark
        self.folder = folder
        self.modified_before = modified_before
        self._frames: dict[str, DataFrame] = {}

    def table(self, entity: str) -> DataFrame:
        if entity not in self._frames:
            rows = read_bronze(self.spark, self.folder, entity)
            if self.modified_before is not None:
                rows = rows.where(F.col(CURSOR_COLUMN) < F.lit(self.modified_before))
            self._frames[entity] = rows
        return self._frames[entity]

    def all(self) -> dict[str, DataFrame]:
        return {entity: self.table(entity) for entity in ENTITIES}


def bronze_streams(spark: SparkSession, folder: str, register: bool = True) -> dict[str, DataFrame]:
    """Every bronze table as a stream of its appended files, with the batch
    table's schema; registered as temporary views ``bronze_<entity>_stream``
    (all lower case) unless ``register`` is false."""
    streams = {}
    for entity in ENTITIES:
        schema = read_bronze(spark, folder, entity).schema
        # A one-character class makes the exact path a glob, which the file
        # stream source accepts for a single file as well as a folder.
        pattern = f"{folder.rstrip('/')}/{bronze_table_name(entity)}.parque[t]"
        stream = spark.readStream.schema(schema).parquet(pattern)
        if register:
            stream.createOrReplaceTempView(f"{bronze_table_name(entity)}_stream")
        streams[entity] = stream
    return streams
