"""Named table storage for silver and gold datasets.

Tables are Parquet folders under one root in the cluster's shared folder
(``spark.checkpoint.dir``), so every executor can read what another wrote.
A stored table is re-read from its files, which cuts the lineage of the
plan that produced it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderly.session import shared_dir


class TableStore:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def in_session(cls, spark: SparkSession, name: str | None = None) -> "TableStore":
        """A store under the session's shared folder.

        Without a name each call gets a fresh folder, so concurrent runs never
        overwrite each other's tables.
        """
        leaf = name or f"run-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{shared_dir(spark)}/orderly/{leaf}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _file_system(self, table: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def names(self, table: str) -> list[str]:
        """Names of the files and folders in the table's folder, none if it is missing."""
        fs, path = self._file_system(table)
        return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []

    def delete(self, table: str) -> None:
        """Delete a table. For callers that wrote it themselves in this run."""
        fs, path = self._file_system(table)
        fs.delete(path, True)

    def publish(self, written: str, table: str) -> None:
        """Move a completely written table to its final name in one step."""
        fs, target = self._file_system(table)
        fs.mkdirs(target.getParent())
        if not fs.rename(self._file_system(written)[1], target):
            raise OSError(f"could not publish {target}")

    def exists(self, table: str) -> bool:
        """Whether a write to the table has been committed: it left a success
        mark, a stream's log, or partitions (a dynamic overwrite leaves only
        these). A folder that a failed first write left behind does not count."""
        return any(n in ("_SUCCESS", "_spark_metadata") or "=" in n for n in self.names(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(table))

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
        dynamic: bool = False,
    ) -> DataFrame:
        """Write ``df`` as ``table`` and return the stored table."""
        writer = df.write.format(self.fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(table))
        return self.read(table)


LOAD = "load"


class LoadStore(TableStore):
    """Tables that only grow, each write as a partition ``load=<n>`` of its own.

    A load is written aside and appears in one step, so one that stops half-way
    leaves nothing behind. Loads without rows are not kept, but for a table's
    first, which holds its schema. One loader per table at a time.
    """

    def read(self, table: str) -> DataFrame:
        return super().read(table).drop(LOAD)

    def write(self, df: DataFrame, table: str, mode: str = "append", **options) -> DataFrame:
        loads = sum(name.startswith(f"{LOAD}=") for name in self.names(table))
        aside = f"_written/{uuid.uuid4().hex}"
        written = TableStore.write(TableStore(self.spark, self.root, self.fmt), df, aside)
        if loads and written.isEmpty():
            self.delete(aside)
        else:
            self.publish(aside, f"{table}/{LOAD}={loads}")
        return self.read(table)


class CatalogStore:
    """Named tables in the session catalog (``database.table``), for
    deployments where a metastore names the datasets. Reads and writes like
    ``TableStore``, but has no files to list or move, which streaming jobs that
    store their own batches need; a dynamic overwrite of an existing table replaces only
    the partitions present in the written rows."""

    def __init__(self, spark: SparkSession, database: str = "default", fmt: str = "parquet"):
        self.spark = spark
        self.database = database
        self.fmt = fmt

    def path(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.path(table))

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
        dynamic: bool = False,
    ) -> DataFrame:
        if dynamic and self.exists(table):
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.insertInto(self.path(table), overwrite=True)
            return self.read(table)
        writer = df.write.format(self.fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.path(table))
        return self.read(table)
