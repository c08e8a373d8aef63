"""Intermediate tables in the cluster's shared folder.

A step that is read several times, or whose lineage should end, is written
once and read back. Every ``Scratch`` owns a fresh folder, so it can delete
what it wrote as soon as nothing needs it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderly.session import shared_dir


class Scratch:
    """A private folder of temporary Parquet tables."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/orderly/{purpose}-{uuid.uuid4().hex[:12]}"
        self._written: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        path = f"{self.root}/{len(self._written)}"
        df.write.parquet(path)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before_last(self, keep: int = 1) -> None:
        """Delete the stored tables but the ``keep`` latest ones."""
        for path in self._written[: len(self._written) - keep]:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
