"""Spark session settings and the shared storage folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive query
# execution (runtime join strategy, partition coalescing, skew-join
# splitting) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication, joins, aggregates) in RocksDB on local
    # disk with incremental changelog checkpoints, instead of executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting points for a large cluster (hundreds of executors, tens of TB per
# job): many initial shuffle partitions that adaptive execution coalesces to
# ~256 MB, larger scan splits, and skew splitting for partitions far above
# the median. Pass as ``conf`` to ``build_session`` or set in spark-submit.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    # Coalesce to the advisory size rather than keeping many tiny partitions.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "orderly",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the master and resources come from spark-submit; pass
    ``master=None`` there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for written tables and checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh private folder
    (there every "executor" is a thread of this process); a cluster session
    without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a per-application sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder "
            "for written tables and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="orderly-")
    sc.setCheckpointDir(local)
    return "file://" + local


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total stored size of the given files or folders (from the file
    system's metadata, without reading the data)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return int(total)


def shuffle_partitions_for(
    size_bytes: int,
    target_bytes: int = 256 * 1024 * 1024,
    expansion: float = 3.0,
    minimum: int = 8,
) -> int:
    """Initial shuffle partitions so each holds about ``target_bytes`` of
    decompressed rows (Parquet typically expands ``expansion`` times in
    memory); adaptive execution then coalesces small ones."""
    wanted = int(size_bytes * expansion // target_bytes) + 1
    return max(minimum, wanted)
