"""Session helpers: the shared work folder and small file-system operations.

Jobs that cut lineage or keep state write under the folder the cluster names in
``spark.checkpoint.dir``; it must be on storage every executor can reach.  File-system
calls go through Hadoop's ``FileSystem`` so they work on HDFS, object stores and local
disks alike.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins from measured sizes
# (broadcasting only small sides), coalesces small shuffle partitions towards 256 MB and splits
# skewed join partitions; scans read 256 MB splits; RocksDB keeps streaming de-duplication state off the JVM heap; zone-less
# timestamps are parsed in UTC, which has no daylight-saving gaps; Spark removes the files of
# checkpoints that are no longer referenced.  lower() and upper() on matching keys use the
# JVM's Unicode case mapping: the ICU one gives the same keys here but first spends 10-80 s of
# CPU per executor JVM building its tables, while every task that needs them waits.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.icu.caseMappings.enabled": "false",
}


def with_recommended_conf(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` (and ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir`` on storage every executor
    reaches); a missing setting is an error there.  A local session, whose executors share the
    driver's disk, gets a fresh scratch folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a folder on shared storage "
                "before running jobs that checkpoint or keep state"
            )
        root = tempfile.mkdtemp(prefix="carryover-work-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lands in the shared checkpoint folder, so a lost executor does not force
    the key sets that several exports reuse to be recomputed from the sources.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows of ``df`` once to the shared work folder and read them back.

    Unlike a checkpoint the rows are columnar and well compressed: a later step reads only the columns it needs.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write the rows of ``df`` once, dealt into buckets by ``key`` and sorted in each.

    Joins and aggregations on ``key`` then read the buckets as they lie: these rows are not shuffled
    again, only the other side is dealt out to meet them.  There are as many buckets as the session
    has shuffle partitions, so both sides of such a join agree.  Spark does not split a bucket, so
    ``key`` must be one that no single value dominates.  The table is registered under a name of its
    own in the session catalog; its files lie in the shared work folder.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", f"{work_root(spark)}/{table}").saveAsTable(table))
    return spark.table(table)


class FileSystem:
    """Thin access to Hadoop's FileSystem for the few operations jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)) and self._fs.getFileStatus(self._path(path)).isDirectory())

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def delete(self, path: str) -> bool:
        return bool(self._fs.delete(self._path(path), True))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
