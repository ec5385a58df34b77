"""Versioned tables: each write is a complete new version of the table.

A version lives in ``<table>/version=<n>``. Writers pick the number (a
micro-batch id, or the next free number), so a re-run of the same step
writes the same version again and publishing is idempotent. Readers take the
newest version whose write finished (it holds a ``_SUCCESS`` marker).

A partitioned versioned table writes into each version only the partitions
that changed (``<table>/version=<n>/<column>=<value>``); readers take every
partition from the newest finished version holding it, so a change to one
year rewrites that year only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_VERSION = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there; a store that can't be reached is an error."""
    fs, root, _ = _fs(spark, path)
    return fs.exists(root)


def finished_versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the completely written versions, ascending."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_VERSION):]))
    return sorted(out)


def version_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{_VERSION}{batch_id}"


def publish(df: DataFrame, table: str, batch_id: int,
            partition_by: list[str] | None = None) -> None:
    """Write ``df`` as version ``batch_id`` of ``table`` (replacing a partial one)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(table, batch_id))


def next_version(spark: SparkSession, table: str) -> int:
    """The number after the newest finished version (0 for a new table)."""
    versions = finished_versions(spark, table)
    return versions[-1] + 1 if versions else 0


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The newest finished version of ``table``, or None before the first one."""
    versions = finished_versions(spark, table)
    if not versions:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(table, versions[-1]))


def read_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The newest finished version older than ``batch_id`` (for re-runnable merges)."""
    older = [v for v in finished_versions(spark, table) if v < batch_id]
    if not older:
        return None
    return spark.read.parquet(version_path(table, older[-1]))


def newest_partitions(spark: SparkSession, table: str, column: str) -> dict[str, int]:
    """For each value of partition ``column``, the newest finished version holding it."""
    fs, _, jvm = _fs(spark, table)
    newest: dict[str, int] = {}
    prefix = column + "="
    for v in finished_versions(spark, table):
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(version_path(table, v))):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                newest[name[len(prefix):]] = v
    return newest


def read_latest_partitions(spark: SparkSession, table: str, column: str,
                           values: set[str] | None = None) -> DataFrame | None:
    """The table assembled from the newest version of each partition.

    ``values`` (partition values as written in folder names) limits the read
    to those partitions. Returns None when no chosen partition exists yet.
    The partition ``column`` is kept; the version number is not.
    """
    newest = newest_partitions(spark, table, column)
    chosen = [f"{version_path(table, v)}/{column}={value}" for value, v in sorted(newest.items())
              if values is None or value in values]
    if not chosen:
        return None
    return (spark.read.option("basePath", table.rstrip("/")).parquet(*chosen)
            .drop(_VERSION.rstrip("=")))

