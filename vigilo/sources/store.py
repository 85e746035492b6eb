"""Versioned Parquet outputs: marts, compacted copies and the current-version store.

Every write goes to a new folder ``<table>/v=<id>``; Spark's ``_SUCCESS`` file marks it
complete. Readers take the newest complete version, so a crashed write is never read and
nothing already written is removed or overwritten. Old versions stay for audit and can
be cleaned by an operator.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def size_and_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total bytes and number of data files below ``path``."""
    p, fs = _jvm_path(spark, path)
    summary = fs.getContentSummary(p)
    files = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            files += 1
    return int(summary.getLength()), files


def new_version() -> str:
    """A version id that sorts by creation time and is unique across writers."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_complete(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest version of a table carrying a completion marker, if any."""
    versions = sorted((n for n in list_children(spark, table_dir) if n.startswith("v=")), reverse=True)
    for v in versions:
        path = f"{table_dir.rstrip('/')}/{v}"
        if exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def content_id(spark: SparkSession, paths: list[str]) -> str:
    """Identity of the files under ``paths``: any other path, size or change time gives another."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{row['n']}-{(row['h'] or 0) & (1 << 64) - 1:016x}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return its path.

    Rows of one partition value are brought together first, and large ones are split again by
    size, so the number of files follows the data and not the number of tasks. Folder names
    keep neither column order nor empty text, so the schema is stored beside such a version
    for ``read_version``.
    """
    version = f"v={new_version()}"
    path = f"{table_dir.rstrip('/')}/{version}"
    if not partition_by:
        df.write.parquet(path)
        return path
    if any(isinstance(df.schema[c].dataType, T.StringType) for c in partition_by):
        df.sparkSession.createDataFrame([], df.schema).write.parquet(f"{table_dir.rstrip('/')}/columns/{version}")
    df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by).parquet(path)
    return path


def text_partitions(spark: SparkSession, path: str) -> T.StructType | None:
    """The stored schema of a version partitioned by a text column, else None."""
    table_dir, version = path.rstrip("/").rsplit("/", 1)
    columns = f"{table_dir}/columns/{version}"
    return spark.read.parquet(columns).schema if exists(spark, columns) else None


def partition_columns(spark: SparkSession, path: str) -> set[str]:
    return {name.partition("=")[0] for name in list_children(spark, path) if "=" in name}


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored version as they were written.

    Spark stores an empty partition value as NULL; text partition columns hold no NULL here,
    so it is read back as empty text.
    """
    schema = text_partitions(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    folders = partition_columns(spark, path)
    return spark.read.schema(schema).parquet(path).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in folders else F.col(c) for c in schema.names])


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_complete(spark, table_dir)
    return read_version(spark, path) if path else None


def compact(spark: SparkSession, src: str, table_dir: str, key: str, target_bytes: int = 256 << 20) -> str:
    """Rewrite a stored version into fewer, larger files ordered by ``key``, partitioned as before.

    Files hold about ``target_bytes`` each. A range partitioning on (partition column, key)
    groups rows without sending a whole partition to one task. ``n`` ranges over ``p``
    partition folders make at most ``n + p - 1`` files, so there are never more than before.
    """
    size, files = size_and_files(spark, src)
    folders = sorted(partition_columns(spark, src))
    spare = files - sum("=" in name for name in list_children(spark, src)) + 1 if folders else files
    n = max(1, min(math.ceil(size / target_bytes), spare))
    order = [F.col(c) for c in [*folders, key]]
    out = read_version(spark, src).repartitionByRange(n, *order).sortWithinPartitions(*order)
    if not folders:
        return write_version(out, table_dir)
    version = f"v={new_version()}"
    schema = spark.createDataFrame([], out.schema)
    schema.write.parquet(f"{table_dir.rstrip('/')}/columns/{version}")
    out.write.partitionBy(*folders).parquet(f"{table_dir.rstrip('/')}/{version}")
    return f"{table_dir.rstrip('/')}/{version}"


def latest_per_child(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """For every child folder ``<prefix>*`` of ``root``, the path of its newest complete version."""
    out = []
    for child in sorted(n for n in list_children(spark, root) if n.startswith(prefix)):
        path = latest_complete(spark, f"{root.rstrip('/')}/{child}")
        if path:
            out.append(path)
    return out
