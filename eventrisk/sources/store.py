"""Versioned and append-only Parquet tables for jobs that add to stored rows.

Spark cannot overwrite a table while reading it, so a merge writes the merged
rows as a new version folder (``v=00000001``, ``v=00000002`` ...) next to the
old ones and readers take the highest complete version. An append-only table
instead grows by part folders (``p=00000001`` ...) and readers take all of
them. A table split by ranges has versions too, but each only holds the ranges
that a merge touched, and readers take the newest version of every range.
A folder only counts once Spark's commit marker (``_SUCCESS``) is
present, so a job that dies while writing leaves the table as it was and a
rerun simply writes the folder again. Listing goes through the Hadoop file system of the path, so
the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="
PART_PREFIX = "p="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def _listed(spark: SparkSession, path: str) -> list:
    fs, hpath, _ = _fs(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        found.append(files.next())
    return found


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of the names, sizes and times of the files under ``path``."""
    found = [f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in _listed(spark, path)]
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:10]


def file_states(spark: SparkSession, path: str) -> dict[str, str]:
    """Each data file under ``path`` with its path, size and time as one string; a file that changes gets another."""
    files = [s for s in _listed(spark, path) if not s.getPath().getName().startswith(("_", "."))]
    return {s.getPath().toString(): f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}" for s in files}


def _complete(spark: SparkSession, table: str, prefix: str) -> list[int]:
    fs, hpath, jvm = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(done):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of ``table`` in ascending order."""
    return _complete(spark, table, VERSION_PREFIX)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def part_path(table: str, part: int) -> str:
    return f"{table.rstrip('/')}/{PART_PREFIX}{part:08d}"


def read_parts(spark: SparkSession, table: str, schema) -> DataFrame:
    """All complete parts of an append-only table (empty when there are none)."""
    parts = _complete(spark, table, PART_PREFIX)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[part_path(table, p) for p in parts])


def append_part(spark: SparkSession, table: str, df: DataFrame, sort_within: list[str] | None = None) -> None:
    """Add ``df`` to an append-only table as its next part folder."""
    parts = _complete(spark, table, PART_PREFIX)
    path = part_path(table, (parts[-1] + 1) if parts else 1)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("overwrite").parquet(path)


def read_current(spark: SparkSession, table: str, schema) -> DataFrame | None:
    """The current version of ``table`` with ``schema``, or None when there is none."""
    found = versions(spark, table)
    if not found:
        return None
    return spark.read.schema(schema).parquet(version_path(table, found[-1]))


def read_or_empty(spark: SparkSession, table: str, schema) -> DataFrame:
    current = read_current(spark, table, schema)
    return current if current is not None else spark.createDataFrame([], schema)


def write_next(spark: SparkSession, table: str, df: DataFrame, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return the stored rows.

    ``sort_within`` orders rows inside each output file (no shuffle), which
    keeps Parquet min/max statistics tight for later range filters.
    """
    found = versions(spark, table)
    nxt = (found[-1] + 1) if found else 1
    path = version_path(table, nxt)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


RANGE_PREFIX = "range="


def _newest_ranges(spark: SparkSession, table: str) -> dict[int, str]:
    """Folder of the newest version of each range."""
    newest = {}
    for version in versions(spark, table):
        fs, hpath, _ = _fs(spark, version_path(table, version))
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith(RANGE_PREFIX):
                newest[int(name[len(RANGE_PREFIX):])] = f"{version_path(table, version)}/{name}"
    return newest


def read_ranges(spark: SparkSession, table: str, schema, ranges: set[int] | None = None) -> DataFrame:
    """The current rows of a table split by ranges, or of some ranges only."""
    paths = [path for k, path in _newest_ranges(spark, table).items() if ranges is None or k in ranges]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_ranges(spark: SparkSession, table: str, df: DataFrame, key: str, width: int) -> None:
    """Write ``df`` as the newest version of the ranges of ``width`` keys that it has rows of; others stay as they are.

    The partitions of ``df`` should hold ranges of keys, so that a range has few files, each with few keys between its
    first and last.
    """
    found = versions(spark, table)
    name = RANGE_PREFIX[:-1]
    rows = df.withColumn(name, key_range(key, width)).sortWithinPartitions(name, key)
    path = version_path(table, (found[-1] + 1) if found else 1)
    # Ranges are written again with every merge that touches them, so they are stored small.
    rows.write.mode("overwrite").partitionBy(name).parquet(path, compression="zstd")


def key_range(key: str, width: int) -> Column:
    """Number of the range that a key lies in."""
    return F.floor(F.col(key) / width).cast("long")
