"""Where jobs write their tables, models and stream progress.

Everything a job writes goes under one shared folder: the session setting
``spark.eventrisk.output.dir`` when given, else an ``eventrisk`` folder inside
the cluster's ``spark.checkpoint.dir``. A session without either setting only
gets a folder of its own when it runs in local mode; on a cluster the job
stops and asks for a shared folder, because a machine-local folder would not
be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventrisk.sources import store

OUTPUT_DIR_KEY = "spark.eventrisk.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="eventrisk-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder of all outputs: the same for every application, so that later runs find them."""
    base = _conf(spark, OUTPUT_DIR_KEY)
    if not base:
        base = checkpoint_dir(spark).rstrip("/")
        base = base.rsplit("/", 1)[0] if _is_checkpoint_run_dir(base) else base
        base = f"{base}/eventrisk"
    return base.rstrip("/")


def _is_checkpoint_run_dir(path: str) -> bool:
    # setCheckpointDir appends a random folder per application.
    last = path.rsplit("/", 1)[-1]
    return len(last) == 36 and last.count("-") == 4


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def dataset_tag(data_dir: str) -> str:
    """A folder name for the tables and models derived from one input folder.

    Tables that grow by merging (and models fitted once and reused) must not
    mix inputs from different folders read by the same application.
    """
    import hashlib
    import re

    base = re.sub(r"[^A-Za-z0-9._-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output location of a table or model derived from ``data_dir``."""
    return output_path(spark, dataset_tag(data_dir), *parts)


def derived_path(spark: SparkSession, data_dir: str, inputs: list[str], *parts: str) -> str:
    """Output location of something computed from whole input tables.

    It changes with the tables' files, so a result is used again only while
    its inputs are as they were.
    """
    state = "-".join(store.fingerprint(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in inputs)
    return dataset_path(spark, data_dir, *parts[:-1], f"{parts[-1]}-{state}")


def ordered_columns(df: DataFrame, first: list[str]) -> list[str]:
    """``first`` columns, then the rest in their current order."""
    return [*[c for c in first if c in df.columns], *[c for c in df.columns if c not in first]]


def write_table(df: DataFrame, path: str, fmt: str = "parquet", date_first: bool = True,
                partition_by: list[str] | None = None) -> None:
    """Write a table, replacing what was at ``path``; ``date`` leads when present.

    CSV output gets a header, so that it reads back by column name.
    """
    cols = ordered_columns(df, ["date"]) if date_first else df.columns
    writer = df.select(*cols).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet",
                     date_first: bool = True) -> DataFrame:
    """Write ``df`` as a new version of the job's table ``name`` and return the stored rows.

    Each write has a folder of its own, so results returned before stay readable.

    Reading the stored table back cuts the lineage, so later steps of the job
    (reports, counts) do not recompute the plan.
    """
    path = output_path(spark, "tables", name, uuid.uuid4().hex)
    write_table(df, path, fmt, date_first)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    stored = reader.load(path)
    return stored.select(*df.columns)
