"""Reading the text tables, and storing intermediate results where every executor finds them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.sources.sinks import checkpoint_dir

#: Settings while ``store`` writes. Texts go to Python workers in batches of about a megabyte, as an executor holds several
#: copies of a batch for each of its cores; by the number of rows alone a batch can have tens of megabytes.
WRITING = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

#: Of the step at hand: folders of tables that go at its end, and of those that stay.
_made: ContextVar[tuple[list[str], list[str]] | None] = ContextVar("tables of the step at hand", default=None)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text of the rows that have an id; other columns can't clash with an operator's own."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")


@contextmanager
def intermediate(spark: SparkSession, before: Iterable[str] = ()) -> Iterator[list[str]]:
    """Removes the tables that ``store`` writes inside the block at its end, but for those with ``keep``.

    It gives the list of these. They end with the block around this one, or with a
    later one that gets the list as ``before`` and succeeds.
    """
    paths, kept = [], []
    outer = _made.get()
    _made.set((paths, kept))
    try:
        yield kept
        paths += before
    finally:
        _made.set(outer)
        if outer is not None:
            outer[0].extend(kept)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def store(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage.

    A lost executor then costs only its own tasks. The shuffle files of the
    write are dropped as soon as the table is complete.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made[keep].append(path)
    before = {key: spark.conf.get(key, None) for key in WRITING}
    try:
        for key, value in WRITING.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
