"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest text that a training sample takes; longer ones are still scored whole.
SAMPLE_CHARS = 50_000
#: Characters that the texts of one class in a training sample have together at most.
CLASS_CHARS = 50_000_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one fold, dealt by the CRC-32 of the id as text."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, out: Column) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` documents of each class, none where ``out`` holds.

    The rows are those with the smallest id hashes, so reruns fit the same model.
    A repeated id gives one row, with its smallest text.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label")).where(
        F.col("label").isin(0, 1) & ~out
    )
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    # More ids than needed, as some may have no text or too long a one.
    chosen = known.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2 * per_class)
    rows = docs.join(F.broadcast(chosen), "doc_id").where(F.length("text").between(1, SAMPLE_CHARS))
    rows = rows.groupBy("doc_id", "label", "place").agg(F.min("text").alias("text"))
    again = Window.partitionBy("label").orderBy("place")
    places = {"place": F.row_number().over(again), "chars": F.sum(F.length("text")).over(again)}
    return rows.withColumns(places).where((F.col("place") <= per_class) & (F.col("chars") <= CLASS_CHARS)).select("doc_id", "text", "label")
