"""Keeping per-case tables current while event records arrive.

Event exports are read with Structured Streaming's file source in publication
order. Every stream writes through ``foreachBatch`` into a stored table and
keeps its progress in a checkpoint folder, so a stopped run resumes where it
left off; each batch's write is idempotent (a batch replayed after a failure
writes the same rows again), which makes the table exactly-once.

* Case counts: a stateful aggregation counts matching rows per case, event
  day, raw root code and quad class; each batch's changed groups (with their
  running totals) replace the stored ones. No watermark is set, because
  records may arrive years late and must still update their day; the state
  holds one entry per case, day and code, which is bounded by the cases'
  calendars and does not grow with the number of records. Daily root-code
  counts, wide and long shares and labeled series are all derived from this
  one table.
* Copies: each batch appends the distinct records not yet stored.
* Revisions: each batch is merged into the latest-version table by event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk import schema as S
from eventrisk.functions.codes import normalize_code, parse_day
from eventrisk.operators.cases import assign_cases
from eventrisk.operators.labels import lead_window
from eventrisk.operators.shares import matrix_of_counts
from eventrisk.sources import store

COUNT_KEYS = ["case_id", "SQLDATE", "EventRootCode", "QuadClass"]

CASE_COUNTS = T.StructType(
    [
        T.StructField("case_id", T.StringType()),
        T.StructField("SQLDATE", T.LongType()),
        T.StructField("EventRootCode", T.StringType()),
        T.StructField("QuadClass", T.LongType()),
        T.StructField("event_count", T.LongType()),
    ]
)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file source accepts for ``path``.

    The file source needs a folder or a glob; a single file is turned into a
    glob that matches only that file (its last character as a one-letter
    class).
    """
    fs, hpath, _ = store._fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """News event records as a stream, read with the declared schema."""
    reader = spark.readStream.schema(S.NEWS_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(spark, path))


def run_to_end(stream: DataFrame, checkpoint: str, on_batch, name: str | None = None) -> None:
    """Process everything available now in batches, then stop.

    Progress is kept in ``checkpoint``: a second run only reads what arrived
    since, and a run stopped midway resumes from its last committed batch.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.outputMode("update").trigger(availableNow=True).start()
    query.awaitTermination()


# ----------------------------------------------------------- case counts


def case_count_stream(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Running counts of matching rows per case, day, raw root code and quad class."""
    assigned = assign_cases(events, cases, keep=["SQLDATE", "EventRootCode", "QuadClass"])
    return assigned.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("event_count"))


def upsert_counts(spark: SparkSession, table: str, changed: DataFrame) -> None:
    """Replace the stored counts of the changed groups with their new totals.

    Groups are matched null-safely (a NULL root code is a group of its own).
    The merged table is written as the next version, so a failure before the
    write completes leaves the previous version current.
    """
    current = store.read_current(spark, table, CASE_COUNTS)
    changed = changed.select(*CASE_COUNTS.fieldNames())
    if current is None:
        merged = changed
    else:
        cond = [current[k].eqNullSafe(changed[k]) for k in COUNT_KEYS]
        kept = current.join(changed, cond, "left_anti")
        merged = kept.unionByName(changed)
    store.write_next(spark, table, merged)


def maintain_case_counts(spark: SparkSession, events: DataFrame, cases: DataFrame, table: str,
                         checkpoint: str) -> DataFrame:
    """Run the count stream to the end of the available records; return the table."""
    counts = case_count_stream(events, cases)
    run_to_end(counts, checkpoint, lambda batch, _id: upsert_counts(batch.sparkSession, table, batch))
    return store.read_or_empty(spark, table, CASE_COUNTS)


def root_counts(case_counts: DataFrame) -> DataFrame:
    """Daily counts per case and raw root code."""
    return case_counts.groupBy("case_id", "SQLDATE", "EventRootCode").agg(
        F.sum("event_count").cast("long").alias("event_count")
    )


def share_matrix_from_counts(case_counts: DataFrame) -> DataFrame:
    """Wide daily shares 01..20 per case from counts (codes zero-padded first)."""
    return matrix_of_counts(case_counts.withColumn("code", normalize_code("EventRootCode")), ["case_id"], S.ROOT_CODES)


def quad_shares_from_counts(case_counts: DataFrame) -> DataFrame:
    """Long daily quad-class shares per case, for classes seen in the case."""
    n = F.col("event_count")
    agg = case_counts.groupBy("case_id", "SQLDATE").agg(
        F.sum(n).alias("_n"),
        *[F.sum(F.when(F.col("QuadClass") == F.lit(int(q)), n).otherwise(F.lit(0))).alias(f"_q{q}")
          for q in S.QUAD_CLASSES],
    )
    pairs = F.array(
        *[F.struct(F.lit(q).alias("code"), (F.col(f"_q{q}") / F.col("_n")).alias("share")) for q in S.QUAD_CLASSES]
    )
    long = agg.select("case_id", parse_day("SQLDATE").alias("date"), F.inline(pairs))
    seen = case_counts.select("case_id", F.col("QuadClass").cast("string").alias("code")).distinct()
    return long.join(seen, ["case_id", "code"])


def labeled_from_counts(case_counts: DataFrame, cases: DataFrame) -> DataFrame:
    """Labeled series of ``cases``: days before any onset, lead window marked."""
    info = cases.select("case_id", "onset", "lead_days")
    wide = share_matrix_from_counts(case_counts).join(info, "case_id")
    return wide.where(F.col("onset").isNull() | (F.col("date") < F.col("onset"))).select(
        "case_id", "date", *S.ROOT_CODES, lead_window("onset", "lead_days").alias("is_anomaly")
    )
