"""Loading event exports into stored tables: copies, revisions, incremental counts.

All tables live under the job's output folder (see ``sources.sinks``):

* ``events``: append-only, one copy of every distinct record. Loading the
  same exports again adds nothing.
* ``latest_event_ranges``: one row per event id, the latest revision; split by
  id range, of which a merge rewrites only those that new records fall in.
* ``daily_root_counts``: append-only partial counts per batch of records;
  the table's value is their sum, and a batch already present is skipped, so
  resubmitted or late batches never double-count.
* ``applied_event_files``: append-only record of the event files whose batches
  are in ``daily_root_counts``; they are not read again.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk import schema as S
from eventrisk.operators import counts as C
from eventrisk.operators.cases import assign_cases
from eventrisk.operators.versions import EVENT_KEY, VERSION_TIME, merge_latest, new_records
from eventrisk.sources import store
from eventrisk.sources import tables as TB
from eventrisk.sources.sinks import dataset_path

log = logging.getLogger(__name__)

COUNT_KEYS = ["case_id", "SQLDATE", "EventRootCode"]
BATCH_COL = "batch"
#: Event ids in one range of the latest-version table. Ids rise with time, so new records fall in few ranges.
IDS_PER_RANGE = 1 << 22

_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.StringType()),
        T.StructField(BATCH_COL, T.StringType()),
        T.StructField("SQLDATE", T.LongType()),
        T.StructField("EventRootCode", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("submission", T.LongType()),
    ]
)

_APPLIED_SCHEMA = T.StructType([T.StructField("load", T.StringType()), T.StructField("file", T.StringType())])

# Columns compared when checking the latest table.
LATEST_COLUMNS = [
    "GLOBALEVENTID",
    "SQLDATE",
    "EventRootCode",
    "QuadClass",
    "Actor1CountryCode",
    "Actor2CountryCode",
    "ActionGeo_CountryCode",
    "NumMentions",
    "AvgTone",
    "DATEADDED",
]


def events_table(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "tables", "events")


def latest_table(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "tables", "latest_event_ranges")


def counts_table(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "tables", "daily_root_counts")


def read_events(spark: SparkSession, table: str) -> DataFrame:
    return store.read_parts(spark, table, S.NEWS_EVENTS)


def append_new_events(spark: SparkSession, incoming: DataFrame, table: str) -> int:
    """Append the distinct incoming records not yet stored; returns how many.

    Copies share their publication time, so only stored rows published within
    the incoming time range can match; that range is pushed into the scan of
    the stored table, whose files are sorted by publication time.
    """
    incoming = incoming.select(*S.NEWS_EVENTS.fieldNames())
    bounds = incoming.agg(F.min(VERSION_TIME).alias("lo"), F.max(VERSION_TIME).alias("hi")).first()
    if bounds["lo"] is None:
        return 0
    stored = read_events(spark, table).where(F.col(VERSION_TIME).between(bounds["lo"], bounds["hi"]))
    fresh = new_records(incoming, stored).persist()
    try:
        n = fresh.count()
        if n:
            store.append_part(spark, table, fresh, sort_within=[VERSION_TIME])
    finally:
        fresh.unpersist()
    return n


def ingest_news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw exports into the events table, dropping re-sent copies.

    Rerunning over the same exports leaves the table unchanged.
    """
    table = events_table(spark, data_dir)
    added = append_new_events(spark, TB.news_events(spark, data_dir), table)
    stored = read_events(spark, table)
    log.info("events table: added=%d", added)
    return stored


def upsert_latest(spark: SparkSession, incoming: DataFrame, table: str, width: int = IDS_PER_RANGE) -> DataFrame:
    """Merge records into the latest-version table by event id; returns the table."""
    touched = {r[0] for r in incoming.select(store.key_range(EVENT_KEY, width)).distinct().collect()}
    if touched:
        merged = merge_latest(store.read_ranges(spark, table, S.NEWS_EVENTS, touched), incoming)
        store.write_ranges(spark, table, merged, EVENT_KEY, width)
    return store.read_ranges(spark, table, S.NEWS_EVENTS)


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each event: revisions upserted by event id."""
    stored = upsert_latest(spark, TB.news_events(spark, data_dir), latest_table(spark, data_dir))
    return stored.select(*LATEST_COLUMNS)


# ------------------------------------------------------- incremental counts


def _current(parts: DataFrame, batch_col: str = BATCH_COL) -> DataFrame:
    """The counts of each batch's last submission."""
    last = parts.groupBy(batch_col).agg(F.max("submission").alias("submission"))
    return parts.join(last, [batch_col, "submission"])


def fold_batches(spark: SparkSession, assigned: DataFrame, table: str, batch_col: str = BATCH_COL) -> int:
    """Store the counts of new or changed batches; returns how many there were.

    ``assigned`` holds case-assigned records with a batch key. A batch's counts
    replace those of its earlier submissions, so a batch delivered in part and
    then whole, or counted before a case was added, ends with the full count,
    and one submitted again unchanged adds nothing.
    """
    parts = store.read_parts(spark, table, _COUNTS_SCHEMA)
    keys = ["case_id", batch_col, "SQLDATE", "EventRootCode", "event_count"]

    def state(counts: DataFrame) -> DataFrame:
        row = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in keys)).cast("decimal(38,0)")
        return counts.groupBy(batch_col).agg(F.count("*").alias("n"), F.sum(row).alias("rows"))

    counts = C.daily_root_counts(assigned, ["case_id", batch_col]).select(*keys).persist()
    try:
        changed = state(counts).join(state(_current(parts, batch_col)), [batch_col, "n", "rows"], "left_anti").select(batch_col)
        batches = changed.count()
        if batches:
            submission = (parts.agg(F.max("submission")).first()[0] or 0) + 1
            fresh = counts.join(changed, batch_col).withColumn("submission", F.lit(submission).cast("long"))
            store.append_part(spark, table, fresh.select(*_COUNTS_SCHEMA.fieldNames()))
    finally:
        counts.unpersist()
    return batches


def folded_counts(spark: SparkSession, table: str, loads: list[str] | None = None) -> DataFrame:
    """The stored counts summed over batches: per case, day and raw root code.

    ``loads`` leaves out batches whose name begins with another load.
    """
    parts = _current(store.read_parts(spark, table, _COUNTS_SCHEMA))
    if loads is not None:
        parts = parts.where(F.substring_index(BATCH_COL, " ", 1).isin(loads))
    return parts.groupBy(*COUNT_KEYS).agg(F.sum("event_count").cast("long").alias("event_count"))


def publication_day_batches(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Case-assigned records keyed by their publication day as the batch."""
    assigned = assign_cases(events, cases, keep=["SQLDATE", "EventRootCode", VERSION_TIME])
    return assigned.withColumn(BATCH_COL, F.date_format(VERSION_TIME, "yyyy-MM-dd"))


def _file_loads(applied: DataFrame, files: dict[str, str]) -> tuple[list[str], list[str]]:
    """(loads that still hold, files to count), given the record of applied files and the state of those there now.

    A load was counted as a whole, so it is void once one of its files is changed or gone; its other files are counted again.
    """
    loads: dict[str, set[str]] = {}
    for load, file in applied.distinct().collect():
        loads.setdefault(load, set()).add(file)
    there, done, valid = set(files.values()), set(), []
    for load, states in sorted(loads.items()):
        # Two runs side by side may have counted the same file; one of them is enough.
        if states <= there and not states & done:
            valid.append(load)
            done |= states
    return valid, sorted(path for path, state in files.items() if state not in done)


def incremental_daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each publication day's records into stored per-case daily counts.

    Only event files that no earlier run has applied are read. Every publication
    day in them is one batch, added to the counts of that day from other files,
    so the table is the full recount after any rerun or late delivery. A changed
    case table makes every file count anew.
    """
    table, record = counts_table(spark, data_dir), dataset_path(spark, data_dir, "tables", "applied_event_files")
    cases = store.fingerprint(spark, TB.table_path(data_dir, "study_cases"))
    files = {path: f"{cases}:{state}" for path, state in store.file_states(spark, TB.table_path(data_dir, "news_events")).items()}
    loads, new = _file_loads(store.read_parts(spark, record, _APPLIED_SCHEMA), files)
    if new:
        # Named by its files, so that a run that died before the record was written finds its own batches again.
        load = hashlib.sha1("\n".join(files[path] for path in new).encode()).hexdigest()
        batches = publication_day_batches(TB.read_table(spark, new, S.NEWS_EVENTS), TB.study_cases(spark, data_dir))
        named = batches.withColumn(BATCH_COL, F.concat_ws(" ", F.lit(load), BATCH_COL))
        log.info("daily counts: files=%d batches applied=%d", len(new), fold_batches(spark, named, table))
        store.append_part(spark, record, spark.createDataFrame([(load, files[path]) for path in new], _APPLIED_SCHEMA))
        loads.append(load)
    return folded_counts(spark, table, loads)
