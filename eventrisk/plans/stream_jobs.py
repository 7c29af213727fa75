"""Streaming jobs: per-case tables kept current as event records arrive.

Each job streams the event export from the start (or from where its last run
stopped), runs until every available record is processed, and returns its
table. Checkpoints and tables live under the job's output folder for the
input folder, so a rerun only processes new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrisk import schema as S
from eventrisk.operators import model as M
from eventrisk.operators.cases import conflict_cases
from eventrisk.operators.rolling import rolling_per_key
from eventrisk.plans.ingest_jobs import append_new_events, read_events, upsert_latest
from eventrisk.plans.model_jobs import saved_model, timeline
from eventrisk.sources import store
from eventrisk.sources import tables as TB
from eventrisk.sources.sinks import dataset_path
from eventrisk.streaming import case_stream as CS


#: Files that one batch takes, so that a stopped first run has progress to resume from.
FILES_PER_BATCH = 200


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = dataset_path(spark, data_dir, "streams", name)
    return f"{base}/table", f"{base}/checkpoint"


def case_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Per-case counts by day, raw root code and quad class, brought up to date."""
    # Other cases need other counts of the records already seen, so they start a stream of their own.
    cases = store.fingerprint(spark, TB.table_path(data_dir, "study_cases"))
    table, checkpoint = _paths(spark, data_dir, f"case_counts-{cases}")
    events = CS.event_stream(spark, TB.table_path(data_dir, "news_events"), files_per_batch)
    return CS.maintain_case_counts(spark, events, TB.study_cases(spark, data_dir), table, checkpoint)


def streaming_daily_root_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-case daily root-code counts kept current by the event stream."""
    return CS.root_counts(case_counts(spark, data_dir))


def streaming_case_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily share table per case kept current by the event stream."""
    return CS.share_matrix_from_counts(case_counts(spark, data_dir))


def streaming_quad_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quad-class shares per case, with the onset, kept current by the stream."""
    long = CS.quad_shares_from_counts(case_counts(spark, data_dir))
    onsets = TB.study_cases(spark, data_dir).select("case_id", "onset")
    return long.join(onsets, "case_id").select("case_id", "date", "code", "share", "onset")


def streaming_conflict_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled daily series of every conflict case kept current by the stream."""
    return CS.labeled_from_counts(case_counts(spark, data_dir), conflict_cases(TB.study_cases(spark, data_dir)))


def streaming_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk timeline of every study case by the saved model, kept current by the event stream.

    A late record changes the windows of later days too. The stored timeline
    holds one row per case and day, so all of it is scored again from the
    counts and written as its next version.
    """
    model, _ = saved_model(spark, data_dir)
    series = CS.labeled_from_counts(case_counts(spark, data_dir), TB.study_cases(spark, data_dir))
    features = rolling_per_key(series, S.ROOT_CODES, S.DEFAULT_WINDOW)
    scores = timeline(M.score(model, features, S.feature_columns(S.DEFAULT_WINDOW)))
    return store.write_next(spark, _paths(spark, data_dir, "risk_scores")[0], scores)


def streaming_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the event stream to the events table, dropping re-sent copies."""
    table, checkpoint = _paths(spark, data_dir, "events")
    events = CS.event_stream(spark, TB.table_path(data_dir, "news_events"), FILES_PER_BATCH)
    CS.run_to_end(events, checkpoint, lambda batch, _id: append_new_events(batch.sparkSession, batch, table))
    return read_events(spark, table).select("GLOBALEVENTID", "DATEADDED", "SQLDATE", "EventRootCode", "NumMentions")


def streaming_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each arriving record so the table holds the latest version per event id."""
    table, checkpoint = _paths(spark, data_dir, "latest_event_ranges")
    events = CS.event_stream(spark, TB.table_path(data_dir, "news_events"), FILES_PER_BATCH)
    CS.run_to_end(events, checkpoint, lambda batch, _id: upsert_latest(batch.sparkSession, batch, table))
    latest = store.read_ranges(spark, table, S.NEWS_EVENTS)
    return latest.select("GLOBALEVENTID", "DATEADDED", "SQLDATE", "EventRootCode", "NumMentions", "AvgTone")
