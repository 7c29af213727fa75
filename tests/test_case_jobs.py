"""Jobs on named cases, countries and combined series, against other jobs or small hand-worked tables."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from eventrisk import schema as S
from eventrisk.plans import event_jobs, labeled_jobs, model_jobs, stream_jobs
from eventrisk.plans.series import labeled_series
from eventrisk.sources import tables as TB


def same(a, b):
    columns = a.columns
    rounded = [F.round(c, 12).alias(c) if t == "double" else F.col(c) for c, t in a.dtypes]
    a, b = a.select(*rounded), b.select(*columns).select(*rounded)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_explored_case_equals_its_trends(spark, odd_dir):
    got = event_jobs.explore_single_case(spark, odd_dir)
    one = F.col("case_id") == event_jobs.DEFAULT_CASE
    quads = event_jobs.quad_trend(spark, odd_dir).where(one).select("date", "code", "share", "onset")
    roots = event_jobs.root_trend(spark, odd_dir).where(one).select("date", "code", "name", "share", "is_top")
    assert got.count() == quads.count() + roots.count() > 0
    assert same(quads, got.where("analysis_type = 'QuadClass' AND name IS NULL AND is_top IS NULL"))
    assert same(roots, got.where("analysis_type = 'EventRootCode'"))
    with pytest.raises(ValueError, match="unknown study case"):
        event_jobs.explore_single_case(spark, odd_dir, "no such case")


def test_combined_series_keeps_both_sources_whole(spark, odd_dir):
    got = model_jobs.combined_labeled_series(spark, odd_dir)
    events, cases = TB.news_events(spark, odd_dir), TB.study_cases(spark, odd_dir)
    built = labeled_series(events, cases).withColumn("is_anomaly", F.col("is_anomaly").cast("double"))
    assert same(built, got.where("source = 'events'"))
    delivered = labeled_jobs.distinct_delivered(spark, odd_dir).fillna(0.0, S.ROOT_CODES)
    assert same(delivered, got.where("source = 'delivered' AND event_count IS NULL"))
    before_onset = event_jobs.conflict_cases(cases).select("case_id", "onset")
    volume = event_jobs.case_event_volume(spark, odd_dir).join(before_onset, "case_id", "left")
    volume = volume.where("onset IS NULL OR date < onset").select("case_id", "date", F.col("events").alias("event_count"))
    assert same(volume, got.where("source = 'events'"))


def test_latest_window_takes_the_newest_days_with_events(spark):
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=2 * i) for i in range(6)]
    rows = [("x", d, float(i)) for i, d in enumerate(days)] + [("y", days[0], 1.0)]
    series = spark.createDataFrame(rows, "country string, date date, v double").select(
        "country", "date", *[(F.col("v") * (k + 1)).alias(c) for k, c in enumerate(S.ROOT_CODES)]
    )
    x, y = model_jobs.latest_window(series, "country", 4).orderBy("country").collect()
    assert (x["days"], x["window_start"], x["last_date"]) == (6, days[2], days[5])
    assert x["01_mean_4d"] == 3.5
    assert x["02_std_4d"] == pytest.approx(statistics.stdev([4.0, 6.0, 8.0, 10.0]))
    assert (y["days"], y["window_start"], y["last_date"], y["01_mean_4d"]) == (1, None, days[0], None)


def test_stream_scores_and_first_alerts_follow_the_risk_profile(spark, mid_dir):
    profile = model_jobs.historical_risk_profile(spark, mid_dir)
    scores = stream_jobs.streaming_risk_scores(spark, mid_dir)
    assert same(scores, profile)
    first = {r.case_id: r for r in model_jobs.case_alert_summary(spark, mid_dir).collect()}
    assert set(first) == {r.case_id for r in TB.study_cases(spark, mid_dir).collect()}
    days = profile.collect()
    for case, row in first.items():
        own = [r for r in days if r.case_id == case]
        alerts = sorted((r.date, r.split) for r in own if r.Predicted_Probability > 0.5)
        assert row.scored_days == len(own)
        assert (row.first_alert, row.split) == (alerts[0] if alerts else (None, None))


def test_results_built_from_stored_tables_do_not_scan_the_events_again(spark, odd_dir):
    for job in (event_jobs.root_trend, event_jobs.unified_labeled_series, event_jobs.explore_single_case):
        assert not any("news_events" in file for file in job(spark, odd_dir).inputFiles())
