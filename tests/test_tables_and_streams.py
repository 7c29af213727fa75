"""Stored tables, incremental merges, streams that resume, the model and the file reader."""

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventrisk import schema as S
from eventrisk.operators import counts as C
from eventrisk.operators import model
from eventrisk.operators.cases import assign_cases
from eventrisk.operators.versions import latest_versions
from eventrisk.plans.ingest_jobs import (
    append_new_events,
    fold_batches,
    folded_counts,
    incremental_daily_counts_merge,
    read_events,
    upsert_latest,
)
from eventrisk.plans import event_jobs as E
from eventrisk.plans.event_jobs import series_from_warehouse
from eventrisk.plans.series import labeled_series
from eventrisk.plans.stream_jobs import streaming_latest_versions
from eventrisk.sources import store
from eventrisk.sources import tables as TB
from eventrisk.sources.sinks import derived_path, write_and_reload
from eventrisk.sources.labeled_files import read_labeled_folder, read_stored_series
from eventrisk.sources.warehouse import MONTH, case_months, month_of
from eventrisk.streaming import case_stream as CS


def rows_of(df_or_rows):
    """Rows as a sorted list of tuples; NULLs sort by their text form."""
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((tuple(r) for r in rows), key=repr)


def events_frame(spark, n=300, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        d = dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randrange(20))
        added = dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=15 * rnd.randrange(400))
        rec = {f: None for f in S.NEWS_EVENTS.fieldNames()}
        rec.update(
            GLOBALEVENTID=i, SQLDATE=d.year * 10000 + d.month * 100 + d.day, IsRootEvent=1, EventCode="010",
            EventRootCode=rnd.choice(["01", "4", None, "--", "20"]), QuadClass=rnd.randrange(1, 5),
            NumMentions=1, NumSources=1, NumArticles=1, AvgTone=0.0, DATEADDED=added,
            Actor1CountryCode=rnd.choice(["AAA", "BBB", None]), ActionGeo_CountryCode=rnd.choice(["AA", None]),
        )
        rows.append(tuple(rec[f] for f in S.NEWS_EVENTS.fieldNames()))
    rows += rows[:15]  # re-sent copies
    return spark.createDataFrame(rows, S.NEWS_EVENTS)


def cases_frame(spark):
    return spark.createDataFrame(
        [("a", ["AAA", "AA"], 20220101, 20220115, dt.date(2022, 1, 12), 30),
         ("b", ["BBB"], 20220103, 20220131, None, 30)],
        S.STUDY_CASES,
    )


def test_events_table_rerun_adds_nothing(spark, tmp_path):
    table = str(tmp_path / "events")
    ev = events_frame(spark)
    first = append_new_events(spark, ev, table)
    assert first == ev.distinct().count()
    assert append_new_events(spark, ev, table) == 0
    assert rows_of(read_events(spark, table)) == rows_of(ev.distinct())


def test_fold_batches_any_order_once(spark, tmp_path):
    ev = events_frame(spark)
    cases = cases_frame(spark)
    assigned = assign_cases(ev, cases, keep=["SQLDATE", "EventRootCode", "DATEADDED"]).withColumn(
        "batch", F.date_format("DATEADDED", "yyyy-MM-dd")
    )
    batches = [r[0] for r in assigned.select("batch").distinct().collect()]
    random.Random(0).shuffle(batches)
    table = str(tmp_path / "counts")
    half = batches[: len(batches) // 2]
    fold_batches(spark, assigned.where(F.col("batch").isin(half)), table)
    fold_batches(spark, assigned.where(F.col("batch").isin(half[:3])), table)  # submitted twice
    fold_batches(spark, assigned, table)
    want = C.daily_root_counts(assigned)
    assert rows_of(folded_counts(spark, table).select(*want.columns)) == rows_of(want)


def test_fold_batches_replaces_a_partly_delivered_day(spark, tmp_path):
    assigned = assign_cases(events_frame(spark), cases_frame(spark), keep=["SQLDATE", "EventRootCode"]).withColumn("batch", F.lit("day"))
    table = str(tmp_path / "counts")
    assert fold_batches(spark, assigned.limit(1), table) == 1
    assert fold_batches(spark, assigned, table) == 1
    assert fold_batches(spark, assigned, table) == 0
    want = C.daily_root_counts(assigned)
    assert rows_of(folded_counts(spark, table).select(*want.columns)) == rows_of(want)


def test_daily_counts_read_only_files_not_yet_applied(spark, tmp_path):
    folder = tmp_path / "events-by-file"
    cases_frame(spark).write.parquet(str(folder / "study_cases.parquet"))
    events = folder / "news_events.parquet"

    def deliver(seed):
        events_frame(spark, seed=seed).coalesce(1).write.mode("append").parquet(str(events))

    def files():
        return {p for p in events.iterdir() if p.suffix == ".parquet"}

    def counts():
        return rows_of(incremental_daily_counts_merge(spark, str(folder)))

    def recount():
        assigned = assign_cases(spark.read.parquet(str(events)), cases_frame(spark), keep=["SQLDATE", "EventRootCode"])
        return rows_of(C.daily_root_counts(assigned).select("case_id", "SQLDATE", "EventRootCode", "event_count"))

    deliver(1)
    assert counts() == recount()
    first = files()
    deliver(2)  # more records of the same publication days
    want = recount()
    # From here on the first file can't be read, though its size and time are as before.
    contents = {}
    for path in first:
        state = path.stat()
        contents[path] = path.read_bytes()
        path.write_bytes(bytes(state.st_size))
        os.utime(path, ns=(state.st_atime_ns, state.st_mtime_ns))
    assert counts() == want
    assert counts() == want
    # A file that is written anew is counted anew, in place of what it held before.
    for path in first:
        path.write_bytes(contents[path])
    assert counts() == want


def test_approximate_counts_stay_within_five_percent(spark, mid_dir):
    events = TB.news_events(spark, mid_dir).where("Actor1CountryCode IS NOT NULL")
    month = F.to_date(F.substring(F.col("SQLDATE").cast("string"), 1, 6), "yyyyMM").alias("month")
    exact = events.groupBy(F.col("Actor1CountryCode").alias("country"), month).agg(F.count_distinct("GLOBALEVENTID").alias("n"))
    both = E.approx_monthly_country_events(spark, mid_dir).join(exact, ["country", "month"])
    assert both.count() == exact.count()
    assert both.where("abs(events - n) > 0.05 * n").count() == 0


def test_results_outlive_a_second_write_and_inputs_name_derived_tables(spark, tmp_path):
    first = write_and_reload(spark, spark.range(3), "twice_written")
    write_and_reload(spark, spark.range(5), "twice_written")
    assert first.count() == 3
    data = str(tmp_path)
    spark.range(2).write.parquet(f"{data}/t.parquet")
    before = derived_path(spark, data, ["t"], "tables", "x")
    assert before == derived_path(spark, data, ["t"], "tables", "x")
    assert spark.sparkContext.applicationId not in before
    spark.range(1).write.mode("append").parquet(f"{data}/t.parquet")
    assert before != derived_path(spark, data, ["t"], "tables", "x")


def test_count_stream_resumes_without_loss_or_double_count(spark, tmp_path):
    ev = events_frame(spark, n=400, seed=3)
    cases = cases_frame(spark)
    ordered = sorted(ev.collect(), key=lambda r: (r["DATEADDED"], r["GLOBALEVENTID"]))
    src = tmp_path / "src"
    src.mkdir()
    chunks = [ordered[i:i + 70] for i in range(0, len(ordered), 70)]
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "ck")

    def add_files(parts, start):
        for k, part in enumerate(parts):
            spark.createDataFrame(part, S.NEWS_EVENTS).coalesce(1).write.parquet(str(src / f"batch{start + k:03d}"))

    add_files(chunks[:3], 0)
    stream = CS.event_stream(spark, str(src / "*"), files_per_batch=1)
    CS.maintain_case_counts(spark, stream, cases, table, checkpoint)
    add_files(chunks[3:], 3)  # records arriving after the first run stopped
    stream = CS.event_stream(spark, str(src / "*"), files_per_batch=2)
    got = CS.root_counts(CS.maintain_case_counts(spark, stream, cases, table, checkpoint))
    want = C.daily_root_counts(assign_cases(ev, cases, keep=["SQLDATE", "EventRootCode"]))
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    assert len(store.versions(spark, table)) >= 2


def test_model_fit_save_reload_and_importance(spark, tmp_path):
    from eventrisk.operators import model as M

    rnd = random.Random(8)
    feats = ["f1", "f2", "f3"]
    rows = []
    for i in range(400):
        y = 1 if i % 5 == 0 else 0
        rows.append((y, rnd.gauss(2.0 * y, 0.5), rnd.random(), rnd.random()))
    df = spark.createDataFrame(rows, "is_anomaly int, f1 double, f2 double, f3 double")
    model = M.fit(df, feats, positive_weight=4.0)
    path = str(tmp_path / "model")
    M.save(model, path)
    scored = M.score(model, df, feats).select("is_anomaly", "Predicted_Probability")
    again = M.score(M.load(path, spark.newSession()), df, feats).select("Predicted_Probability")
    a = [r[0] for r in scored.select("Predicted_Probability").collect()]
    b = [r[0] for r in again.collect()]
    assert a == b
    assert all(0.0 <= p <= 1.0 for p in a)
    pos = [r[1] for r in scored.collect() if r[0] == 1]
    neg = [r[1] for r in scored.collect() if r[0] == 0]
    assert sum(pos) / len(pos) > sum(neg) / len(neg) + 0.5
    imp = M.gain_importance(spark, path, feats).collect()
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1))
    splits = M.split_gains(spark, path).collect()
    by_feature = {}
    for r in splits:
        by_feature.setdefault(feats[r.feature_index], []).append(r.gain)
    for r in imp:
        assert r.importance == pytest.approx(sum(by_feature[r.feature]) / len(by_feature[r.feature]))
    assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)
    # The informative feature carries most of the loss reduction.
    assert max(by_feature, key=lambda f: sum(by_feature[f])) == "f1"
    assert imp[0].feature == "f1"


def test_labeled_folder_reader(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    codes = S.ROOT_CODES
    base = pd.DataFrame({"date": ["2022-01-01", "2022-01-02"], **{c: [0.5, 0.25] for c in codes},
                         "is_anomaly": [0, 1]})
    base.to_csv(folder / "labeled_first_case.csv", index=False)
    other = base.rename(columns={c: f"root_{c}" for c in codes})
    other = other[list(reversed(other.columns))].drop(columns=["root_20"])
    other.to_csv(folder / "labeled_second.csv", index=False)
    # Made up for the test: a file that is not a table.
    (folder / "labeled_bad.csv").write_bytes(b"\xff\xfe\x00garbage")
    (folder / "notes.txt").write_text("ignored: not a csv file")
    (folder / "labeled_cell [1].csv").write_text("date,01,is_anomaly\n2022-01-01,0.5,0\n2022-01-02,oops,1\n")
    (folder / "header.csv").write_text("date,01\n")
    rejects = str(tmp_path / "rejects")
    got = read_labeled_folder(spark, str(folder), rejects)
    rows = {(r.case_id, r.date): r for r in got.collect()}
    assert set(rows) == {(c, dt.date(2022, 1, d)) for c in ("first_case", "second") for d in (1, 2)}
    assert rows[("second", dt.date(2022, 1, 2))]["01"] == 0.25
    assert rows[("second", dt.date(2022, 1, 2))]["20"] is None
    assert rows[("first_case", dt.date(2022, 1, 2))]["is_anomaly"] == 1.0
    bad = spark.read.parquet(rejects).collect()
    assert {r.case_id: r.error for r in bad} == {"bad": "no date column", "cell [1]": "01: oops", "header": "no rows"}


def test_stored_series_comes_back_exactly_or_stops(spark, tmp_path):
    cases = ["", " a ", 'x,"y"', "l1\nl2", "l1\r\nl2", "007", "NULL", "nan", "\u00e9\u4e2d", '"', "a\\"]
    rows = [(c, dt.date(2022, 1, 1), 0.1 + i / 3, None) for i, c in enumerate(cases)]
    stored = spark.createDataFrame(rows, "case_id string, date date, `01` double, is_anomaly double")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    stored.select("date", "is_anomaly", "01", "case_id").write.options(**options).csv(str(tmp_path / "series"))
    got = read_stored_series(spark, str(tmp_path / "series"))
    assert got.columns == ["case_id", "date", *S.ROOT_CODES, "is_anomaly"]
    assert rows_of(got.select(*stored.columns)) == rows_of(stored)
    (tmp_path / "no_day.csv").write_text("case_id,01\na,0.5\n")
    with pytest.raises(ValueError, match="no date column"):
        read_stored_series(spark, str(tmp_path / "no_day.csv"))
    for k, line in enumerate(["2022-01-01,5x", "2022-13-01,0.5", ",0.5"]):
        (tmp_path / f"bad{k}.csv").write_text(f"date,01\n{line}\n")
        with pytest.raises(Exception, match="unreadable"):
            read_stored_series(spark, str(tmp_path / f"bad{k}.csv")).collect()
        for column in ("case_id", "date", "01", "02", "is_anomaly"):
            with pytest.raises(Exception, match="unreadable"):
                read_stored_series(spark, str(tmp_path / f"bad{k}.csv")).select(column).collect()


def test_stream_source_path_for_single_file(spark, tmp_path):
    p = tmp_path / "one.parquet"
    spark.range(3).write.parquet(str(tmp_path / "folder"))
    part = next(f for f in os.listdir(tmp_path / "folder") if f.endswith(".parquet"))
    os.rename(tmp_path / "folder" / part, p)
    glob = CS.stream_source_path(spark, str(p))
    assert glob.endswith("[t]")
    assert CS.stream_source_path(spark, str(tmp_path / "folder")) == str(tmp_path / "folder")


def test_checkpoint_dir_kept_when_set(spark):
    from eventrisk.sources.sinks import checkpoint_dir

    before = spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir(spark) == before


def test_event_features_are_stored_per_input_folder(spark, small_dir, odd_dir):
    from eventrisk.operators.rolling import rolling_per_key
    from eventrisk.plans import series as SE
    from eventrisk.plans.feature_jobs import event_features
    from eventrisk.sources import tables as TB

    for folder in (small_dir, odd_dir):
        series = SE.labeled_series(TB.news_events(spark, folder), TB.study_cases(spark, folder))
        built = rolling_per_key(series, S.ROOT_CODES, 30)
        first = event_features(spark, folder)
        assert first.columns == built.columns
        assert rows_of(first) == rows_of(built)
        assert rows_of(event_features(spark, folder)) == rows_of(first)


def test_merge_rewrites_only_the_ranges_it_touches(spark, tmp_path, small_dir):
    table = str(tmp_path / "latest")
    events = TB.news_events(spark, small_dir)
    low, high = events.agg(F.min("GLOBALEVENTID"), F.max("GLOBALEVENTID")).first()
    width = (high - low) // 10
    late = F.col("GLOBALEVENTID") > high - width // 2
    files = lambda: {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    upsert_latest(spark, events.where(~late), table, width)
    before = files()
    got = upsert_latest(spark, events.where(late), table, width)
    assert before.items() <= files().items()
    new = {p.parent.name for p in files().keys() - before.keys()}
    assert 1 <= len(new) <= 2 and len({p.parent.name for p in before}) >= 10
    whole = latest_versions(events)
    assert got.count() == whole.count() and got.exceptAll(whole).isEmpty()
    assert upsert_latest(spark, events.limit(0), table, width).count() == whole.count()


def test_series_from_catalog_tables_and_folders_read_only_needed_months(spark, tmp_path, small_dir):
    events = TB.news_events(spark, small_dir).withColumn(MONTH, month_of("SQLDATE"))
    cases = TB.study_cases(spark, small_dir).orderBy("case_id").limit(3)
    months = set(case_months(cases))
    stored = tmp_path / "by_month"
    events.repartition(MONTH).write.partitionBy(MONTH).option("path", str(stored)).saveAsTable("events_by_month")
    cases.write.option("path", str(tmp_path / "cases")).saveAsTable("some_cases")
    events.drop(MONTH).withColumn("more", F.lit(1)).orderBy(F.rand(1)).write.partitionBy("QuadClass").parquet(str(tmp_path / "plain"))
    outside = [p for p in stored.rglob("*.parquet") if int(p.parent.name.split("=")[1]) not in months]
    assert outside
    for path in outside:
        # Made-up damage in months that no case needs.
        path.write_bytes(b"not a table")
    wanted = labeled_series(events, cases)
    for got in (
        series_from_warehouse(spark, "events_by_month", "some_cases"),
        series_from_warehouse(spark, str(tmp_path / "plain"), str(tmp_path / "cases")),
    ):
        assert got.count() == wanted.where("true").count() > 0
        assert got.exceptAll(wanted).isEmpty()
    for missing in ("no_such_table", "some_cases"):
        with pytest.raises(AnalysisException):
            series_from_warehouse(spark, missing, "some_cases")


def test_merging_latest_versions_sends_each_record_once(spark, small_dir, tmp_path, monkeypatch):
    plans = []
    write = store.write_ranges

    def noted(spark, table, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(spark, table, df, *args)

    monkeypatch.setattr(store, "write_ranges", noted)
    events = TB.news_events(spark, small_dir)
    merged = upsert_latest(spark, events, str(tmp_path / "latest"))
    assert merged.count() == events.select("GLOBALEVENTID").distinct().count()
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_streamed_versions_are_sent_once_a_batch(spark, small_dir, tmp_path, monkeypatch):
    folder = tmp_path / "arrived"
    events = TB.news_events(spark, small_dir)
    events.coalesce(1).write.parquet(str(folder / "news_events.parquet"))
    plans = []
    write = store.write_ranges

    def noted(spark, table, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(spark, table, df, *args)

    monkeypatch.setattr(store, "write_ranges", noted)
    assert streaming_latest_versions(spark, str(folder)).count() == events.select("GLOBALEVENTID").distinct().count()
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_ranges_are_stored_small(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id AS k", "concat('https://news.example/', sha2(cast(id % 5000 AS string), 256)) AS url")
    rows.coalesce(1).write.parquet(str(tmp_path / "plain"))
    store.write_ranges(spark, str(tmp_path / "ranges"), rows.coalesce(1), "k", 1 << 22)

    def size(folder):
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    assert size(tmp_path / "ranges") < 0.8 * size(tmp_path / "plain")


def test_training_rows_are_spread_only_when_many(spark):
    """Every task of the fit sends histograms of the same size, however few rows it has."""
    assert model.training_partitions(spark, 0) == model.training_partitions(spark, 100_000) == 1
    assert model.training_partitions(spark, 10**9) == spark.sparkContext.defaultParallelism
