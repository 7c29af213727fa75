"""Operators checked on small rows built here, against brute-force Python versions."""

import datetime as dt
import itertools
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventrisk import schema as S
from eventrisk.functions.codes import code_kind, normalize_code
from eventrisk.operators import evaluation as EV
from eventrisk.operators.cases import assign_cases
from eventrisk.operators.ordering import chronological_split, position_by_date
from eventrisk.operators.rolling import rolling_per_key, rolling_pooled, rolling_stats
from eventrisk.operators.versions import latest_versions, merge_latest

D0 = dt.date(2022, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def yyyymmdd(d):
    return d.year * 10000 + d.month * 100 + d.day


def event_row(**kw):
    base = {f.name: None for f in S.NEWS_EVENTS.fields}
    base.update(GLOBALEVENTID=1, SQLDATE=20220101, IsRootEvent=1, EventCode="040", QuadClass=1,
                NumMentions=1, NumSources=1, NumArticles=1, AvgTone=0.0,
                DATEADDED=dt.datetime(2022, 1, 1))
    base.update(kw)
    return tuple(base[f.name] for f in S.NEWS_EVENTS.fields)


def test_code_normalization(spark):
    codes = ["4", "04", "20", None, "--", "X", "0", "21", "123", " 04", "4 "]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = df.select("c", normalize_code("c").alias("n"), code_kind("c").alias("k")).collect()
    want_n = {"4": "04", "04": "04", "20": "20", None: None, "--": "--", "X": "0X", "0": "00",
              "21": "21", "123": "123", " 04": " 04", "4 ": "4 "}
    want_k = {"4": "padded", "04": "valid", "20": "valid", None: "null", "--": "invalid", "X": "invalid",
              "0": "invalid", "21": "invalid", "123": "invalid", " 04": "invalid", "4 ": "invalid"}
    for r in got:
        assert r["n"] == want_n[r["c"]]
        assert r["k"] == want_k[r["c"]]


def test_assign_cases_matches_brute_force(spark):
    cases = [
        ("a", ["AAA", "AA"], 20220101, 20220110, None, 30),
        ("b", ["AAA", "BBB"], 20220105, 20220120, dt.date(2022, 1, 15), 30),
        ("c", ["aaa"], 20220101, 20221231, None, 30),
    ]
    rnd = random.Random(7)
    values = ["AAA", "AA", "BBB", "aaa", "AAA ", None, "ZZZ"]
    rows = []
    for i in range(400):
        d = day(rnd.randrange(0, 25))
        rows.append(event_row(GLOBALEVENTID=i, SQLDATE=yyyymmdd(d), EventRootCode="01",
                              Actor1CountryCode=rnd.choice(values), Actor2CountryCode=rnd.choice(values),
                              ActionGeo_CountryCode=rnd.choice(values)))
    rows += rows[:20]  # repeated rows stay repeated
    events = spark.createDataFrame(rows, S.NEWS_EVENTS)
    case_df = spark.createDataFrame(cases, S.STUDY_CASES)
    got = sorted(assign_cases(events, case_df, keep=["GLOBALEVENTID"]).select("case_id", "GLOBALEVENTID")
                 .collect())
    want = []
    for r in rows:
        rec = dict(zip(S.NEWS_EVENTS.fieldNames(), r))
        for cid, countries, lo, hi, _, _ in cases:
            hit = any(rec[c] in countries for c in S.COUNTRY_COLUMNS if rec[c] is not None)
            if lo <= rec["SQLDATE"] <= hi and hit:
                want.append((cid, rec["GLOBALEVENTID"]))
    assert [tuple(r) for r in got] == sorted(want)


def test_assign_cases_before_onset_cuts_days(spark):
    cases = spark.createDataFrame([("b", ["X"], 20220101, 20220131, dt.date(2022, 1, 10), 30)], S.STUDY_CASES)
    rows = [event_row(GLOBALEVENTID=i, SQLDATE=yyyymmdd(day(i)), Actor1CountryCode="X") for i in range(20)]
    got = assign_cases(spark.createDataFrame(rows, S.NEWS_EVENTS), cases, before_onset=True, keep=["SQLDATE"])
    assert sorted(r[0] for r in got.select("SQLDATE").collect()) == [yyyymmdd(day(i)) for i in range(9)]


def test_positions_and_split(spark):
    rnd = random.Random(3)
    rows = [(f"c{rnd.randrange(5)}", day(rnd.randrange(40))) for _ in range(300)]
    rows = list({r: None for r in rows})  # unique (case, date)
    df = spark.createDataFrame(rows, "case_id string, date date")
    got = {(r.case_id, r.date): (r.pos, r.split) for r in chronological_split(df, 0.2).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    cut = math.floor(len(order) * (1 - 0.2))
    for i, r in enumerate(order):
        assert got[r] == (i, "train" if i < cut else "test")


def _pandas_rolling(pdf, cols, w):
    out = {}
    for c in cols:
        r = pdf[c].rolling(w, min_periods=w)
        out[f"{c}_mean_{w}d"] = r.mean()
        out[f"{c}_std_{w}d"] = r.std()
    return pd.DataFrame(out)


def test_rolling_per_key_and_pooled_match_pandas(spark):
    rnd = random.Random(11)
    cols = ["01", "02"]
    rows = []
    for case in ["a", "b", "c"]:
        for i in range(rnd.randrange(8, 30)):
            if rnd.random() < 0.1:
                continue  # gaps in the calendar
            v1 = None if rnd.random() < 0.05 else rnd.random()
            rows.append((case, day(i), v1, rnd.random(), rnd.choice([0, 1, None])))
    schema = "case_id string, date date, `01` double, `02` double, is_anomaly int"
    df = spark.createDataFrame(rows, schema)
    pdf = pd.DataFrame(rows, columns=["case_id", "date", "01", "02", "is_anomaly"]).astype({"01": float})
    w = 4

    got = rolling_per_key(df, cols, w).toPandas()
    parts = []
    for case, g in pdf.sort_values(["case_id", "date"]).groupby("case_id"):
        f = _pandas_rolling(g.reset_index(drop=True), cols, w)
        f.insert(0, "date", g["date"].values)
        f.insert(0, "case_id", case)
        f["is_anomaly"] = g["is_anomaly"].values
        parts.append(f)
    want = pd.concat(parts).dropna()
    assert len(got) == len(want)
    m = got.merge(want, on=["case_id", "date"], suffixes=("", "_w"))
    for c in [f"{c}_{s}_{w}d" for c in cols for s in ("mean", "std")]:
        assert (m[c] - m[c + "_w"]).abs().max() < 1e-9

    # Pooled: one sequence by date then case; a tiny block size forces padding.
    got = rolling_pooled(df, cols, w, block_rows=5).toPandas()
    seq = pdf.sort_values(["date", "case_id"]).reset_index(drop=True)
    f = _pandas_rolling(seq, cols, w)
    f.insert(0, "date", seq["date"])
    f.insert(0, "case_id", seq["case_id"])
    f["is_anomaly"] = seq["is_anomaly"]
    want = f.dropna()
    assert len(got) == len(want)
    m = got.merge(want, on=["case_id", "date"], suffixes=("", "_w"))
    assert len(m) == len(want)
    for c in [f"{c}_{s}_{w}d" for c in cols for s in ("mean", "std")]:
        assert (m[c] - m[c + "_w"]).abs().max() < 1e-9


def test_rolling_stats_give_only_rows_with_full_frames(spark):
    values = [1.0, 2.0, None, 4.0, 5.0, None, 7.0, 8.0, 9.0, 11.0]
    df = spark.createDataFrame([("a", i, v, 1.0) for i, v in enumerate(values)], "k string, i int, `01` double, `02` double")
    got = rolling_stats(df, ["01", "02"], 3, ["k"], ["i"], ["i"]).orderBy("i").collect()
    # No frame reaches over a gap to the values before it.
    assert [r.i for r in got] == [8, 9]
    assert [r["01_mean_3d"] for r in got] == pytest.approx([8.0, 28 / 3])


def test_position_ties_within_day_follow_case(spark):
    rows = [("b", day(0)), ("a", day(0)), ("a", day(1))]
    got = position_by_date(spark.createDataFrame(rows, "case_id string, date date")).orderBy("pos").collect()
    assert [(r.case_id, r.date) for r in got] == [("a", day(0)), ("b", day(0)), ("a", day(1))]


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "Actual_Anomaly int, Predicted_Probability double")


def test_classification_report_brute_force(spark):
    rnd = random.Random(5)
    pairs = [(rnd.choice([0, 0, 1]), rnd.choice([0.1, 0.5, 0.7, rnd.random()])) for _ in range(200)]
    rep = {r.label: r for r in EV.classification_report(_scored(spark, pairs)).collect()}
    tp = sum(1 for y, p in pairs if y == 1 and p > 0.5)
    fp = sum(1 for y, p in pairs if y == 0 and p > 0.5)
    fn = sum(1 for y, p in pairs if y == 1 and p <= 0.5)
    tn = sum(1 for y, p in pairs if y == 0 and p <= 0.5)

    def prf(tp, fp, fn):
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        return p, r, (2 * p * r / (p + r) if p + r else 0.0)

    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    assert rep["Anomaly (1)"].precision == pytest.approx(p1)
    assert rep["Anomaly (1)"].recall == pytest.approx(r1)
    assert rep["Normal (0)"].f1 == pytest.approx(f0)
    assert rep["accuracy"].f1 == pytest.approx((tp + tn) / len(pairs))
    assert rep["accuracy"].precision is None
    assert rep["macro avg"].f1 == pytest.approx((f0 + f1) / 2)
    s0, s1 = tn + fp, tp + fn
    assert rep["weighted avg"].recall == pytest.approx((r0 * s0 + r1 * s1) / len(pairs))
    assert rep["Anomaly (1)"].support == s1


def test_precision_recall_curve_brute_force(spark):
    rnd = random.Random(9)
    pairs = [(rnd.choice([0, 1]), round(rnd.random(), 3)) for _ in range(300)]
    pairs += [(1, 1.0), (0, 0.0), (1, 0.0)]  # edge scores
    got = {r.threshold: r for r in EV.precision_recall_curve(_scored(spark, pairs)).collect()}
    total_pos = sum(y for y, _ in pairs)
    auc, prev = 0.0, 0.0
    for t in sorted({p for _, p in pairs}, reverse=True):
        sel = [y for y, p in pairs if p >= t]
        prec = sum(sel) / len(sel)
        rec = sum(sel) / total_pos
        assert got[t].precision == pytest.approx(prec)
        assert got[t].recall == pytest.approx(rec)
        auc += (rec - prev) * prec
        prev = rec
    assert len(got) == len({p for _, p in pairs})
    assert all(r.auc == pytest.approx(auc) for r in got.values())



def test_precision_recall_curve_with_scores_crowded_near_zero(spark):
    # Most distinct scores lie below 0.001, as from a model that rarely alerts.
    rnd = random.Random(11)
    pairs = [(int(rnd.random() < 0.05), rnd.random() * 1e-3) for _ in range(6000)]
    pairs += [(int(rnd.random() < 0.6), rnd.random()) for _ in range(300)]
    pairs += [(1, 0.0005), (0, 0.0005)]  # a tied score
    per_value = _scored(spark, pairs).groupBy(F.col("Predicted_Probability").alias("threshold")).count()
    sizes = [r[0] for r in EV._with_score_bucket(per_value, "threshold").groupBy("_b").count().select("count").collect()]
    assert max(sizes) <= 4 * len({p for _, p in pairs}) / EV.SCORE_BUCKETS + 4
    got = {r.threshold: r for r in EV.precision_recall_curve(_scored(spark, pairs)).collect()}
    order = sorted(pairs, key=lambda yp: -yp[1])
    total_pos = sum(y for y, _ in pairs)
    seen = pos = 0
    by_t = {}
    for i, (y, p) in enumerate(order):
        seen, pos = seen + 1, pos + y
        if i + 1 == len(order) or order[i + 1][1] != p:
            by_t[p] = (pos / seen, pos / total_pos)
    assert len(got) == len(by_t)
    for t, (prec, rec) in by_t.items():
        assert got[t].precision == pytest.approx(prec)
        assert got[t].recall == pytest.approx(rec)

def test_alert_episodes_brute_force(spark):
    rnd = random.Random(2)
    rows = []
    for case in ["a", "b"]:
        for i in range(60):
            if rnd.random() < 0.2:
                continue
            rows.append((case, day(i), rnd.choice([0.2, 0.6, 0.9, 0.5])))
    df = spark.createDataFrame(rows, "case_id string, date date, Predicted_Probability double")
    got = sorted((r.case_id, r.start_date, r.end_date, r.rows, r.peak) for r in EV.alert_episodes(df).collect())
    want = []
    for case, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        for high, run in itertools.groupby(grp, key=lambda r: r[2] > 0.5):
            run = list(run)
            if high:
                want.append((case, run[0][1], run[-1][1], len(run), max(r[2] for r in run)))
    assert got == sorted(want)


def test_latest_versions_independent_of_batches(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(200):
        eid = rnd.randrange(60)
        t = dt.datetime(2022, 1, 1) + dt.timedelta(minutes=15 * rnd.randrange(50))
        rows.append(event_row(GLOBALEVENTID=eid, DATEADDED=t, NumMentions=rnd.randrange(100)))
    # Rows tied on event id and time must be copies, as the tables promise.
    rows = list({(r[0], r[S.NEWS_EVENTS.fieldNames().index("DATEADDED")]): r for r in rows}.values())
    rows += rows[:10]
    df = spark.createDataFrame(rows, S.NEWS_EVENTS)
    whole = sorted(latest_versions(df).collect())
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    stored = latest_versions(spark.createDataFrame(shuffled[:70], S.NEWS_EVENTS))
    for chunk in (shuffled[70:140], shuffled[140:]):
        stored = merge_latest(stored, spark.createDataFrame(chunk, S.NEWS_EVENTS))
    assert sorted(stored.collect()) == whole
    ti = S.NEWS_EVENTS.fieldNames().index("DATEADDED")
    best = {}
    for r in rows:
        if r[0] not in best or r[ti] > best[r[0]][ti]:
            best[r[0]] = r
    assert [tuple(r) for r in whole] == sorted(best.values())


def test_share_matrix_counts_unknown_codes_in_total(spark):
    from eventrisk.operators.shares import share_matrix

    rows = [("k", 20220101, c) for c in ["1", "01", "20", None, "--", "4 "]]
    df = spark.createDataFrame(rows, "case_id string, SQLDATE long, EventRootCode string")
    r = share_matrix(df).first()
    assert r["01"] == pytest.approx(2 / 6)
    assert r["20"] == pytest.approx(1 / 6)
    assert r["04"] == 0.0
    assert r["date"] == dt.date(2022, 1, 1)


def test_no_row_for_days_without_events(spark):
    from eventrisk.operators.shares import share_matrix

    rows = [("k", 20220101, "01"), ("k", 20220103, "02")]
    df = spark.createDataFrame(rows, "case_id string, SQLDATE long, EventRootCode string")
    assert share_matrix(df).count() == 2


def test_nan_shares_count_as_missing(spark):
    rows = [("a", day(i), float("nan") if i == 5 else 0.1 * i, 0) for i in range(12)]
    df = spark.createDataFrame(rows, "case_id string, date date, `01` double, is_anomaly int")
    from eventrisk.functions.codes import nan_to_null

    df = df.withColumn("01", nan_to_null("01"))
    got = rolling_per_key(df, ["01"], 3).select("date").collect()
    assert [r.date for r in got] == [day(i) for i in range(2, 12) if not (5 <= i <= 7)]


def test_require_binary_labels(spark):
    from eventrisk.operators.model import require_binary_labels

    ok = spark.createDataFrame([(0.0,), (1.0,)], "is_anomaly double")
    require_binary_labels(ok)
    for bad in [(0.5,), (None,), (float("nan"),), (2.0,)]:
        with pytest.raises(ValueError):
            require_binary_labels(spark.createDataFrame([(0.0,), bad], "is_anomaly double"))


def test_labels_lead_window(spark):
    from eventrisk.operators.labels import lead_window

    onset = dt.date(2022, 3, 1)
    rows = [(onset - dt.timedelta(days=k), onset) for k in [1, 30, 31, 0]] + [(day(0), None)]
    df = spark.createDataFrame(rows, "date date, onset date")
    got = [r[0] for r in df.select(lead_window("onset", F.lit(30))).collect()]
    assert got == [1, 1, 0, 0, 0]


def test_original_study_cases_form_a_case_table(spark):
    from eventrisk.operators.cases import control_cases, original_study_cases

    cases = original_study_cases(spark)
    assert cases.schema == S.STUDY_CASES
    assert cases.count() == 13
    assert sorted(r.case_id for r in control_cases(cases).collect()) == ["canada", "newzealand", "switzerland"]
    assert cases.where("lead_days != 30").count() == 0
