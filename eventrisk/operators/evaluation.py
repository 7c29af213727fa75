"""Evaluating scores: classification report, precision-recall curve, alert runs.

Everything is expressed as aggregations and windows over the scored rows.
Running sums over a global order (the precision-recall curve) are built in
two levels, per score bucket and inside each bucket, so no task ever holds
all distinct scores.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.5

# Distinct scores are cut into this many buckets of about equal size for the
# running sums, at edges taken from approximate quantiles, so a model whose
# scores crowd near 0 or 1 does not load one bucket with most of them.
SCORE_BUCKETS = 4096


def predict(scored: DataFrame, prob_col: str = "Predicted_Probability", threshold: float = THRESHOLD) -> Column:
    """1 when the probability is strictly above ``threshold``, else 0."""
    return F.when(F.col(prob_col) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    # Undefined ratios (0 / 0) count as 0.
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def confusion(scored: DataFrame, label_col: str, prob_col: str, threshold: float = THRESHOLD) -> DataFrame:
    """One row: tp, fp, fn, tn at ``threshold``."""
    y = F.col(label_col)
    p = predict(scored, prob_col, threshold)
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def class_metrics(conf: DataFrame) -> DataFrame:
    """Precision, recall and F1 of class 1 from a confusion row."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p = _ratio(tp, tp + fp)
    r = _ratio(tp, tp + fn)
    return conf.select(p.alias("precision"), r.alias("recall")).withColumn(
        "f1", _f1(F.col("precision"), F.col("recall"))
    )


def classification_report(scored: DataFrame, label_col: str = "Actual_Anomaly",
                          prob_col: str = "Predicted_Probability", threshold: float = THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and macro/weighted averages."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("Normal (0)", p0, r0, f1_0, s0),
        row("Anomaly (1)", p1, r1, f1_1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )
    return confusion(scored, label_col, prob_col, threshold).select(F.inline(rows))


def _with_score_bucket(per_value: DataFrame, value_col: str) -> DataFrame:
    """Add ``_b``: the value's bucket, rising with the value, buckets of about equal size.

    The edges are approximate quantiles of the (distinct) values, one number
    per bucket, read in one aggregation; ``Bucketizer`` places each value by
    binary search over them.
    """
    probs = [i / SCORE_BUCKETS for i in range(1, SCORE_BUCKETS)]
    edges = per_value.agg(F.percentile_approx(value_col, probs, 10 * SCORE_BUCKETS).alias("e")).first()["e"]
    inner = sorted({float(e) for e in (edges or []) if e is not None})
    splits = [float("-inf"), *inner, float("inf")]
    out = Bucketizer(splits=splits, inputCol=value_col, outputCol="_b", handleInvalid="keep").transform(per_value)
    return out.withColumn("_b", F.col("_b").cast("int"))


def _running_desc(per_value: DataFrame, value_col: str, sums: list[str]) -> DataFrame:
    """Running sums of ``sums`` over ``value_col`` in descending order, value included.

    Level one: totals per bucket of the value, with a running sum over the
    buckets (at most ``SCORE_BUCKETS`` + 1 rows, NULL scores in the last). Level two: a running sum
    inside each bucket. Their sum is the running sum over the whole order.
    Grand totals come along as ``total_<c>``.
    """
    rows = _with_score_bucket(per_value, value_col)
    per_bucket = rows.groupBy("_b").agg(*[F.sum(c).alias(c) for c in sums])
    above = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_bucket.select(
        "_b",
        *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(c).over(everything).alias(f"total_{c}") for c in sums],
    )
    inside = Window.partitionBy("_b").orderBy(F.desc(value_col)).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(F.broadcast(offsets), "_b").select(
        value_col,
        *sums,
        *[(F.col(f"_off_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}") for c in sums],
        *[f"total_{c}" for c in sums],
    )


def precision_recall_curve(scored: DataFrame, label_col: str = "Actual_Anomaly",
                           prob_col: str = "Predicted_Probability") -> DataFrame:
    """Precision and recall of class 1 at every distinct score, with the curve's area.

    At threshold t every row with score >= t is predicted 1. The area is the
    sum, over thresholds from high to low, of (recall - previous recall) *
    precision, starting from recall 0; the recall step at t is the positives
    scored exactly t over all positives.
    """
    per_value = scored.groupBy(F.col(prob_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count(F.lit(1)).alias("all")
    )
    cum = _running_desc(per_value, "threshold", ["pos", "all"])
    curve = cum.select(
        "threshold",
        _ratio(F.col("cum_pos"), F.col("cum_all")).alias("precision"),
        _ratio(F.col("cum_pos"), F.col("total_pos")).alias("recall"),
        _ratio(F.col("pos"), F.col("total_pos")).alias("_step"),
    )
    # The area is one number; it is attached to every threshold through a
    # broadcast join on a constant key.
    area = curve.agg(F.coalesce(F.sum(F.col("_step") * F.col("precision")), F.lit(0.0)).alias("auc"))
    return (
        curve.withColumn("_k", F.lit(1))
        .join(F.broadcast(area.withColumn("_k", F.lit(1))), "_k")
        .select("threshold", "precision", "recall", "auc")
    )


def alert_episodes(profile: DataFrame, prob_col: str = "Predicted_Probability",
                   threshold: float = THRESHOLD, key: str = "case_id") -> DataFrame:
    """Maximal runs of consecutive high rows (score above ``threshold``) per key.

    Rows are consecutive in date order within the key (days without a row do
    not break a run). A run is labelled by the row number among all rows
    minus the row number among the key's high rows, which is constant along
    a run; the windows are per key, bounded by the key's days.
    """
    by_date = Window.partitionBy(key).orderBy("date")
    high = F.col(prob_col) > F.lit(threshold)
    marked = profile.withColumn("_all", F.row_number().over(by_date)).where(high)
    runs = marked.withColumn("_run", F.col("_all") - F.row_number().over(by_date))
    return runs.groupBy(key, "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("rows"),
        F.max(prob_col).alias("peak"),
        *([F.first("onset").alias("onset")] if "onset" in profile.columns else []),
    ).drop("_run")
