"""Training, evaluating and applying the conflict early-warning classifier.

The classifier is fitted once per input folder and application on the train
rows of the event-built features, saved, and its holdout timeline written;
the reports read that timeline, and the scoring jobs load the saved model. A
report run without a saved model fits it first, so each job also works alone.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.operators import evaluation as EV
from eventrisk.operators import model as M
from eventrisk.operators.labels import invalid_label
from eventrisk.operators.rolling import rolling_per_key, rolling_stats
from eventrisk.plans.event_jobs import country_daily_shares
from eventrisk.plans.feature_jobs import event_features, event_series, positive_weight, split_features
from eventrisk.plans.labeled_jobs import distinct_delivered, rolling_features_per_case
from eventrisk.schema import DEFAULT_WINDOW, ROOT_CODES, feature_columns
from eventrisk.sources import store
from eventrisk.sources import tables as TB
from eventrisk.sources.sinks import derived_path, write_and_reload, write_table

log = logging.getLogger(__name__)

SWEEP_WINDOWS = (7, 14, 30)
MODEL_NAME = "early_warning"


def model_path(spark: SparkSession, data_dir: str, name: str = MODEL_NAME) -> str:
    return derived_path(spark, data_dir, ["news_events", "study_cases"], "models", name)


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return derived_path(spark, data_dir, ["news_events", "study_cases"], "tables", name)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    if store.exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return None


def fit_on_split(split: DataFrame, feature_cols: list[str]):
    """Validate labels, weigh positives and fit on the 'train' rows.

    Returns the model and the weight row (negatives, positives, weight).
    """
    M.require_binary_labels(split)
    train = split.where(F.col("split") == "train")
    weight = positive_weight(train).first()
    model = M.fit(train, feature_cols, weight["weight"], n_rows=weight["negatives"] + weight["positives"])
    return model, weight


def timeline(scored: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return scored.select(
        "case_id",
        "date",
        F.col("is_anomaly").cast("int").alias("Actual_Anomaly"),
        "Predicted_Probability",
        *(extra or []),
    )


def train_early_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train rows of the event-built features; return holdout scores.

    Saves the model and writes the holdout timeline for the reports.
    """
    feats = feature_columns(DEFAULT_WINDOW)
    split = split_features(event_features(spark, data_dir, DEFAULT_WINDOW))
    model, weight = fit_on_split(split, feats)
    M.save(model, model_path(spark, data_dir))
    holdout = timeline(M.score(model, split.where(F.col("split") == "test"), feats))
    path = _table_path(spark, data_dir, "holdout_timeline")
    write_table(holdout, path)
    log.info("model trained with positive weight %.4f; saved", weight["weight"])
    return spark.read.parquet(path).select(*holdout.columns)


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored holdout timeline, fitting the model first when there is none."""
    stored = _stored(spark, _table_path(spark, data_dir, "holdout_timeline"))
    return stored if stored is not None else train_early_warning_model(spark, data_dir)


def saved_model(spark: SparkSession, data_dir: str):
    """The saved model, fitting and saving it first when there is none."""
    path = model_path(spark, data_dir)
    if not store.exists(spark, f"{path}/metadata/_SUCCESS"):
        train_early_warning_model(spark, data_dir)
    return M.load(path), path


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class on the holdout rows."""
    return EV.classification_report(holdout_scores(spark, data_dir))


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout probabilities turned into 0/1 at threshold 0.5 (strictly above)."""
    h = holdout_scores(spark, data_dir)
    return h.select("case_id", "date", "Predicted_Probability", EV.predict(h).alias("prediction"))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct holdout score, with the area."""
    return EV.precision_recall_curve(holdout_scores(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 features with the largest mean gain per split in the saved model."""
    _, path = saved_model(spark, data_dir)
    return M.gain_importance(spark, path, feature_columns(DEFAULT_WINDOW), top=15)


def historical_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored by the saved model, with its split: the risk timeline."""
    model, _ = saved_model(spark, data_dir)
    feats = feature_columns(DEFAULT_WINDOW)
    split = split_features(event_features(spark, data_dir, DEFAULT_WINDOW))
    profile = timeline(M.score(model, split, feats), ["split"])
    return write_and_reload(spark, profile, "risk_profile")


def risk_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive high-risk days per case, with their lead before onset."""
    profile = historical_risk_profile(spark, data_dir)
    onsets = TB.study_cases(spark, data_dir).select("case_id", "onset")
    runs = EV.alert_episodes(profile.join(onsets, "case_id", "left"))
    return runs.select(
        "case_id",
        "start_date",
        "end_date",
        "rows",
        "peak",
        F.datediff("onset", "start_date").cast("int").alias("days_before_onset"),
    )


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, load the model in a new session and score the test rows with both."""
    feats = feature_columns(DEFAULT_WINDOW)
    split = split_features(event_features(spark, data_dir, DEFAULT_WINDOW))
    model, _ = fit_on_split(split, feats)
    path = model_path(spark, data_dir, "reload_check")
    M.save(model, path)
    test = split.where(F.col("split") == "test")
    test_path = _table_path(spark, data_dir, "reload_check_rows")
    write_table(test, test_path)

    # A separate session (own configuration and catalog) reads the stored
    # rows and the saved model, as a later scoring run would.
    other = spark.newSession()
    reloaded = M.load(path, other)
    again = M.score(reloaded, other.read.parquet(test_path), feats, "p_reloaded")
    again_path = _table_path(spark, data_dir, "reload_check_scores")
    write_table(again.select("case_id", "date", "p_reloaded"), again_path)

    fitted = M.score(model, spark.read.parquet(test_path), feats, "p_fitted")
    return fitted.select("case_id", "date", "p_fitted").join(
        spark.read.parquet(again_path), ["case_id", "date"]
    )


def train_on_labeled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the delivered labeled series and return the holdout scores.

    Rows with labels other than 0 and 1 are set aside (and counted) first.
    """
    delivered = distinct_delivered(spark, data_dir)
    bad = delivered.where(invalid_label("is_anomaly"))
    set_aside = bad.count()
    (log.warning if set_aside else log.info)("labeled-days model: rows set aside for invalid labels: %d", set_aside)
    feats = feature_columns(DEFAULT_WINDOW)
    features = rolling_per_key(delivered.where(~invalid_label("is_anomaly")), ROOT_CODES, DEFAULT_WINDOW)
    # The stored feature table cuts the lineage before the split and the fit.
    split = split_features(write_and_reload(spark, features, "labeled_features_30d"))
    model, _ = fit_on_split(split, feats)
    M.save(model, model_path(spark, data_dir, "labeled_days"))
    return timeline(M.score(model, split.where(F.col("split") == "test"), feats))


def window_size_sweep(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = SWEEP_WINDOWS) -> DataFrame:
    """Fit and evaluate one classifier per feature window size.

    The fits are independent, so they are submitted from one thread each, as
    MLlib's own parameter search does: each fit is a long series of short
    Spark jobs, and running them side by side keeps the executors busy
    between the jobs of any one fit. Results do not depend on the order.
    """
    event_series(spark, data_dir)  # one scan of the events for all window sizes, before the threads start

    def evaluate(w: int) -> DataFrame:
        feats = feature_columns(w)
        split = split_features(event_features(spark, data_dir, w))
        model, _ = fit_on_split(split, feats)
        test = split.where(F.col("split") == "test")
        scored = M.score(model, test, feats)
        conf = EV.confusion(scored, "is_anomaly", "Predicted_Probability")
        sizes = split.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        )
        return _one_row(sizes, EV.class_metrics(conf), w)

    with ThreadPoolExecutor(max_workers=max(1, len(windows))) as pool:
        parts = list(pool.map(inheritable_thread_target(evaluate), windows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_row(sizes: DataFrame, metrics: DataFrame, window: int) -> DataFrame:
    # Both sides hold one row; a broadcast join on a constant key pairs them.
    a = sizes.withColumn("_k", F.lit(1))
    b = metrics.withColumn("_k", F.lit(1))
    return a.join(F.broadcast(b), "_k").select(
        F.lit(window).cast("int").alias("window"), "train_rows", "test_rows", "precision", "recall", "f1"
    )


def score_delivered_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delivered cases' rolling features with the saved event-built model."""
    model, _ = saved_model(spark, data_dir)
    feats = feature_columns(DEFAULT_WINDOW)
    scored = M.score(model, rolling_features_per_case(spark, data_dir), feats)
    out = scored.select(
        "case_id", "date", F.col("is_anomaly").alias("Actual_Anomaly"), "Predicted_Probability"
    )
    path = _table_path(spark, data_dir, "delivered_scores")
    write_table(out, path)
    return spark.read.parquet(path).select(*out.columns)


def case_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study case: its scored days, first alert day (probability above 0.5), that day's split and lead before onset."""
    alert_day = F.when(F.col("Predicted_Probability") > 0.5, F.col("date"))
    alerts = historical_risk_profile(spark, data_dir).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("scored_days"), F.min(alert_day).alias("first_alert"), F.min_by("split", alert_day).alias("split")
    )
    return TB.study_cases(spark, data_dir).join(alerts, "case_id", "left").select(
        "case_id",
        "onset",
        F.coalesce("scored_days", F.lit(0)).cast("long").alias("scored_days"),
        "first_alert",
        F.when(F.col("first_alert").isNotNull(), F.col("split")).alias("split"),
        F.datediff("onset", "first_alert").cast("int").alias("days_before_onset"),
    )


def latest_window(series: DataFrame, key: str, window: int) -> DataFrame:
    """Per ``key``: days, window_start, last_date and the features of its latest ``window`` days (NULL with fewer)."""
    newest_first = Window.partitionBy(key).orderBy(F.desc("date"))
    ranked = series.withColumn("_n", F.row_number().over(newest_first))
    inside = F.col("_n") <= window
    stats = [f(F.when(inside, F.col(c))) for c in ROOT_CODES for f in (F.avg, F.stddev_samp)]
    names = ["window_start", *feature_columns(window)]
    values = [F.min(F.when(inside, F.col("date"))), *stats]
    enough = F.count(F.lit(1)) >= window
    return ranked.groupBy(key).agg(
        F.count(F.lit(1)).alias("days"),
        F.max("date").alias("last_date"),
        *[F.when(enough, v).alias(n) for n, v in zip(names, values)],
    )


def country_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country in the events, scored by the saved model on its latest 30 days with events."""
    model, _ = saved_model(spark, data_dir)
    feats = feature_columns(DEFAULT_WINDOW)
    latest = latest_window(country_daily_shares(spark, data_dir), "country", DEFAULT_WINDOW)
    latest = write_and_reload(spark, latest, "country_latest_window")
    scored = M.score(model, latest.where("window_start IS NOT NULL"), feats)
    return scored.unionByName(latest.where("window_start IS NULL"), allowMissingColumns=True).select(
        "country", "days", "window_start", "last_date", *feats, "Predicted_Probability"
    )


def combined_labeled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-built and the delivered labeled series in one table, stacked by column name.

    Delivered series have no ``event_count``; their missing shares become 0.
    """
    built = event_series(spark, data_dir).withColumn("source", F.lit("events"))
    delivered = distinct_delivered(spark, data_dir).fillna(0.0, ROOT_CODES).withColumn("source", F.lit("delivered"))
    both = built.withColumn("is_anomaly", F.col("is_anomaly").cast("double")).unionByName(delivered, allowMissingColumns=True)
    columns = ["source", "case_id", "date", *ROOT_CODES, "is_anomaly", "event_count"]
    return write_and_reload(spark, both.select(*columns), "combined_labeled_series")


def train_on_combined_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the event-built and delivered series together and return the holdout scores.

    Windows stay inside one series of one source. Rows with labels other than 0
    and 1 are set aside, and counted, once they have served in the windows.
    """
    series, feats = ["source", "case_id"], feature_columns(DEFAULT_WINDOW)
    combined = combined_labeled_series(spark, data_dir)
    features = rolling_stats(combined, ROOT_CODES, DEFAULT_WINDOW, series, ["date"], [*series, "date", "is_anomaly"])
    features = write_and_reload(spark, features.dropna(subset=feats), "combined_features_30d")
    print(f"combined series: rows set aside for invalid labels: {features.where(invalid_label('is_anomaly')).count()}")
    split = split_features(features.where(~invalid_label("is_anomaly")), ("source", "case_id"))
    model, _ = fit_on_split(split, feats)
    path = derived_path(spark, data_dir, ["news_events", "study_cases", "labeled_days"], "models", "combined")
    M.save(model, path)
    scored = timeline(M.score(model, split.where("split = 'test'"), feats), ["source"])
    return scored.select("source", *[c for c in scored.columns if c != "source"])


def cross_case_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Every feature row scored by a model that was fitted without its case.

    Cases are dealt to the folds in the order of their names.
    """
    feats = feature_columns(DEFAULT_WINDOW)
    place = F.row_number().over(Window.orderBy("case_id")) - 1
    dealt = TB.study_cases(spark, data_dir).select("case_id", (place % folds).cast("int").alias("fold"))
    rows = write_and_reload(spark, event_features(spark, data_dir).join(dealt, "case_id"), "features_by_fold")
    used = sorted(r.fold for r in rows.select("fold").distinct().collect())

    def scored(fold: int) -> DataFrame:
        split = rows.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        model, _ = fit_on_split(split, feats)
        return timeline(M.score(model, split.where("split = 'test'"), feats), ["fold"])

    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(inheritable_thread_target(scored), used))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("case_id", "date", "fold", "Actual_Anomaly", "Predicted_Probability")
