"""Training features built from the events, and their chronological split.

The labeled series of every study case (one row per case and day) become
rolling 30-row features per case; the feature rows are then split into train
and test by their position in (date, case_id) order, and the train rows give
the weight of the positive class. The feature table is written once per input
folder and application and read back, so the split, the weight, the model
and the reports all start from the same stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.ordering import chronological_split as split_rows
from eventrisk.operators.rolling import rolling_per_key
from eventrisk.plans import series as SE
from eventrisk.schema import DEFAULT_WINDOW, ROOT_CODES, feature_columns
from eventrisk.sources import store
from eventrisk.sources import tables as TB
from eventrisk.sources.sinks import derived_path, write_table

# Share of the rows, counted from the end of the (date, case_id) order, held out.
TEST_RATIO = 0.2


def _stored_once(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """The table ``name`` built from the events and cases, built again only when these have changed."""
    path = derived_path(spark, data_dir, ["news_events", "study_cases"], "tables", name)
    if not store.exists(spark, f"{path}/_SUCCESS"):
        write_table(build(), path)
    return spark.read.parquet(path)


def event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored labeled series of all study cases, with each day's ``event_count``: one scan for all who need it."""

    def build() -> DataFrame:
        return SE.labeled_series(TB.news_events(spark, data_dir), TB.study_cases(spark, data_dir), total="event_count")

    return _stored_once(spark, data_dir, "event_series", build)


def event_features(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """The stored feature table of all study cases for ``window``-row frames.

    Built from the stored series the first time a job asks for it and again
    when the events or cases have changed; else read from storage: the split,
    the weight, the model and every report start from the same rows, and no
    window size scans the event table again. A build that dies before Spark's
    commit marker is written is simply redone.
    """
    cols = ["case_id", "date", *feature_columns(window), "is_anomaly"]

    def build() -> DataFrame:
        return rolling_per_key(event_series(spark, data_dir), ROOT_CODES, window).select(*cols)

    return _stored_once(spark, data_dir, f"event_features_{window}d", build).select(*cols)


def event_features_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw events to the 30-row rolling features of every study case."""
    return event_features(spark, data_dir, DEFAULT_WINDOW)


def split_features(features: DataFrame, then_by: tuple[str, ...] = ("case_id",)) -> DataFrame:
    """Feature rows with ``pos`` (0-based, by date, then ``then_by``) and ``split``."""
    return split_rows(features, TEST_RATIO, then_by)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment of the event-built feature rows, by position in time."""
    return split_features(event_features_per_case(spark, data_dir)).select("case_id", "date", "pos", "split")


def summarize_split(split: DataFrame) -> DataFrame:
    """Rows, date range and positives of each part of a split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("is_anomaly") == 1).alias("positives"),
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and date ranges of the train and test parts."""
    return summarize_split(split_features(event_features_per_case(spark, data_dir)))


def positive_weight(train: DataFrame, label_col: str = "is_anomaly") -> DataFrame:
    """One row: train negatives, positives and negatives / positives.

    The job fails when either class is missing from the train rows, since no
    weight (and no classifier) can be derived then.
    """
    row = train.agg(
        F.count_if(F.col(label_col) == 0).alias("negatives"),
        F.count_if(F.col(label_col) == 1).alias("positives"),
    ).first()
    if not row["negatives"] or not row["positives"]:
        raise ValueError(
            f"training rows hold one class only: negatives={row['negatives']}, positives={row['positives']}"
        )
    spark = train.sparkSession
    return spark.createDataFrame(
        [(row["negatives"], row["positives"], row["negatives"] / row["positives"])],
        "negatives bigint, positives bigint, weight double",
    )


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of positive rows: training negatives divided by training positives."""
    split = split_features(event_features_per_case(spark, data_dir))
    return positive_weight(split.where(F.col("split") == "train"))
