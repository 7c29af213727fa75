"""Jobs over delivered labeled series (one row per case and day).

Delivered series come from collaborators as ``root_01..root_20`` shares and a
double label. They may repeat rows exactly, hold NaN shares and carry NULL or
invalid labels; these jobs read them with the declared schema, turn NaN into
NULL, and either keep repeats (the unify step) or count them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.operators.labels import invalid_label
from eventrisk.operators.ordering import position_by_date
from eventrisk.operators.rolling import (
    drop_incomplete,
    mean_name,
    rolling_per_key,
    rolling_pooled,
    std_name,
)
from eventrisk.schema import LABELED_DAYS, ROOT_CODES
from eventrisk.sources import tables as TB
from eventrisk.sources.sinks import output_path, write_and_reload, write_table

SWEEP_WINDOWS = (7, 14, 30)


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.delivered_series(spark, data_dir)


def distinct_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered series with exact repeats counted once and NaN as NULL."""
    return _delivered(spark, data_dir).dropDuplicates()


def unify_delivered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered rows in one table, ``pos`` by date then case; repeats kept."""
    unified = position_by_date(_delivered(spark, data_dir), "pos").select(
        "pos", "case_id", "date", *ROOT_CODES, "is_anomaly"
    )
    stored = write_and_reload(spark, unified, "unified_delivered_series")
    row = stored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.count_distinct("case_id").alias("cases"),
    ).first()
    one, zero, missing = F.col("is_anomaly") == 1, F.col("is_anomaly") == 0, F.col("is_anomaly").isNull()
    labels = stored.agg(
        F.count_if(zero).alias("0"), F.count_if(one).alias("1"), F.count_if(missing).alias("missing"),
        F.count_if(~zero & ~one).alias("other"),
    ).collect()
    print(f"unified delivered series: {row.asDict()}, labels={labels[0].asDict()}")
    return stored


def rolling_features_per_case(spark: SparkSession, data_dir: str, window: int = 30) -> DataFrame:
    """Rolling mean and std of each share over ``window`` rows within each case."""
    return rolling_per_key(distinct_delivered(spark, data_dir), ROOT_CODES, window)


def rolling_features_pooled(spark: SparkSession, data_dir: str, window: int = 30) -> DataFrame:
    """Rolling features over all cases as one sequence by date, ties by case."""
    return rolling_pooled(distinct_delivered(spark, data_dir), ROOT_CODES, window)


def feature_window_sweep(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = SWEEP_WINDOWS) -> DataFrame:
    """Per-case rolling mean and std for several window sizes, in long form.

    All window sizes share one partitioning and ordering, so Spark computes
    every frame in a single sort per case.
    """
    df = distinct_delivered(spark, data_dir)
    base = Window.partitionBy("case_id").orderBy("date")
    stats = []
    for w in windows:
        frame = base.rowsBetween(1 - w, 0)
        for c in ROOT_CODES:
            full = F.count(c).over(frame) == w
            stats.append(F.when(full, F.avg(c).over(frame)).alias(mean_name(c, w)))
            stats.append(F.when(full, F.stddev_samp(c).over(frame)).alias(std_name(c, w)))
    wide = df.select("case_id", "date", "is_anomaly", *stats)
    parts = []
    for w in windows:
        feats = [n for c in ROOT_CODES for n in (mean_name(c, w), std_name(c, w))]
        kept = drop_incomplete(wide.select("case_id", "date", "is_anomaly", *feats), feats)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("code"),
                    F.col(mean_name(c, w)).alias("mean"),
                    F.col(std_name(c, w)).alias("std"),
                )
                for c in ROOT_CODES
            ]
        )
        parts.append(
            kept.select(F.lit(w).alias("window"), "case_id", "date", "is_anomaly", F.inline(rows))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("window", "case_id", "date", "code", "mean", "std", "is_anomaly")


def load_labeled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered series into a clean table, quarantining bad labels.

    Columns are read by name with the declared schema; exact repeats are
    kept once; NaN shares become NULL; rows whose label is NULL, NaN or not
    0/1 go to a quarantine table with the reason. Reports counts read,
    repeated, quarantined and written.
    """
    raw = TB.labeled_days(spark, data_dir)
    return load_labeled(spark, raw, "labeled_series")


def load_labeled(spark: SparkSession, raw: DataFrame, name: str) -> DataFrame:
    """Clean a delivered series table already read; see load_labeled_series."""
    from eventrisk.functions.codes import nan_to_null

    raw = raw.select(*[F.col(f.name) for f in LABELED_DAYS.fields])
    distinct = raw.dropDuplicates()
    label = F.col("is_anomaly")
    reason = (
        F.when(label.isNull(), "missing label")
        .when(F.isnan(label), "label is NaN")
        .when(~label.isin(0, 1), F.concat(F.lit("label not 0 or 1: "), label.cast("string")))
    )
    checked = distinct.withColumn("_reason", reason)
    quarantine = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    write_table(quarantine, output_path(spark, "tables", f"{name}_quarantine"))
    clean = checked.where(F.col("_reason").isNull()).select(
        "case_id",
        "date",
        *[nan_to_null(f"root_{c}").alias(c) for c in ROOT_CODES],
        F.col("is_anomaly").cast("int").alias("is_anomaly"),
    )
    stored = write_and_reload(spark, clean, name)
    read = raw.count()
    kept = distinct.count()
    bad = spark.read.parquet(output_path(spark, "tables", f"{name}_quarantine")).count()
    print(f"{name}: read={read}, repeated={read - kept}, quarantined={bad}, written={stored.count()}")
    return stored


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-missing label value, invalid values included, ranked by count."""
    df = _delivered(spark, data_dir).where(F.col("is_anomaly").isNotNull())
    counts = df.groupBy("is_anomaly").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc("is_anomaly"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, first and last day and number of cases of the delivered series."""
    raw = TB.labeled_days(spark, data_dir)
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("case_id").alias("cases"),
    )


def invalid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values other than 0 and 1 (NULL and NaN as one NULL row), with counts."""
    raw = TB.labeled_days(spark, data_dir)
    bad = raw.where(invalid_label("is_anomaly"))
    value = F.when(F.isnan("is_anomaly"), F.lit(None).cast("double")).otherwise(F.col("is_anomaly"))
    return bad.groupBy(value.alias("is_anomaly")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("case_id").alias("cases")
    )



def case_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: days, positive days, invalid labels, first and last day."""
    df = distinct_delivered(spark, data_dir)
    return df.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("is_anomaly") == 1).alias("positives"),
        F.count_if(invalid_label("is_anomaly")).alias("invalid"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def labeled_series_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` days of each label value per case."""
    df = distinct_delivered(spark, data_dir).where(F.col("is_anomaly").isNotNull())
    w = Window.partitionBy("case_id", "is_anomaly").orderBy("date")
    ranked = df.withColumn("n", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("n") <= n).select("case_id", "is_anomaly", "n", "date", *ROOT_CODES)
