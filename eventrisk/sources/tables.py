"""Readers for the four tables of the event model.

Each reader takes the folder that holds the tables (any Hadoop-compatible
path) and reads with the declared schema, so columns are matched by name and
nothing is inferred. Readers return lazy DataFrames; column pruning and
filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrisk import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str | list[str], declared) -> DataFrame:
    """Read ``path``, or several, with a declared schema, columns matched by name."""
    return spark.read.schema(declared).parquet(*([path] if isinstance(path, str) else path))


def news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 23 columns of the raw event export."""
    return read_table(spark, table_path(data_dir, "news_events"), S.NEWS_EVENTS)



def study_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study cases: countries, period, optional onset and lead time."""
    return read_table(spark, table_path(data_dir, "study_cases"), S.STUDY_CASES)


def root_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-code dictionary: code, name, quad class."""
    return read_table(spark, table_path(data_dir, "root_codes"), S.ROOT_CODE_NAMES)


def labeled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered labeled series as stored: root_01..root_20 and a double label."""
    return read_table(spark, table_path(data_dir, "labeled_days"), S.LABELED_DAYS)


def delivered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered labeled series in the wide layout of our own series.

    Columns are renamed root_<code> -> <code>, NaN shares and labels become
    NULL, and the label stays a double so invalid values remain visible.
    """
    from eventrisk.functions.codes import nan_to_null

    df = labeled_days(spark, data_dir)
    return df.select(
        "case_id",
        "date",
        *[nan_to_null(f"root_{c}").alias(c) for c in S.ROOT_CODES],
        nan_to_null("is_anomaly").alias("is_anomaly"),
    )
