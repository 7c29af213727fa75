"""Events and cases from a warehouse: catalog tables by name, or folders of files in any format that Spark reads.

Only the columns that are asked for are taken, by name, with their declared
types; a table or column that is missing stops the job. Further columns and
partitions do no harm. Where events are partitioned by month, only the months
that the cases' periods touch are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.functions.codes import parse_day

#: Partition column of event tables: year and month of ``SQLDATE`` as yyyymm.
MONTH = "event_month"


def read_source(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """A catalog table, or the files of a folder if ``source`` is a path, which has a slash."""
    if "/" not in source:
        return spark.table(source)
    reader = spark.read.format(fmt)
    return (reader.option("header", True) if fmt == "csv" else reader).load(source)


def declared(df: DataFrame, schema: T.StructType, columns: list[str]) -> DataFrame:
    """``columns`` of ``df`` with the types that ``schema`` gives them, and the month if there is one."""
    kept = [F.col(c).cast(schema[c].dataType).alias(c) for c in columns]
    return df.select(*kept, *([MONTH] if MONTH in df.columns else []))


def month_of(day: str) -> Column:
    """20230607 -> 202306."""
    return F.floor(F.col(day) / 100).cast("int")


def case_months(cases: DataFrame) -> list[int]:
    """The months from the first to the last day of any case, up to the day before its onset."""
    first, last = parse_day("start_day"), F.least(parse_day("end_day"), F.date_sub("onset", 1))
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    found = cases.where(first <= last).select(F.explode(months).alias("month")).distinct()
    return sorted(r[0] for r in found.select(F.date_format("month", "yyyyMM").cast("int")).collect())


def in_case_months(events: DataFrame, cases: DataFrame) -> DataFrame:
    """``events`` without the monthly partitions that no case needs; those are never opened."""
    if MONTH not in events.columns:
        return events
    return events.where(F.col(MONTH).cast("int").isin(case_months(cases))).drop(MONTH)
