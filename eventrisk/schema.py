"""Declared schemas and the fixed vocabularies of the event model.

Every table is read with one of these schemas so that a job never depends on
what a reader happens to infer, and so that columns are matched by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty root codes of the event taxonomy, zero-padded, in order.
ROOT_CODES: list[str] = [f"{i:02d}" for i in range(1, 21)]

# The four quad classes as they appear in the tagged tables.
QUAD_CLASSES: list[str] = ["1", "2", "3", "4"]

# Default length of the warning window before an onset, in days.
DEFAULT_LEAD_DAYS = 30

# Default rolling window, in rows.
DEFAULT_WINDOW = 30

NEWS_EVENTS = T.StructType(
    [
        T.StructField("GLOBALEVENTID", T.LongType()),
        T.StructField("SQLDATE", T.LongType()),
        T.StructField("Actor1Code", T.StringType()),
        T.StructField("Actor1Name", T.StringType()),
        T.StructField("Actor1CountryCode", T.StringType()),
        T.StructField("Actor2Code", T.StringType()),
        T.StructField("Actor2Name", T.StringType()),
        T.StructField("Actor2CountryCode", T.StringType()),
        T.StructField("IsRootEvent", T.LongType()),
        T.StructField("EventCode", T.StringType()),
        T.StructField("EventBaseCode", T.StringType()),
        T.StructField("EventRootCode", T.StringType()),
        T.StructField("QuadClass", T.LongType()),
        T.StructField("GoldsteinScale", T.DoubleType()),
        T.StructField("NumMentions", T.LongType()),
        T.StructField("NumSources", T.LongType()),
        T.StructField("NumArticles", T.LongType()),
        T.StructField("AvgTone", T.DoubleType()),
        T.StructField("ActionGeo_Type", T.LongType()),
        T.StructField("ActionGeo_FullName", T.StringType()),
        T.StructField("ActionGeo_CountryCode", T.StringType()),
        T.StructField("DATEADDED", T.TimestampNTZType()),
        T.StructField("SOURCEURL", T.StringType()),
    ]
)

# Columns of an event that decide which study cases it belongs to.
COUNTRY_COLUMNS: list[str] = [
    "Actor1CountryCode",
    "Actor2CountryCode",
    "ActionGeo_CountryCode",
]

STUDY_CASES = T.StructType(
    [
        T.StructField("case_id", T.StringType()),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("start_day", T.LongType()),
        T.StructField("end_day", T.LongType()),
        T.StructField("onset", T.DateType()),
        T.StructField("lead_days", T.IntegerType()),
    ]
)

ROOT_CODE_NAMES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("quad_class", T.LongType()),
    ]
)

# Delivered labeled series: one share column per root code, named root_<code>.
LABELED_DAYS = T.StructType(
    [T.StructField("case_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(f"root_{c}", T.DoubleType()) for c in ROOT_CODES]
    + [T.StructField("is_anomaly", T.DoubleType())]
)


def feature_columns(window: int = DEFAULT_WINDOW) -> list[str]:
    """Rolling feature names in model order: mean then std for each code."""
    out = []
    for code in ROOT_CODES:
        out.append(f"{code}_mean_{window}d")
        out.append(f"{code}_std_{window}d")
    return out
