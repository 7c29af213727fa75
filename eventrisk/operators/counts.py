"""Daily counts of assigned event rows.

All counts are hash aggregations with a map-side partial step, so a busy
country or day is combined inside each scan task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_root_counts(assigned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows per key, SQLDATE and root code as stored (NULL and junk are groups)."""
    keys = ["case_id"] if keys is None else keys
    return assigned.groupBy(*keys, "SQLDATE", "EventRootCode").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def daily_quad_counts(assigned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows per key, SQLDATE and quad class."""
    keys = ["case_id"] if keys is None else keys
    return assigned.groupBy(*keys, "SQLDATE", "QuadClass").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def tagged_counts(assigned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Quad-class and root-code counts in one tagged table.

    One aggregation over grouping sets, so the input is scanned once; the tag
    comes from ``grouping()``, which keeps a NULL root code apart from the
    rows grouped by quad class.
    """
    keys = ["case_id"] if keys is None else keys
    base = assigned.select(
        *keys, "SQLDATE", F.col("QuadClass").cast("string").alias("_quad"), "EventRootCode"
    )
    sets = [
        [F.col(k) for k in [*keys, "SQLDATE", "_quad"]],
        [F.col(k) for k in [*keys, "SQLDATE", "EventRootCode"]],
    ]
    agg = base.groupingSets(sets, *keys, "SQLDATE", "_quad", "EventRootCode").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.grouping("_quad").alias("_g"),
    )
    return agg.select(
        *keys,
        "SQLDATE",
        F.when(F.col("_g") == 0, F.lit("QuadClass")).otherwise(F.lit("EventRootCode")).alias(
            "analysis_type"
        ),
        F.when(F.col("_g") == 0, F.col("_quad")).otherwise(F.col("EventRootCode")).alias("code"),
        "event_count",
    )


def select_taxonomy(tagged: DataFrame, analysis_type: str) -> DataFrame:
    """The 'QuadClass' or the 'EventRootCode' rows of a tagged table."""
    return tagged.where(F.col("analysis_type") == F.lit(analysis_type))
