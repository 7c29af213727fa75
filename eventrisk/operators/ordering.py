"""Global row positions and the chronological split, without a single partition.

A 0-based position over an ordering is the number of rows that come before a
row. It is built from a small table of row counts per leading sort key (a
calendar day or a case), whose running sum gives each key's offset, plus a
``row_number`` inside the key. Only the per-key table is ever ordered as a
whole, and its size is bounded by the calendar or by the number of cases,
never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _offsets(df: DataFrame, lead_key: str) -> DataFrame:
    """Per ``lead_key`` value: rows before it (``_offset``) and all rows (``_n``)."""
    counts = df.groupBy(lead_key).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(lead_key).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return counts.select(
        lead_key,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(everything).alias("_n"),
    )


def with_position(
    df: DataFrame, lead_key: str, then_by: list[str | Column], pos_col: str = "pos",
    total_col: str | None = None,
) -> DataFrame:
    """Add the 0-based position ordered by ``lead_key`` then ``then_by``.

    Rows that tie on all sort columns get consecutive positions in any order;
    callers that need a deterministic order make the sort columns unique.
    ``total_col``, when given, receives the total row count.
    """
    offsets = _offsets(df, lead_key)
    inside = Window.partitionBy(lead_key).orderBy(*then_by)
    out = df.join(offsets, lead_key).withColumn(
        pos_col, (F.col("_offset") + F.row_number().over(inside) - 1).cast("long")
    )
    if total_col:
        out = out.withColumnRenamed("_n", total_col)
    return out.drop("_offset", "_rows", "_n")


def position_by_date(df: DataFrame, pos_col: str = "pos", total_col: str | None = None) -> DataFrame:
    """Position ordered by date, ties by case_id (the pooled order)."""
    return with_position(df, "date", [F.col("case_id")], pos_col, total_col)


def position_by_case(df: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Position ordered by case_id, then date."""
    return with_position(df, "case_id", [F.col("date")], pos_col)


def chronological_split(df: DataFrame, test_ratio: float = 0.2, then_by: tuple[str, ...] = ("case_id",)) -> DataFrame:
    """Mark the first ``floor(n * (1 - test_ratio))`` rows by date, then ``then_by``, as train.

    No shuffling of rows: the split is positional, so a date can fall on both
    sides. The cut is computed in double precision.
    """
    with_pos = with_position(df, "date", list(then_by), "pos", total_col="_total")
    cut = F.floor(F.col("_total").cast("double") * F.lit(1.0 - test_ratio))
    return with_pos.withColumn(
        "split", F.when(F.col("pos") < cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_total")
