"""Daily shares of event codes, wide and long, and their totals.

A share is the day's rows with a code divided by all of the day's rows of the
case. NULL, unknown and junk codes count in the denominator, so the shares of
a day can sum to less than one. Days without events have no row: nothing here
adds calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrisk.functions.codes import normalize_code, parse_day
from eventrisk.schema import QUAD_CLASSES, ROOT_CODES

# Totals are rounded to this many places before ranking, so that sums that
# differ only by floating-point order rank the same on every engine.
RANK_DECIMALS = 12


def share_matrix(
    assigned: DataFrame,
    keys: list[str] | None = None,
    carry: list[str] | None = None,
    codes: list[str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Wide daily shares: one row per key and day, one column per root code.

    Built in a single aggregation: the day's row count and one conditional
    count per code are accumulated together, partially before the shuffle,
    which avoids the two shuffles of a pivot. Codes are zero-padded first;
    absent codes are 0.0. ``carry`` columns are constant per key (such as a
    case's onset) and are grouped on alongside the key. ``total`` names a last
    column for the day's row count, if it is wanted.
    """
    keys = ["case_id"] if keys is None else keys
    carry = carry or []
    codes = codes or ROOT_CODES
    base = assigned.select(
        *keys, *carry, "SQLDATE", normalize_code("EventRootCode").alias("_code")
    )
    counts = [F.count_if(F.col("_code") == F.lit(c)).alias(f"_n{c}") for c in codes]
    agg = base.groupBy(*keys, *carry, "SQLDATE").agg(F.count(F.lit(1)).alias("_n"), *counts)
    return agg.select(
        *keys,
        *carry,
        parse_day("SQLDATE").alias("date"),
        *[(F.col(f"_n{c}") / F.col("_n")).alias(c) for c in codes],
        *([F.col("_n").alias(total)] if total else []),
    )


def quad_matrix(assigned: DataFrame, keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Wide daily quad-class shares: columns q1..q4."""
    keys = ["case_id"] if keys is None else keys
    carry = carry or []
    agg = assigned.groupBy(*keys, *carry, "SQLDATE").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("QuadClass") == F.lit(int(q))).alias(f"_q{q}") for q in QUAD_CLASSES],
    )
    return agg.select(
        *keys,
        *carry,
        parse_day("SQLDATE").alias("date"),
        *[(F.col(f"_q{q}") / F.col("_n")).alias(f"q{q}") for q in QUAD_CLASSES],
    )


def to_long(
    wide: DataFrame, ids: list[str], value_cols: list[str], names: list[str] | None = None,
    code_col: str = "code", value_col: str = "share",
) -> DataFrame:
    """Unpivot wide share columns to ``(code, share)`` rows (a narrow step)."""
    names = names or value_cols
    pairs = F.array(
        *[F.struct(F.lit(n).alias(code_col), F.col(c).alias(value_col)) for c, n in zip(value_cols, names)]
    )
    return wide.select(*ids, F.inline(pairs))


def long_shares(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Long daily shares of the codes seen each day (share > 0)."""
    keys = ["case_id"] if keys is None else keys
    return to_long(matrix, [*keys, "date"], ROOT_CODES).where(F.col("share") > 0)


def seen_in_key(long: DataFrame, keys: list[str], code_col: str = "code", value_col: str = "share") -> DataFrame:
    """Keep the codes that occur on at least one day of their key.

    A window per (key, code) holds one row per day of the key, so its size is
    bounded by the calendar.
    """
    w = Window.partitionBy(*keys, code_col)
    return long.withColumn("_seen", F.max(value_col).over(w)).where(F.col("_seen") > 0).drop("_seen")


def matrix_of_counts(counts: DataFrame, keys: list[str], codes: list[str]) -> DataFrame:
    """Wide daily shares from rows of ``keys``, SQLDATE, code and event_count, as ``share_matrix`` gives them."""
    of_code = [F.sum(F.when(F.col("code") == c, F.col("event_count")).otherwise(0)).alias(c) for c in codes]
    days = counts.groupBy(*keys, "SQLDATE").agg(F.sum("event_count").alias("_n"), *of_code)
    return days.select(*keys, parse_day("SQLDATE").alias("date"), *[(F.col(c) / F.col("_n")).alias(c) for c in codes])


def normalized_counts(root_counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily counts by root code as stored, added up by normalized code (invalid ones and NULL included)."""
    keys = ["case_id"] if keys is None else keys
    code = normalize_code("EventRootCode").alias("code")
    return root_counts.groupBy(*keys, "SQLDATE", code).agg(F.sum("event_count").alias("event_count"))


def share_totals(root_counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sum of daily shares per key and normalized code, so that every day weighs the same."""
    keys = ["case_id"] if keys is None else keys
    day = Window.partitionBy(*keys, "SQLDATE")
    share = F.col("event_count") / F.sum("event_count").over(day)
    return normalized_counts(root_counts, keys).select(*keys, "code", share.alias("share")).groupBy(*keys, "code").agg(
        F.sum("share").alias("total")
    )


def top_codes(totals: DataFrame, keys: list[str] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` codes with the largest totals per key.

    Ties after rounding to 12 places go to the lower code, NULL last. The
    rank filter becomes a per-partition group limit, so only ``k`` rows per
    key survive each task before the final sort.
    """
    keys = ["case_id"] if keys is None else keys
    w = Window.partitionBy(*keys).orderBy(
        F.round("total", RANK_DECIMALS).desc(), F.col("code").asc_nulls_last()
    )
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*keys, F.col("rank").cast("int"), "code", "total")
