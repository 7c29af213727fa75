"""Rolling mean and sample standard deviation over a fixed number of rows.

Frames count rows, not calendar days, and a row is only given when all ``W``
values of its frame are present in every column, which is what a rolling
window with full windows required gives once incomplete rows are dropped. All
steps of one window size share one partitioning and order, so Spark sorts the
rows once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrisk.operators.ordering import position_by_date

# Pooled sequences are cut into blocks of this many rows; each block also
# receives copies of the previous block's last W-1 rows, so every frame is
# complete inside one block and no task ever holds the whole sequence.
POOLED_BLOCK_ROWS = 16_384


def mean_name(code: str, window: int) -> str:
    return f"{code}_mean_{window}d"


def std_name(code: str, window: int) -> str:
    return f"{code}_std_{window}d"


def _check_window(window: int) -> None:
    if window < 2:
        raise ValueError("a rolling window needs at least 2 rows for a sample deviation")


def rolling_stats(
    df: DataFrame,
    value_cols: list[str],
    window: int,
    partition_by: list[str],
    order_by: list[str],
    keep: list[str],
) -> DataFrame:
    """Mean then std of each value column over the current and W-1 previous rows.

    Only rows whose frame holds ``W`` values of every value column are given.
    Rows that are in no such frame leave before the statistics, which cost far
    more than finding them.

    Output: ``keep`` columns, then ``<c>_mean_<W>d`` and ``<c>_std_<W>d`` for
    each value column in order.
    """
    _check_window(window)
    order = Window.partitionBy(*partition_by).orderBy(*order_by)
    w = order.rowsBetween(1 - window, 0)
    given = reduce(Column.__and__, [F.col(c).isNotNull() for c in value_cols])
    marked = df.withColumn("_full", F.count(F.when(given, True)).over(w) == window)
    # A full frame ending here or up to W-1 rows later holds this row.
    used = marked.withColumn("_used", F.max("_full").over(order.rowsBetween(0, window - 1))).where("_used")
    stats = []
    for c in value_cols:
        stats.append(F.avg(c).over(w).alias(mean_name(c, window)))
        stats.append(F.stddev_samp(c).over(w).alias(std_name(c, window)))
    return used.select(*keep, "_full", *stats).where("_full").drop("_full")


def drop_incomplete(features: DataFrame, feature_cols: list[str], label_col: str = "is_anomaly") -> DataFrame:
    """Drop rows with any missing feature or a missing label."""
    return features.dropna(subset=[*feature_cols, label_col])


def rolling_per_key(
    df: DataFrame,
    value_cols: list[str],
    window: int,
    key: str = "case_id",
    label_col: str = "is_anomaly",
    extra: list[str] | None = None,
) -> DataFrame:
    """Rolling features within each key ordered by date; frames never cross keys.

    A key's rows are its days, so one window partition is bounded by the
    calendar span of that key.
    """
    keep = [key, "date", *(extra or []), label_col]
    out = rolling_stats(df, value_cols, window, [key], ["date"], keep)
    feats = [n for c in value_cols for n in (mean_name(c, window), std_name(c, window))]
    return drop_incomplete(out, feats, label_col).select(key, "date", *(extra or []), *feats, label_col)


def rolling_pooled(
    df: DataFrame,
    value_cols: list[str],
    window: int,
    label_col: str = "is_anomaly",
    block_rows: int = POOLED_BLOCK_ROWS,
) -> DataFrame:
    """Rolling features over all rows as one sequence by date, ties by case_id.

    Frames mix cases. The sequence gets global positions, is cut into blocks
    of ``block_rows`` rows and each block is padded with the W-1 rows before
    it; frames are computed per block and the padding rows are dropped. The
    result equals one window over the whole sequence.
    """
    _check_window(window)
    if block_rows < window - 1:
        raise ValueError("block_rows must be at least window - 1")
    pos = position_by_date(df, "_pos")
    block = F.floor(F.col("_pos") / F.lit(block_rows)).cast("long")
    own = pos.withColumn("_block", block).withColumn("_pad", F.lit(False))
    tail = (
        pos.where((F.col("_pos") % block_rows) >= block_rows - (window - 1))
        .withColumn("_block", block + 1)
        .withColumn("_pad", F.lit(True))
    )
    padded = own.unionByName(tail)
    keep = ["case_id", "date", "_pos", "_pad", label_col]
    out = rolling_stats(padded, value_cols, window, ["_block"], ["_pos"], keep).where(~F.col("_pad"))
    feats = [n for c in value_cols for n in (mean_name(c, window), std_name(c, window))]
    return drop_incomplete(out, feats, label_col).select("case_id", "date", *feats, label_col)
