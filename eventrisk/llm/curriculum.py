"""Mix sources to target weights along a training run whose weights change over time.

Each source has a linear weight schedule: its share of the stream at the start
and at the end of training. The schedule's integral is the source's demand for
words up to any moment. A source's documents are put in a fixed pseudo-random
order and repeated until the demand is met; inverting the demand at a
document's place in that order gives its training position, and sorting by
position by range gives the stream.

A source is repeated at most ``max_repeats`` times: its target stops there and
the other sources share the excess by weight. The one document that crosses
its source's target is cut there, so every source meets its target to the word.

Rules: size is the number of ASCII-whitespace-separated words. NULL or blank
text has size 0 and takes nothing. NULL is a source of its own, after the
others. A repeated ``doc_id`` keeps all its rows. An empty table gives an empty
result. Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.llm.tables import read, store

#: Weights by source in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source's weight grows or falls by this factor of its mean from the middle of training to either end.
TILT = 0.5
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII whitespace, counted as the places where one begins."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_size, rank, target): the words each source gives, from one row per source.

    Sources are filled in order of how soon they run out; once the share of the
    next one fits below its cap, all that remain take their weighted share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("runs_out", "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    filled = (
        ranked.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("runs_out", F.col("cap") / F.col("weight"))
        .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
    )
    # Capped sources run out before the level that they themselves would leave; the first other one sets it.
    level = F.min(F.when(F.col("runs_out") >= F.col("level"), F.struct("runs_out", "rank", "level"))).over(everything)["level"]
    return filled.withColumn("target", F.least("cap", F.col("weight") * level)).select(
        "source", "source_size", "rank", F.coalesce("target", F.lit(0.0)).alias("target")
    )


def training_position(share: Column, tilt: Column) -> Column:
    """When a source has met ``share`` of its demand, as a part of the training run.

    The weight at time t is 1 + tilt * (2t - 1) times its mean; its integral
    (1 - tilt) * t + tilt * t**2 is inverted in a form that also holds for tilt 0.
    """
    start = 1 - tilt
    return 2 * share / (start + F.sqrt(start * start + 4 * tilt * share))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Rows with ``positions`` sorted by the first one, those that are not read last."""
    first_position = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    return mixed.repartitionByRange(first_position, "doc_id").sortWithinPartitions(first_position, "doc_id")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3, seed: int = 7, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per document, sorted by first training position.

    Columns: doc_id, source, size, source_size, target (its source's), taken
    (words, repeats counted) and positions (one from 0 to 1 for each time the
    document is read; empty if it is not), then the columns of ``docs`` named in ``keep``.
    """
    sized = store(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep).withColumn(
            "place", F.xxhash64("doc_id", F.lit(seed))
        )
    )
    # Running sums in two steps, so that a large source is spread over many groups.
    bucket = F.pmod("place", F.lit(BUCKETS))
    sized = sized.withColumn("bucket", bucket)
    in_buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = F.coalesce(
        F.sum("bucket_size").over(
            Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    targets = source_targets(in_buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, max_repeats)
    offsets = (
        in_buckets.withColumn("bucket_start", before)
        .alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select("b.source", "b.bucket", "bucket_start", "source_size", "rank", "target")
    )
    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .alias("d")
        .join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.bucket") == F.col("o.bucket")))
        .select("doc_id", "d.source", "size", "source_size", "rank", "target", (F.col("bucket_start") + F.col("within")).alias("start"), *keep)
    )
    goal = F.round("target").cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.col("start") + k * F.col("source_size"))
    read_at = F.filter(starts, lambda s: (s < F.col("goal")) & (F.col("size") > 0))
    tilt = F.when(F.col("rank") % 2 == 0, F.lit(-TILT)).otherwise(F.lit(TILT))
    return in_training_order(
        placed.withColumn("goal", goal)
        .withColumn("read_at", read_at)
        .withColumn(
            "taken",
            F.aggregate("read_at", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.least(F.col("size"), F.col("goal") - s)),
        )
        .withColumn("positions", F.transform("read_at", lambda s: training_position(s / F.col("goal"), tilt)))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "positions", *keep)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mixed training stream takes, and when."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions")
