"""Drop documents whose text statistics stand out among those of their language and source.

Fixed cut-offs fit one kind of text. Here every language and source gets its
own: mergeable quantile sketches of each statistic, kept per language and
source, give the quartiles, and a document is dropped if a statistic lies
further above the third quartile than ``SPREADS`` times the distance between
them. The merged sketches of a language give its own quartiles, which count like
``LANGUAGE_DOCS`` more documents of each of its sources: a source of a few documents
is judged almost as its language is, a large one by itself, with no step between.
Documents that fail the base rule (too short or too
repetitive) are dropped first and don't enter the sketches.

Rules: words stand between ASCII whitespace. NULL and blank texts have no words
and fail the base rule. NULL is a language and a source of its own. Repeated
rows are each judged as they stand. An empty table gives an empty result. Other
columns are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.expressions import bound
from eventrisk.llm.tables import read, store

WHITESPACE = r"[\x20\x09-\x0D]+"
SPACE = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 5
SPREADS = 3.0
#: As many documents does a language's quartile weigh beside the quartile of one of its sources.
LANGUAGE_DOCS = 200
#: Statistics and the least distance between quartiles that each is taken to have, so that a source
#: whose documents are all alike doesn't drop one for a single symbol or a repeated line.
STATISTICS = {
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "word_length": ("word_chars / n_words", 1.0),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1),
    "repeat_share": ("n_repeat_words / n_words", 0.05),
}


def _repeated_words(words: Column) -> Column:
    """Words inside a window that the text holds more than once; window starts are grouped by sorting their hashes."""

    def covered(starts: Column) -> Column:
        last = F.aggregate(
            F.sort_array(starts),
            F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
            lambda done, at: F.struct(
                (at + WINDOW).alias("reach"), (done["n"] + at + WINDOW - F.greatest(done["reach"], at)).alias("n")
            ),
        )
        return last["n"]

    def repeated(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(pairs: Column) -> Column:
            beside = lambda k: F.get(pairs, k)["h"]
            return F.filter(pairs, lambda p, k: F.coalesce(beside(k - 1) == p["h"], F.lit(False)) | F.coalesce(beside(k + 1) == p["h"], F.lit(False)))

        starts = F.transform(bound(pairs, twice), lambda p: p["i"])
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(starts))

    def windows(hashes: Column) -> Column:
        each = F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))),
            lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))),
        )
        return bound(each, repeated)

    return bound(F.transform(words, lambda w: F.xxhash64(w)), windows)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every text, with ``base_failed``."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITESPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counts = bound(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")
        ),
    )
    line_counts = bound(
        lines, lambda found: F.struct(F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).alias("dup"))
    )
    return (
        docs.select(
            "doc_id",
            "lang",
            "source",
            counts.alias("counts"),
            line_counts.alias("lines"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"),
        )
        .select(
            "doc_id",
            "lang",
            "source",
            *(F.col(c).cast("long").alias(c.split(".")[1]) for c in ("counts.n_words", "counts.word_chars")),
            F.col("n_symbols").cast("long").alias("n_symbols"),
            F.col("lines.n").cast("long").alias("n_lines"),
            F.col("lines.dup").cast("long").alias("n_dup_lines"),
            F.col("counts.n_repeat_words").cast("long").alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    )


def adaptive_thresholds(statistics: DataFrame) -> DataFrame:
    """(lang, source, <statistic>_most ...): the highest value that each language and source allows."""
    passed = statistics.where(~F.col("base_failed"))
    by_source = passed.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.expr(value)).alias(name) for name, (value, _) in STATISTICS.items())
    )
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(f"{name}_lang") for name in STATISTICS))
    both = by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))

    def quartile(name: str, rank: float) -> Column:
        own, common = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for sketch in (name, f"{name}_lang"))
        return (F.col("n") * own + LANGUAGE_DOCS * common) / (F.col("n") + LANGUAGE_DOCS)

    def most(name: str, least_spread: float) -> Column:
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        return (high + SPREADS * F.greatest(high - low, F.lit(least_spread))).alias(f"{name}_most")

    return both.select("s.lang", "s.source", *(most(name, spread) for name, (_, spread) in STATISTICS.items()))


def apply_thresholds(docs: DataFrame) -> DataFrame:
    """The statistics of every document and whether it is ``kept``."""
    statistics = store(text_statistics(docs))
    limits = adaptive_thresholds(statistics).alias("t")
    same = F.col("d.lang").eqNullSafe(F.col("t.lang")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    # Texts without words never get to these divisions, as they fail the base rule.
    within = F.lit(True)
    for name, (value, _) in STATISTICS.items():
        within = within & (F.expr(value) <= F.col(f"{name}_most"))
    return statistics.alias("d").join(limits, same, "left").select(
        "d.*", F.when(F.col("base_failed"), False).otherwise(within).alias("kept")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether its language and source would keep it."""
    return apply_thresholds(read(spark, data_dir, "documents")).drop("lang", "source", "n_lines")
