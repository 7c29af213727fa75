"""Find benchmark texts inside training documents, and drop documents that hold too much of them.

The benchmark is the query set. Every slice of documents in a scan task gets a
suffix array: the document positions whose following words could start a test
window, sorted by those words. Each test suffix is looked up in it by binary
search, which gives all its places in the slice at once, and places that follow
each other are joined to the longest match with an item. Each distinct window of
an item is looked up once, so texts that repeat a few words endlessly cost no more
than others. Documents are read once and not shuffled.

A match is a stretch of a document of which every window stands in the item. It is
verbatim in the item too, unless the item repeats 12 words or more.

The benchmark travels to the executors in blocks of a bounded size; a benchmark
of more than one block only adds scans to the same pass, with the same result.

Rules: words are runs of ASCII letters, digits and non-ASCII characters, A-Z
lower-cased. A test window is 13 consecutive words of an item, or all words of a
shorter item. NULL or empty texts and items have no words and match nothing. An
item without an id still marks words but is not listed. Repeated rows are each
judged as they stand; rows without ``doc_id`` are left out. With an empty
benchmark nothing matches. Other columns are not looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.tables import read, texts
from eventrisk.llm.words import ALPHANUMERIC, Words, word_slices

WINDOW = 13
#: Characters of benchmark text that one pass holds in a task's memory.
BLOCK_CHARS = 20_000_000
MATCHES = "array<struct<item_id: string, start: long, words: long>>"
_MASK_BITS = 20


class TestSuffixes:
    """The test windows of one benchmark block: word numbers as sortable byte keys, by length."""

    __test__ = False

    def __init__(self, ids: list[str | None], items: list[str | None], window: int):
        self.ids = ids
        slices = list(word_slices(pa.array(items, pa.large_string()), ALPHANUMERIC))
        hashes = [w.hashes[w.first[i] : w.first[i + 1]] for low, high, w in slices for i in range(high - low)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        self.mask = np.zeros(1 << _MASK_BITS, bool)
        self.mask[self.vocabulary >> np.uint64(64 - _MASK_BITS)] = True
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, words in enumerate(hashes):
            length = min(window, len(words))
            if length:
                rows = words[np.arange(len(words) - length + 1)[:, None] + np.arange(length)]
                by_length.setdefault(length, []).append((item, np.unique(self.keys(rows))))
        #: length -> the distinct keys of each item, and their item
        self.suffixes = {
            length: (np.concatenate([keys for _, keys in found]), np.repeat([item for item, _ in found], [len(keys) for _, keys in found]))
            for length, found in by_length.items()
        }

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of known word hashes as byte strings that sort like the word sequences."""
        numbers = (np.searchsorted(self.vocabulary, rows) + 1).astype(">u4")
        return np.ascontiguousarray(numbers).view(f"S{4 * rows.shape[1]}").ravel()

    def known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return self.vocabulary[at] == hashes

    def matches(self, words: Words) -> list[list[tuple[str | None, int, int]]]:
        """For each text the longest matches: (item_id, first word, number of words)."""
        found: list[list[tuple[str | None, int, int]]] = [[] for _ in range(len(words.first) - 1)]
        if not len(self.vocabulary) or not len(words.hashes):
            return found
        maybe = np.flatnonzero(self.mask[words.hashes >> np.uint64(64 - _MASK_BITS)])
        inside = np.zeros(len(words.hashes) + 1, np.int64)
        inside[maybe[self.known(words.hashes[maybe])] + 1] = 1
        inside = np.cumsum(inside)
        text_of = words.text_of
        for length, (keys, items) in self.suffixes.items():
            begin = np.flatnonzero(inside[length:] - inside[:-length] == length)
            begin = begin[text_of[begin] == text_of[begin + length - 1]]
            if not len(begin):
                continue
            suffixes = self.keys(words.hashes[begin[:, None] + np.arange(length)])
            order = np.argsort(suffixes, kind="stable")
            suffixes, begin = suffixes[order], begin[order]
            low = np.searchsorted(suffixes, keys, "left")
            count = np.searchsorted(suffixes, keys, "right") - low
            item = np.repeat(items, count)
            at = begin[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(item))]
            # A match goes on while the next word of the same document begins a window of the same item.
            order = np.lexsort((at, item))
            at, item = at[order], item[order]
            new = np.ones(len(at), bool)
            new[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (text_of[at[1:]] != text_of[at[:-1]])
            first = np.flatnonzero(new)
            for a, b in zip(first, [*first[1:], len(at)]):
                text = text_of[at[a]]
                found[text].append((self.ids[item[a]], int(at[a] - words.first[text]), int(b - a + length - 1)))
        return found


def _search(docs: DataFrame, suffixes: TestSuffixes) -> DataFrame:
    """Adds the matches of one benchmark block to those found before."""
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(suffixes))

    def run(batches):
        suffixes = cloudpickle.loads(shared.value)
        for batch in batches:
            counts, matches = [], []
            for _, _, words in word_slices(batch.column(1), ALPHANUMERIC):
                counts.append(np.diff(words.first))
                matches += [[{"item_id": i, "start": s, "words": n} for i, s, n in found] for found in suffixes.matches(words)]
            if batch.num_rows:
                before = batch.column(3).to_pylist()
                both = [a + b for a, b in zip(before, matches)]
                kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.concatenate(counts)), pa.array(both, kind)],
                    names=["doc_id", "text", "n_words", "matches"],
                )

    return docs.mapInArrow(run, f"doc_id long, text string, n_words long, matches {MATCHES}")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, matches, n_hit, items, contaminated) for every document.

    ``n_hit`` counts document words inside a match; a document is contaminated
    if they are a twentieth of its words or more.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    found = texts(docs).select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = _search(found, TestSuffixes([r[0] for r in rows], [r[1] for r in rows], window))
    hit = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["words"]).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("n")),
        lambda done, m: F.struct(
            F.greatest(done["reach"], m["end"]).alias("reach"),
            (done["n"] + F.greatest(F.lit(0).cast("long"), m["end"] - F.greatest(done["reach"], m["start"]))).alias("n"),
        ),
    )["n"]
    return (
        found.withColumn("n_hit", hit)
        .withColumn("items", F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"])))))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .drop("text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = find_benchmark_text(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )
