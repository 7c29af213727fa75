"""Drop lines that many documents share: navigation, notices and other boilerplate.

Two Bloom filters record which line hashes were seen in one document and which
in more. They are filled inside the scan tasks, merged block by block (a bit is
"seen twice" if any side says so or both sides saw it once) and only the second
one is sent back to the executors. Lines it does not know cannot be repeated
and never leave their task; the suspected ones are shuffled as 128-bit digests
and counted exactly. The filters have a fixed size: on more lines than they
suit, more lines are suspected and counted, with the same result.

Rules: a line's key is the line without ASCII whitespace at its ends, A-Z
lower-cased. Empty keys are never dropped. NULL or empty text is one empty
line. A repeated ``doc_id`` counts as one document; rows without an id are left
out. An empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.tables import read, store, texts

SPACE = b" \t\n\v\f\r"
FILTER_BITS = 1 << 27
BLOCK_BITS = 1 << 16
#: Documents whose texts a task holds as Python strings at once.
SLICE_ROWS = 500


def line_keys(text: str | None) -> list[bytes]:
    return [line.strip(SPACE).lower() for line in (text or "").encode().split(b"\n")]


def _digests(text: str | None) -> set[bytes]:
    """128-bit digests of the text's distinct keys."""
    return {xxhash.xxh3_128_digest(key) for key in set(line_keys(text)) if key}


def _bit(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little") % FILTER_BITS


def _seen_in_task(batches):
    """The task's two filters as sorted bit numbers: one row for each block that has bits."""
    once = np.zeros(0, np.int64)
    twice = np.zeros(0, np.int64)
    for batch in batches:
        bits = [_bit(d) for text in batch.column(0) for d in _digests(text.as_py())]
        values, counts = np.unique(np.array(bits, np.int64), return_counts=True)
        twice = np.union1d(twice, np.union1d(values[counts > 1], np.intersect1d(once, values, assume_unique=True)))
        once = np.union1d(once, values)
    blocks, at = np.unique(once // BLOCK_BITS, return_index=True)
    if len(blocks):
        pack = lambda part: (part % BLOCK_BITS).astype(np.uint16).tobytes()
        cuts = np.searchsorted(twice // BLOCK_BITS, [*blocks, FILTER_BITS])
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(blocks, pa.int64()),
            "once": pa.array(map(pack, np.split(once, at[1:])), pa.binary()),
            "twice": pa.array([pack(twice[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        })


def _merge_block(table: pa.Table) -> pa.Table:
    """Bits of one block that any task saw twice or two tasks saw once."""
    once = np.zeros(BLOCK_BITS, bool)
    twice = np.zeros(BLOCK_BITS, bool)
    for a, b in zip(table.column("once").to_pylist(), table.column("twice").to_pylist()):
        bits = np.frombuffer(a, np.uint16)
        twice[bits[once[bits]]] = True
        twice[np.frombuffer(b, np.uint16)] = True
        once[bits] = True
    return pa.table({"block": table.column("block")[:1], "twice": pa.array([np.packbits(twice).tobytes()], pa.binary())})


def repeated_line_filter(docs: DataFrame) -> np.ndarray:
    """Packed bits of the line hashes seen in two documents or more; at most ``FILTER_BITS / 8`` bytes."""
    merged = (
        docs.select("text")
        .mapInArrow(_seen_in_task, "block long, once binary, twice binary")
        .groupBy("block")
        .applyInArrow(_merge_block, "block long, twice binary")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, twice in merged.collect():
        bits[block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8] = np.frombuffer(twice, np.uint8)
    return bits


def _suspected_lines(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """(doc_id, digest) of each document's distinct lines that the filter knows as repeated."""
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def suspected(batches):
        table = known.value
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for digest in _digests(text.as_py()):
                    bit = _bit(digest)
                    if table[bit >> 3] >> (7 - (bit & 7)) & 1:
                        ids.append(doc_id)
                        found.append(digest)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "digest": pa.array(found, pa.binary())})

    return docs.mapInArrow(suspected, "doc_id long, digest binary")


def _without_lines(batches):
    for batch in (whole.slice(low, SLICE_ROWS) for whole in batches for low in range(0, whole.num_rows, SLICE_ROWS)):
        out = {"doc_id": batch.column(0), "text": [], "n_lines": [], "n_dropped": []}
        for text, common in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = (text or "").split("\n")
            kept = lines
            if common:
                # True: this document holds the first occurrence, so its first such line stays.
                stays = {c["digest"]: c["stays"] for c in common}
                kept = []
                for line, key in zip(lines, line_keys(text)):
                    digest = xxhash.xxh3_128_digest(key)
                    if digest not in stays or stays[digest]:
                        kept.append(line)
                        if digest in stays:
                            stays[digest] = False
            out["text"].append("\n".join(kept))
            out["n_lines"].append(len(lines))
            out["n_dropped"].append(len(lines) - len(kept))
        yield pa.RecordBatch.from_pydict({
            "doc_id": out["doc_id"],
            "text": pa.array(out["text"], pa.string()),
            "n_lines": pa.array(out["n_lines"], pa.int64()),
            "n_dropped": pa.array(out["n_dropped"], pa.int64()),
        })


def drop_common_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, key: str = "doc_id") -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) without the lines found in ``min_docs`` documents or more.

    With ``keep_first`` the document with the smallest id keeps its first such line.
    ``key`` is the column that the result has as ``doc_id``, to tell rows of one document apart.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(key).cast("long").alias("key"))
    docs = texts(docs)
    suspected = store(_suspected_lines(docs, repeated_line_filter(docs)))
    common = (
        suspected.distinct()
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
        .where(F.col("n") >= min_docs)
    )
    stays = (F.col("doc_id") == F.col("first_doc")) if keep_first else F.lit(False)
    of_doc = (
        suspected.join(common.hint("shuffle_hash"), "digest")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("digest", stays.alias("stays"))).alias("common"))
    )
    return (
        rows.where("doc_id IS NOT NULL")
        .join(of_doc.hint("shuffle_hash"), "doc_id", "left")
        .select(F.col("key").alias("doc_id"), "text", "common")
        .mapInArrow(_without_lines, "doc_id long, text string, n_lines long, n_dropped long")
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once the lines found in ten documents or more are gone."""
    kept = drop_common_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
