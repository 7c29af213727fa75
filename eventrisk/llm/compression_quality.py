"""Score text quality by how well it compresses next to good and next to bad examples.

Two zstandard dictionaries are built from labelled texts, one of good and one
of bad ones. Each document is compressed with both; the difference of the two
sizes per byte of text says which examples it resembles. A logistic curve
fitted on other labelled texts turns the difference into a probability.

Texts are compressed whole, in consecutive pieces that each start afresh from
the dictionary. In one go, later parts of a long text would match the text's own
beginning instead of the dictionaries, and the difference would fade with length.

The dictionaries and the curve are fitted on a bounded sample
(``SAMPLE_PER_CLASS`` texts of each class); every document is scored whole.

Rules: NULL and empty texts have difference 0 and get the curve's score there.
Without labelled texts of both classes every score is 0.5. Repeated rows are scored
alike. Rows without ``doc_id`` are left out. Other columns are not looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.labelled import held_out, labelled_sample
from eventrisk.llm.tables import read, texts

SAMPLE_PER_CLASS = 3000
DICTIONARY_BYTES = 112_640
LEVEL = 3
PIECE_BYTES = 2048


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Read as a trained dictionary if it has the mark of one, else as plain text.
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def build_dictionary(examples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the examples have in common, or of the examples themselves where they are too few to tell."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, examples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"\n".join(examples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def size_differences(batch: list[str | None], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Bytes saved by the good dictionary rather than the bad one, per byte of text."""

    def difference(data: bytes) -> int:
        pieces = (data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES))
        return sum(len(bad.compress(piece)) - len(good.compress(piece)) for piece in pieces)

    return np.array([difference(x) / max(len(x), 1) for x in ((text or "").encode() for text in batch)])


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """(scale, slope, intercept) of the logistic curve for y over x / scale, by Newton's method."""
    scale = float(np.std(x)) or 1.0
    rows = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - 1e-2 * weights
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2)
        weights += np.linalg.solve(curvature, slope)
    return scale, float(weights[0]), float(weights[1])


def score_quality(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(doc_id, score): the probability that a text is a good one, learned from ``sample`` (doc_id, text, label)."""
    docs = texts(docs)
    rows = sample.orderBy("doc_id").collect()
    # Every third text fits the curve, so that it judges texts that the dictionaries have not seen.
    by_class = {label: [r["text"] for r in rows if r["label"] == label] for label in (0, 1)}
    if not all(by_class.values()):
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    # A single text of a class has to serve for both.
    examples = {label: [t for i, t in enumerate(found) if i % 3] or found for label, found in by_class.items()}
    dictionaries = [build_dictionary([t.encode() for t in examples[label]]).as_bytes() for label in (1, 0)]
    held = [(text, label) for label in (0, 1) for text in by_class[label][::3]]
    x = size_differences([t for t, _ in held], *map(_compressor, dictionaries))
    scale, slope, intercept = fit_curve(x, np.array([label for _, label in held], float))

    def score(batches):
        good, bad = map(_compressor, dictionaries)
        for batch in batches:
            x = size_differences(batch.column(1).to_pylist(), good, bad) / scale
            p = 1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p, pa.float64())], names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 3, 1)
    sample = labelled_sample(texts(docs), read(spark, data_dir, "labels"), "quality", SAMPLE_PER_CLASS, out)
    return score_quality(docs, sample).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
