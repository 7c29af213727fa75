"""Probability of whole texts under a subword model, summed over all ways to cut them into pieces.

The pieces are those of an existing vocabulary, read from its file. Its scores,
which rank the pieces, give the first probabilities; expectation-maximisation on
the training texts turns them into probabilities of this corpus. Every byte is
a piece too, so no text is impossible.

No piece reaches over a blank. A text's probability is therefore the product of
its words', and each distinct word is scored once: a lattice has an edge for every
piece at every place, and a forward pass in log space adds up all paths. A text
ends after each word with a fixed chance, learned from the training texts, which
makes the probabilities of all texts sum to one at most.

Distinct words and their counts are gathered from all texts. Words that make up a
sizeable part of the corpus, a bounded number, are sent to the tasks that read the
texts; all others meet their scores in a join. In texts a word is told by a 64-bit
hash.

Rules: words stand between ASCII whitespace, A-Z lower-cased. Each text has one
more token, its end. NULL and blank texts have only that. Repeated rows are each
scored; rows without ``doc_id`` are left out. Without training texts the
vocabulary's ranks decide alone. An empty table gives an empty result. Other
columns are not looked at.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.labelled import held_out
from eventrisk.llm.tables import read, store
from eventrisk.llm.words import _INVERSE, LOWER, _power, among, mix, word_slices

#: Words with more than this part of all words are sent to the tasks; there can't be more of them than this.
FREQUENT = 1 << 18
#: Rounds of expectation-maximisation.
ROUNDS = 3
#: How many pieces of training text the vocabulary's own ranks count for.
PRIOR_PIECES = 10_000
_BLANK = "▁"
_MASK_BITS = 22


class Pieces(NamedTuple):
    """A vocabulary for lower-cased words. Pieces that begin a word and pieces inside one have sorted hashes each."""

    first: tuple[np.ndarray, np.ndarray]
    inner: tuple[np.ndarray, np.ndarray]
    bytes: np.ndarray
    blank: int
    lengths: list[int]
    prior: np.ndarray


def read_pieces(path: str) -> Pieces:
    """The usable pieces of a SentencePiece model file, with probabilities that fall with their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    bodies = [name.removeprefix(_BLANK) for name in names]
    slices = list(word_slices(pa.array(bodies, pa.large_string()), LOWER))
    counts = np.concatenate([np.diff(w.first) for *_, w in slices])
    hashes = np.zeros(len(names), np.uint64)
    hashes[counts == 1] = np.concatenate([w.hashes[w.first[:-1][np.diff(w.first) == 1]] for *_, w in slices])
    byte = [re.fullmatch("<0x([0-9A-F]{2})>", name) for name in names]
    plain = np.array([
        model.is_byte(i) is False and not model.is_control(i) and not model.is_unknown(i) and counts[i] == 1
        and _BLANK not in body and not re.search("[A-Z]", body) for i, body in enumerate(bodies)
    ])
    begins = np.array([name.startswith(_BLANK) for name in names])

    def table(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(chosen)
        at = at[np.argsort(hashes[at], kind="stable")]
        return hashes[at], at

    of_byte = np.full(256, -1)
    for i, found in enumerate(byte):
        if found:
            of_byte[int(found[1], 16)] = i
    blank = names.index(_BLANK)
    rank = np.array([-model.get_score(i) for i in range(len(names))]).clip(0, len(names))
    used = plain.copy()
    used[[*of_byte, blank]] = True
    prior = np.where(used, 1 / (rank + 10), 0)
    lengths = sorted({len(bodies[i].encode()) for i in np.flatnonzero(plain)})
    return Pieces(table(plain & begins), table(plain & ~begins), of_byte, blank, lengths, prior / prior.sum())


class Lattice:
    """All cuts of a column of words into pieces.

    A word of n bytes has n + 2 nodes: before its blank, after it, and after every byte.
    """

    def __init__(self, words: pa.Array, pieces: Pieces):
        (_, _, found), = word_slices(words, LOWER) if len(words) else [(0, 0, None)]
        self.n = len(words)
        size = found.end - found.start
        self.begin = np.cumsum(size + 2) - size - 2
        self.end = self.begin + size + 1
        word = np.repeat(np.arange(self.n), size)
        place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
        at = found.start[word] + place
        node, left = self.begin[word] + place + 1, size[word] - place
        mask = np.zeros(1 << _MASK_BITS, bool)
        for hashes, _ in (pieces.first, pieces.inner):
            mask[hashes >> np.uint64(64 - _MASK_BITS)] = True
        down = _power("down", _INVERSE, len(found.data) + 1)
        # Edges as (from, to, piece, step); no two edges of a step lead to the same node.
        edges = [
            (self.begin, self.begin + 1, np.full(self.n, pieces.blank), np.zeros(self.n, np.int64)),
            (node, node + 1, pieces.bytes[found.data[at]], (place + 1) * 100 + 99),
        ]
        for length in pieces.lengths:
            fits = np.flatnonzero(left >= length)
            p = at[fits]
            hashes = mix((found.sums[p + length] - found.sums[p]) * down[p])
            maybe = mask[hashes >> np.uint64(64 - _MASK_BITS)]
            fits, hashes = fits[maybe], hashes[maybe]
            for (known, index), where in ((pieces.first, place[fits] == 0), (pieces.inner, True)):
                hit = among(hashes, known) & where
                rows, piece = fits[hit], index[np.searchsorted(known, hashes[hit])]
                starts = known is pieces.first[0]
                step = np.full(len(rows), length) if starts else (place[rows] + 1) * 100 + length
                edges.append((node[rows] - starts, node[rows] + length, piece, step))
        source, target, piece, step = (np.concatenate(part) for part in zip(*edges))
        order = np.argsort(step, kind="stable")
        self.source, self.target, self.piece = source[order], target[order], piece[order]
        cuts = np.flatnonzero(np.diff(step[order])) + 1
        self.steps = [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(order)])]

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """Log probability of reaching each node from the beginning of its word."""
        reached = np.full(self.end[-1] + 1, -np.inf)
        reached[self.begin] = 0
        for step in self.steps:
            to = self.target[step]
            reached[to] = np.logaddexp(reached[to], reached[self.source[step]] + log_p[self.piece[step]])
        return reached

    def expected(self, log_p: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, which occur ``times`` often."""
        reached = self.forward(log_p)
        after = np.full(len(reached), -np.inf)
        after[self.end] = 0
        for step in reversed(self.steps):
            # A step's edges have different sources as well.
            at = self.source[step]
            after[at] = np.logaddexp(after[at], after[self.target[step]] + log_p[self.piece[step]])
        word = np.searchsorted(self.begin, self.source, side="right") - 1
        share = reached[self.source] + log_p[self.piece] + after[self.target] - reached[self.end][word]
        return np.bincount(self.piece, np.exp(share) * times[word], len(log_p))


def _lattices(batch: pa.RecordBatch, pieces: Pieces):
    """(from, to, lattice) for slices of a batch of words."""
    words = batch.column("word")
    for low, high, _ in word_slices(words, LOWER):
        yield low, high, Lattice(words[low:high], pieces)


def _distinct_words(batches):
    """(word, n, n_training) of each slice of texts (text, training)."""
    for batch in batches:
        training = np.array(batch.column(1).to_pylist(), bool)
        for low, high, words in word_slices(batch.column(0), LOWER):
            _, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            start, size = words.start[at], (words.end - words.start)[at]
            offsets = np.concatenate([[0], np.cumsum(size)])
            letters = words.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
            letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "word": pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)),
                "n": np.bincount(which, minlength=len(at)),
                "n_training": np.bincount(which, training[low:high][words.text_of], len(at)).astype(np.int64),
            })


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, n_training) over all texts of (text, training)."""
    found = docs.select("text", "training").mapInArrow(_distinct_words, "word string, n long, n_training long")
    return store(found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_training").alias("n_training")))


def fit(words: DataFrame, pieces: Pieces) -> np.ndarray:
    """Log probabilities of the pieces, fitted to the training words."""
    spark = words.sparkSession
    shared = spark.sparkContext.broadcast(pieces)
    # A byte that is no piece, of a vocabulary without them, can't be chosen by its probability of zero.
    with np.errstate(divide="ignore"):
        log_p = np.log(pieces.prior)
    for _ in range(ROUNDS):

        def expected(batches, log_p=log_p):
            total = np.zeros(len(log_p))
            for batch in batches:
                times = batch.column("n_training").to_numpy()
                for low, high, lattice in _lattices(batch, shared.value):
                    total += lattice.expected(log_p, times[low:high])
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": found, "n": total[found]})

        # One row for each piece at most.
        counts = words.where("n_training > 0").select("word", "n_training").mapInArrow(expected, "piece long, n double").groupBy("piece").agg(F.sum("n"))
        total = PRIOR_PIECES * pieces.prior
        for piece, n in counts.collect():
            total[piece] += n
        with np.errstate(divide="ignore"):
            log_p = np.log(total / total.sum())
    return log_p


def _with_scores(words: DataFrame, pieces: Pieces, log_p: np.ndarray) -> DataFrame:
    """(hash, n, n_training, score) of every distinct word; ``score`` is its log10 probability."""
    shared = words.sparkSession.sparkContext.broadcast((pieces, log_p))

    def scored(batches):
        pieces, log_p = shared.value
        for batch in batches:
            for low, high, lattice in _lattices(batch, pieces):
                (_, _, found), = word_slices(batch.column("word")[low:high], LOWER)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.hashes.view(np.int64)), batch.column("n")[low:high], batch.column("n_training")[low:high],
                     pa.array(lattice.forward(log_p)[lattice.end] / np.log(10))],
                    names=["hash", "n", "n_training", "score"],
                )

    return store(words.mapInArrow(scored, "hash long, n long, n_training long, score double"))


def _read_with(frequent: tuple[np.ndarray, ...]):
    """Sums over each text's frequent words, and the hashes of its others."""

    def run(batches):
        hashes, known, base, score = frequent.value
        for batch in batches:
            for low, high, words in word_slices(batch.column("text"), LOWER):
                frequently = among(words.hashes, hashes)
                text_of = words.text_of
                at, of = np.searchsorted(hashes, words.hashes[frequently]), text_of[frequently]
                total = lambda values: np.bincount(of, values[at], high - low).astype(float)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(text_of[~frequently], minlength=high - low))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row")[low:high],
                        batch.column("doc_id")[low:high],
                        pa.array(np.diff(words.first)),
                        pa.array(total(known).astype(np.int64)),
                        pa.array(total(base)),
                        pa.array(total(score)),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(words.hashes[~frequently].view(np.int64))),
                    ],
                    names=["row", "doc_id", "n_words", "n_known", "base", "score", "others"],
                )

    return run


def score_texts(docs: DataFrame, training: Column, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from the documents for which ``training`` holds. ``score`` is
    the log10 probability of the text, ``base_score`` that of whole words with
    add-one smoothing, for comparison; ``n_known`` counts tokens seen in training.
    ``vocabulary`` is the path of a SentencePiece model file.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    docs = docs.where("doc_id IS NOT NULL")
    pieces = read_pieces(vocabulary)
    counted = word_counts(docs)
    words = _with_scores(counted, pieces, fit(counted, pieces))

    texts = docs.agg(F.count_if("training")).first()[0]
    every, trained, distinct = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_training"), F.lit(0)), F.count_if(F.col("n_training") > 0)
    ).first()
    tokens = trained + texts
    smoothed = tokens + distinct + (texts > 0) + 1
    ends = (texts + 1) / (tokens + 2)
    words = words.select(
        "hash", "n", (F.col("n_training") > 0).cast("int").alias("known"), F.log10((F.col("n_training") + 1) / smoothed).alias("base"), "score"
    )

    # At most FREQUENT rows.
    rows = words.where(F.col("n") * FREQUENT > every).drop("n").toPandas()
    order = np.argsort(rows["hash"].to_numpy(np.int64).view(np.uint64))
    table = (rows["hash"].to_numpy(np.int64).view(np.uint64)[order], *(rows[c].to_numpy(float)[order] for c in ("known", "base", "score")))
    frequent = docs.sparkSession.sparkContext.broadcast(table)
    schema = "row long, doc_id long, n_words long, n_known long, base double, score double, others array<long>"
    found = store(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(_read_with(frequent), schema))
    others = found.select("row", F.explode("others").alias("hash")).join(words.where(F.col("n") * FREQUENT <= every), "hash")
    rest = others.groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in ("known", "base", "score")))
    both = lambda a, b: F.col(a) + F.coalesce(F.col(f"more_{b}"), F.lit(0))
    return found.drop("others").join(rest, "row", "left").select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (both("n_known", "known") + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("base", "base") + float(np.log10((texts + 1) / smoothed))).alias("base_score"),
        (both("score", "score") + F.col("n_words") * float(np.log10(1 - ends)) + float(np.log10(ends))).alias("score"),
    )


def text_probabilities(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them.

    ``vocabulary`` defaults to ``piece_bpe_32k.model`` in the folder that the environment names in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = held_out(F.col("doc_id"), 7, 2)
    scored = score_texts(read(spark, data_dir, "documents"), ~out, vocabulary)
    return scored.select("doc_id", out.alias("held_out"), *scored.columns[1:])
