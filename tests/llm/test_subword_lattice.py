"""Text probabilities against sums over all cuts, on made-up texts."""

import collections
import math
import os
import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventrisk.llm import subword_lattice as L

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(vocabulary):
    return L.read_pieces(vocabulary)


def names(vocabulary):
    model = L.sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    return {model.id_to_piece(i): i for i in range(model.vocab_size())}


def plain_probability(word, p, ids):
    """The sum over all cuts of a blank and the word, one after another."""
    text = "▁".encode() + word.encode()

    @lru_cache(None)
    def rest(at):
        if at == len(text):
            return 1.0
        total = p[ids[f"<0x{text[at]:02X}>"]] * rest(at + 1) if at >= 3 else 0.0
        for end in range(at + 1, min(at + 50, len(text)) + 1):
            try:
                i = ids.get(text[at:end].decode())
            except UnicodeDecodeError:
                continue
            if i is not None and i > 2:
                total += p[i] * rest(end)
        return total

    return rest(0)


def test_words_sum_over_all_cuts(pieces, vocabulary):
    words = ["the", "a", "enheitung", "überprüfen", "x▁y", "日本", "q́", "становника", "zzzzzzzzzzzz", "\x00"]
    ids = names(vocabulary)
    lattice = L.Lattice(pa.array(words), pieces)
    with np.errstate(divide="ignore"):
        got = lattice.forward(np.log(pieces.prior))[lattice.end]
        counts = lattice.expected(np.log(pieces.prior), np.ones(len(words)))
    for word, log_p in zip(words, got):
        if word not in ("x▁y", "\x00"):
            assert math.isclose(math.exp(log_p), plain_probability(word, pieces.prior, ids), rel_tol=1e-9), word
    assert np.isfinite(got).all()
    # Each word has one piece with its blank, whichever way it is cut.
    begins = np.array([n.startswith("▁") for n in sorted(ids, key=ids.get)])
    assert math.isclose(counts[begins].sum(), len(words), rel_tol=1e-9)


def made_texts():
    rng = random.Random(2)
    word = lambda: rng.choice(["The", "other", "houses", "Über", f"w{rng.randrange(300)}"])
    texts = [" ".join(word() for _ in range(rng.choice([1, 5, 60]))) for _ in range(80)]
    return [None, "", " \n\t", "ONE  two\v", "never seen before", "long" * 5000, *texts, texts[3], texts[3]]


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_scores(spark, monkeypatch, vocabulary, frequent):
    monkeypatch.setattr(L, "FREQUENT", frequent)
    rows = dict(enumerate(made_texts()))
    data = [(i, x, "x", None) for i, x in rows.items()] + [(None, "no id", "x", None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, word string, training string").repartition(4)
    got = {r["doc_id"]: r for r in L.score_texts(docs, F.col("doc_id") % 4 != 0, vocabulary).collect()}
    assert got.keys() == rows.keys()
    words = {i: (x or "").translate(LOWER).split() for i, x in rows.items()}
    counts = collections.Counter(w for i, own in words.items() if i % 4 for w in [*own, None])
    total, distinct = sum(counts.values()), len(counts)
    for i, own in words.items():
        tokens = [*own, None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert -math.inf < row["score"] < 0
    # Words seen often are likelier than unseen ones, and repeated rows have one score.
    assert got[4]["score"] < got[3]["score"]
    assert math.isclose(got[len(rows) - 1]["score"], got[9]["score"], rel_tol=1e-12)


def test_without_texts_and_without_training(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert L.score_texts(docs.where("doc_id > 9"), F.lit(True), vocabulary).count() == 0
    rows = L.score_texts(docs, F.lit(False), vocabulary).collect()
    assert all(r["n_known"] == 0 and r["base_score"] == 0 and r["score"] < 0 for r in rows)


def test_training_makes_held_out_texts_likelier(spark, monkeypatch, small_dir, vocabulary):
    total = lambda: L.text_probabilities(spark, small_dir, vocabulary).where("held_out").agg(F.sum("score")).first()[0]
    fitted = total()
    monkeypatch.setattr(L, "ROUNDS", 0)
    assert fitted > 0.9 * total()
