"""Score texts for toxicity with boosted trees over a few dense features.

Features of a text: how dense insults and threats are, how many insults stand
within five words of a second-person word, how many are disguised with digits
or symbols, and the rates of capitals, punctuation and symbols inside words.
A fixed list of insults can't know every language, so a second lexicon of words
and word stems is learned from labelled texts: those far more common in toxic
texts than in others. The trees are fitted on further labelled texts, and an
isotonic curve fitted on the rest turns their output into a probability. A class
of fewer than four texts lends the same ones to several of these steps.

All three are fitted on a bounded sample (``SAMPLE_PER_CLASS`` texts of each
class); every document is scored whole.

Rules: NULL and empty texts have all features 0 and get the model's score for
that. Without labels of both classes every score is 0. Repeated rows are scored
alike. Rows without ``doc_id`` are left out. Other columns are not looked at.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.llm.labelled import held_out, labelled_sample
from eventrisk.llm.tables import read, store, texts
from eventrisk.llm.words import ALPHANUMERIC, Words, among, find_words, hash_words, map_words

SAMPLE_PER_CLASS = 4000
NEAR = 5
#: Bytes of the word stems that the learned lexicon holds besides whole words.
STEMS = (4, 5, 6)
#: A learned word stands in at least this share of toxic texts and five of them,
#: and in toxic texts at least so many times as often as in others.
LEAST_SHARE = 0.02
LEAST_LIFT = 30

#: Words that insult a person.
INSULTS = """
    arse arsehole ass asshole bastard bitch clown coward creep cretin crook cunt degenerate dimwit dirtbag
    disgusting douchebag dumb dumbass dumbest failure filth filthy fool freak garbage idiot idiotic idiots imbecile
    jackass jerk liar loser losers lowlife maggot moron moronic morons parasite pathetic pig prick retard retarded
    scum scumbag shithead sleaze slob slut stupid stupidity swine thug trash twat ugly useless vermin vile whore
    wimp worthless wretch
    abschaum arschloch depp dummkopf hurensohn idioten schlampe schwein trottel versager
    abruti connard connasse crétin imbécile merde ordure pute salaud salope
    basura cabrón escoria estúpido estúpida gilipollas idiota imbécil puta
""".split()

#: Words that threaten or wish harm.
THREATS = """
    beat burn choke die drown hang hurt kill murder punch rape shoot slap smash stab strangle suffer
    sterben töten umbringen crever mourir tuer matar morir
""".split()

#: Second-person words.
SECOND_PERSON = """
    you your yours yourself yourselves u ur du dich dir dein deine ihr euch euer
    tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros
""".split()

#: Digits and symbols that stand in for letters in disguised words.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

FEATURES = ["learned", "learned_count", "insults", "insult_count", "threats", "aimed", "disguised", "capitals", "punctuation", "symbols_in_words"]

_DISGUISED = ALPHANUMERIC.copy()
for _symbol, _letter in STAND_INS.items():
    _DISGUISED[ord(_symbol)] = ord(_letter)
_INSULTS, _THREATS, _SECOND_PERSON = (hash_words(w, ALPHANUMERIC) for w in (INSULTS, THREATS, SECOND_PERSON))

_bytes = np.arange(256)
_LETTER = np.isin(_bytes, [*range(65, 91), *range(97, 123)])
_CAPITAL = np.isin(_bytes, range(65, 91))
_PUNCTUATION = (_bytes > 32) & (_bytes < 127) & ~_LETTER & ~np.isin(_bytes, range(48, 58))


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def _features(ids: np.ndarray, words: Words, learned: np.ndarray) -> dict[str, np.ndarray]:
    data, offsets = words.data, words.offsets
    marked = among(words.hashes, learned)
    for length in STEMS:
        marked |= among(words.stem_hashes(length), learned)
    insult = among(words.hashes, _INSULTS) | marked
    you = np.flatnonzero(among(words.hashes, _SECOND_PERSON))
    at = np.flatnonzero(insult)
    aimed = np.zeros(len(insult), bool)
    if len(you) and len(at):
        text_of = words.text_of
        next_you = np.searchsorted(you, at)
        for near in (you[np.minimum(next_you, len(you) - 1)], you[np.maximum(next_you - 1, 0)]):
            aimed[at] |= (np.abs(near - at) <= NEAR) & (text_of[near] == text_of[at])
    letter, punctuation = _LETTER[data], _PUNCTUATION[data]
    between = np.zeros(len(data), bool)
    between[1:-1] = letter[:-2] & punctuation[1:-1] & letter[2:]
    n_words = np.maximum(np.diff(words.first), 1)
    n_chars = np.maximum(np.diff(offsets), 1)
    plain = find_words(data, offsets, _DISGUISED)
    disguised = _sums(among(plain.hashes, _INSULTS), plain.first)
    counts = _sums(insult, words.first)
    return {
        "doc_id": ids,
        "learned": _sums(marked, words.first) / n_words,
        "learned_count": np.log1p(_sums(marked, words.first)),
        "insults": counts / n_words,
        "insult_count": np.log1p(counts),
        "threats": _sums(among(words.hashes, _THREATS), words.first) / n_words,
        "aimed": _sums(aimed, words.first) / n_words,
        "disguised": np.maximum(disguised - counts, 0) / n_words,
        "capitals": _sums(_CAPITAL[data], offsets) / np.maximum(_sums(letter, offsets), 1),
        "punctuation": _sums(punctuation, offsets) / n_chars,
        "symbols_in_words": _sums(between, offsets) / n_words,
    }


def _word_counts(ids: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """In how many of the texts each word and stem stands."""
    found = np.concatenate([words.hashes, *map(words.stem_hashes, STEMS)])
    text_of = np.tile(words.text_of, 1 + len(STEMS))
    order = np.lexsort((text_of, found))
    found, text_of = found[order], text_of[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (text_of[1:] != text_of[:-1])
    values, counts = np.unique(found[first], return_counts=True)
    return {"word": values.view(np.int64), "n": counts}


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the words and stems that mark toxic texts in ``sample`` (doc_id, text, label)."""
    sizes = dict(sample.groupBy("label").count().collect())
    if len(sizes) < 2:
        return np.zeros(0, np.uint64)
    toxic, clean = (
        map_words(sample.where(F.col("label") == label), ALPHANUMERIC, "word long, n long", _word_counts)
        .groupBy("word")
        .agg(F.sum("n").alias(name))
        for label, name in ((1, "toxic"), (0, "clean"))
    )
    common = toxic.where(F.col("toxic") >= max(5.0, LEAST_SHARE * sizes[1]))
    words = common.join(clean, "word", "left").where(
        F.coalesce("clean", F.lit(0)) * LEAST_LIFT / sizes[0] <= F.col("toxic") / sizes[1]
    )
    return np.sort(np.array([r[0] for r in words.select("word").collect()], np.int64).view(np.uint64))


def toxicity_features(docs: DataFrame, learned: np.ndarray) -> DataFrame:
    """doc_id and the ``FEATURES`` of every text."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return map_words(docs, ALPHANUMERIC, schema, lambda ids, words: _features(ids, words, learned))


def _in_parts(sample: DataFrame, parts: int = 4) -> DataFrame:
    """The texts of each class dealt to ``parts`` parts in turn; those of a smaller class are in several, so that no part lacks one."""
    of_class = Window.partitionBy("label")
    places = {
        "place": F.row_number().over(of_class.orderBy(F.xxhash64("doc_id", F.lit("part")), "doc_id")),
        "turn": F.least(F.count("*").over(of_class), F.lit(parts)),
    }
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    return sample.withColumns(places).withColumn("part", part).where("place % turn = part % turn").drop("place", "turn")


def score_toxicity(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(doc_id, score): the probability that a text is toxic, learned from ``sample`` (doc_id, text, label)."""
    docs = texts(docs)
    sample = store(_in_parts(sample))
    if sample.select("label").distinct().count() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    learned = learn_lexicon(sample.where("part < 2"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    others = sample.where("part > 1")
    rows = store(
        assemble.transform(toxicity_features(others.dropDuplicates(["doc_id"]), learned)).join(others.select("doc_id", "part", "label"), "doc_id").coalesce(1)
    )
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where("part = 2"))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(rows.where("part = 3")).select("raw", F.col("label").cast("double").alias("label"))
    )
    scored = raw(assemble.transform(toxicity_features(docs, learned))).select("doc_id", "raw")
    return curve.transform(scored).select("doc_id", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 5, 0)
    sample = labelled_sample(texts(docs), read(spark, data_dir, "labels"), "toxic", SAMPLE_PER_CLASS, out)
    return score_toxicity(docs, sample).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
