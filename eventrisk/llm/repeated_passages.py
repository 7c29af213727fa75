"""Remove passages that an earlier document already holds, wherever they stand.

A passage counts as repeated if 13 consecutive words also start in a document
with a smaller id. The work narrows in steps, so that only repeated text is
ever compared:

1. Each window of 13 words is represented by the smallest hash among its runs of
   six words. Equal windows have equal representatives, and neighbouring windows
   mostly share theirs, so few are shuffled. Those of one document only are done.
2. Windows with a shared representative are compared as a whole, which confirms
   the recurring ones and finds the first document of each.
3. The first document's passages, in stretches of some dozen words, go to the
   documents that repeat a window of them, so what is sent stays in proportion to
   what is repeated, however long the first document's text is. They are compiled into Aho-Corasick automata over words, one set for each group of documents that
   repeats them, and all texts of the group run through them. The words of the passage decide, not hashes.

Automata hold a bounded number of words; more passages make more automata.

Rules: words stand between ASCII whitespace and count as they are. Windows are
judged on the input, not on what is left of it. NULL and blank texts have no
words. Rows with the same ``doc_id`` don't repeat each other. Rows without an id
are left out. An empty table gives an empty result. Other columns are not
looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.tables import read, store, texts
from eventrisk.llm.words import PLAIN, Words, among, map_words, sequence_hashes, word_slices

WINDOW = 13
PART = 6
TILE = (WINDOW + 1) // 2
SIDE = WINDOW - TILE
#: Windows in one stretch of a passage; stretches overlap, so that each window lies whole in one.
STRETCH = 10 * TILE
#: Words of passages in one automaton.
AUTOMATON_WORDS = 200_000


def _representatives(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each window inside one text: its first word and the smallest hash of its parts."""
    least = sequence_hashes(words.hashes, PART)
    width, wanted = 1, WINDOW - PART + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    text_of = words.text_of
    start = np.arange(len(least))
    start = start[text_of[start] == text_of[start + WINDOW - 1]]
    return start, least[start]


def _changed(*columns: np.ndarray) -> np.ndarray:
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _representative_rows(ids: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    start, least = _representatives(words)
    doc_id = ids[words.text_of[start]]
    new = _changed(doc_id, least)
    return {"part": least[new].view(np.int64), "doc_id": doc_id[new]}


def _suspected_runs(batches):
    """Stretches of text in which every window has a shared representative, of ``STRETCH`` windows at most."""
    for batch in batches:
        doc_ids, places, found = [], [], []
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        shared = batch.column(2)
        for low, high, words in word_slices(batch.column(1), PLAIN):
            start, least = _representatives(words)
            text_of = words.text_of[start]
            cuts = np.searchsorted(text_of, np.arange(high - low + 1))
            for i in range(high - low):
                part = slice(cuts[i], cuts[i + 1])
                known = np.sort(shared[low + i].values.to_numpy().view(np.uint64))
                at = start[part][among(least[part], known)]
                if len(at):
                    first = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
                    for run_start, run_end in zip(at[first], at[np.append(first[1:], len(at)) - 1]):
                        for a in range(run_start, run_end + 1, STRETCH):
                            b = min(a + STRETCH - 1, run_end)
                            doc_ids.append(ids[low + i])
                            places.append(int(a - words.first[i]))
                            found.append(words.data[words.start[a] : words.end[b + WINDOW - 1]].tobytes().decode())
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_ids, pa.int64()), "place": pa.array(places, pa.int64()), "passage": pa.array(found, pa.string())
        })


def _window_rows(batches):
    """The windows of each stretch; one that a document repeats close by is given once."""
    for batch in batches:
        ids, places = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        for low, high, words in word_slices(batch.column(2), PLAIN):
            hashes = sequence_hashes(words.hashes, WINDOW)
            text_of = words.text_of
            start = np.arange(len(hashes))
            start = start[text_of[start] == text_of[start + WINDOW - 1]]
            row = low + text_of[start]
            window, doc_id = hashes[start].view(np.int64), ids[row]
            order = np.lexsort((window, doc_id))
            once = np.sort(order[_changed(doc_id[order], window[order])])
            yield pa.RecordBatch.from_pydict({"window": window[once], "doc_id": doc_id[once], "place": places[row[once]]})


class _WordCodes(dict):
    """Two characters for each word of the passages, given when the word is first asked for; other words read as NULs.

    An automaton looks through the characters that may follow one by one, so a word must not be a single character out
    of many thousands. No first character is also a second one, so tiles are only found where a word begins.
    """

    def __missing__(self, word: bytes) -> str:
        high, low = divmod(len(self), 127)
        self[word] = pair = chr(128 + high) + chr(1 + low)
        return pair

    def read(self, words: list[bytes]) -> str:
        return "".join(map(self.get, words, repeat("\0\0")))


def _automata(passages: Iterable[tuple[int, str]]) -> Iterator[tuple[ahocorasick.Automaton, _WordCodes]]:
    """Automata of the passages' tiles, each with what stands around it and the smallest document for that.

    Tiles of seven words at every seventh word suffice: any window of 13 words
    holds a whole one. The six words on either side decide which windows match.
    """
    tiles: dict[str, dict[tuple[str, str], int]] = {}
    codes = _WordCodes()
    size = 0

    def compiled():
        automaton = ahocorasick.Automaton()
        for tile, around in tiles.items():
            automaton.add_word(tile, [(left, right, source) for (left, right), source in around.items()])
        automaton.make_automaton()
        return automaton, codes

    for source, passage in passages:
        words = passage.encode().split()
        for low in range(0, len(words) - WINDOW + 1, AUTOMATON_WORDS):
            part = words[low : low + AUTOMATON_WORDS + WINDOW - 1]
            text = "".join(map(codes.__getitem__, part))
            for at in range(0, 2 * (len(part) - TILE + 1), 2 * TILE):
                end = at + 2 * TILE
                around = tiles.setdefault(text[at:end], {})
                sides = text[max(at - 2 * SIDE, 0) : at], text[end : end + 2 * SIDE]
                around[sides] = min(source, around.get(sides, source))
            size += len(part)
            if size >= AUTOMATON_WORDS:
                yield compiled()
                tiles, codes, size = {}, _WordCodes(), 0
    if tiles:
        yield compiled()


def _equal(a: str, b: str) -> int:
    """Number of words that the beginnings of two short coded texts, or of two reversed ones, have in common."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n // 2


def _covered(text: str, doc_id: int, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, int]]:
    """(from, to) in words of the stretches of at least a window that stand in an earlier document."""
    low = high = 0
    for last, found in automaton.iter(text):
        end = (last + 1) // 2
        start = end - TILE
        first, stop = max(start - SIDE, 0), min(end + SIDE, len(text) // 2)
        if low <= first and stop <= high:
            continue  # all that this tile could add is known
        before, after = text[2 * first : 2 * start], text[2 * end : 2 * stop]
        for left, right, source in found:
            if source < doc_id:
                back = len(left) // 2 if before == left else _equal(before[::-1], left[::-1])
                on = len(right) // 2 if after == right else _equal(after, right)
                if back + TILE + on >= WINDOW:
                    if start - back > high:
                        if high:
                            yield low, high
                        low, high = start - back, end + on
                    else:
                        low, high = min(low, start - back), max(high, end + on)
                    if low <= first and stop <= high:
                        break
    if high:
        yield low, high


def _without_passages(docs: list[tuple[int, str | None, list[dict]]]) -> Iterator[tuple[int, str, int, int]]:
    """(doc_id, text, n_words, n_removed) of documents that share a set of automata."""
    words = [(text or "").encode().split() for _, text, _ in docs]
    keep = [np.ones(len(own), bool) if doc[2] else None for doc, own in zip(docs, words)]
    passages = {(p["source"], p["passage"]) for _, _, found in docs for p in found or ()}
    for automaton, codes in _automata(sorted(passages)):
        for (doc_id, _, found), own, left in zip(docs, words, keep):
            if found:
                for start, end in _covered(codes.read(own), doc_id, automaton):
                    left[start:end] = False
    for (doc_id, _, _), own, left in zip(docs, words, keep):
        kept = own if left is None else list(compress(own, left.tolist()))
        yield doc_id, b" ".join(kept).decode(), len(own), len(own) - len(kept)


def _removed(batches):
    names = ["doc_id", "text", "n_words", "n_removed"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def rows(group):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*_without_passages(group)), types)], names=names)

    for batch in batches:
        group, size = [], 0
        for doc in zip(*(batch.column(k).to_pylist() for k in range(3))):
            group.append(doc)
            size += sum(len(p["passage"]) for p in doc[2] or ()) + len(doc[1] or "") // 8
            if size > 6 * AUTOMATON_WORDS:
                yield rows(group)
                group, size = [], 0
        if group:
            yield rows(group)


def earlier_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, passages) of the documents that repeat text: the stretches of earlier documents that hold it."""
    parts = map_words(docs, PLAIN, "part long, doc_id long", _representative_rows)
    in_several = (F.col("first_doc") < F.col("last_doc"))
    shared = store(
        parts.groupBy("part").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where(in_several).select("part")
    )
    suspected = store(parts.join(shared.hint("shuffle_hash"), "part").groupBy("doc_id").agg(F.collect_set("part").alias("parts")))
    runs = store(
        docs.join(suspected.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "text", "parts")
        .mapInArrow(_suspected_runs, "doc_id long, place long, passage string")
    )
    windows = runs.mapInArrow(_window_rows, "window long, doc_id long, place long")
    first = (
        windows.groupBy("window")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last_doc"))
        .where(F.col("first.doc_id") < F.col("last_doc"))
        .select("window", F.col("first.doc_id").alias("source"), F.col("first.place").alias("source_place"))
    )
    needed = (
        windows.join(first.hint("shuffle_hash"), "window")
        .where(F.col("doc_id") > F.col("source"))
        .select("doc_id", "source", "source_place")
        .distinct()
    )
    sources = runs.select(F.col("doc_id").alias("source"), F.col("place").alias("source_place"), "passage")
    return store(
        needed.join(sources, ["source", "source_place"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("source", "passage")).alias("passages"))
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed); ``text`` has the kept words, one space between them."""
    docs = texts(docs)
    passages = earlier_passages(docs)
    return (
        docs.join(passages.hint("shuffle_hash"), "doc_id", "left")
        .select("doc_id", "text", "passages")
        .mapInArrow(_removed, "doc_id long, text string, n_words long, n_removed long")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are gone."""
    kept = remove_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
