"""Words of whole text batches, found and hashed on the UTF-8 bytes of Arrow columns.

A byte table says which bytes separate words (value 0) and how the others count
(for example lower-cased). Every text of a batch is handled at once with numpy,
in slices of about half a megabyte, so memory stays bounded for any batch; a single
longer text makes a slice of its own. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any bits of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(separators: bytes, lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII whitespace, as they stand or with A-Z lower-cased.
PLAIN = _byte_table(b" \t\n\v\f\r", lower=False)
LOWER = _byte_table(b" \t\n\v\f\r", lower=True)
#: Words are runs of ASCII letters and digits and of everything beyond ASCII, A-Z lower-cased.
ALPHANUMERIC = _byte_table(bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)
# A zero byte is an ordinary character of such words, so it counts as the unused code of a blank.
PLAIN[0] = LOWER[0] = ord(" ")

_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    if len(_powers[name]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        if n > 4 * SLICE_BYTES:
            return np.cumprod(steps, dtype=np.uint64)
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


class Words(NamedTuple):
    """Words of consecutive texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes; shorter words count whole."""
        end = np.minimum(self.start + length, self.end)
        return mix((self.sums[end] - self.sums[self.start]) * _power("down", _INVERSE, len(self.data) + 1)[self.start])

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of texts that lie one after another in ``data``, text i from ``offsets[i]`` on."""
    codes = table[data]
    inside = codes != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    lengths = np.diff(offsets)
    edges = offsets[:-1][lengths > 0]
    begins[edges] = inside[edges]
    edges = offsets[1:][lengths > 0] - 1
    ends[edges] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[codes] * _power("up", _MULTIPLIER, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power("down", _INVERSE, len(data) + 1)[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, data, offsets, sums)


def word_slices(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """(from, to, words) for consecutive rows of a string column."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, side="right")) - 1
        high = min(max(high, low + 1), n)
        part = offsets[low : high + 1]
        yield low, high, find_words(data[part[0] : part[-1]], part - part[0], table)
        low = high


def hash_words(words: list[str], table: np.ndarray) -> np.ndarray:
    """The sorted hashes that ``words`` have in texts read with ``table``."""
    found = [w.hashes for _, _, w in word_slices(pa.array([" ".join(words)], pa.string()), table)]
    return np.unique(np.concatenate(found))


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each ``length`` consecutive values."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_MULTIPLIER) + hashes[k : k + n]
    return mix(total)


def map_words(docs: DataFrame, table: np.ndarray, schema: str,
              rows: Callable[[np.ndarray, Words], dict[str, np.ndarray | pa.Array]]) -> DataFrame:
    """Rows made from the words of each slice of ``docs`` (doc_id, text).

    ``rows`` gets the doc_ids of a slice and its words, and returns the columns of ``schema``.
    """

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, high, words in word_slices(batch.column(1), table):
                yield pa.RecordBatch.from_pydict(rows(ids[low:high], words))

    return docs.select("doc_id", "text").mapInArrow(run, schema)
