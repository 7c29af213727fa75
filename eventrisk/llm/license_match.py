"""Name the licence notice that a document carries, by similarity to known notices.

Lines and paragraphs are normalised and compared with each template by the Dice
coefficient of their word bigrams. Two bigram sets can only reach the threshold
if their sizes are close, so a template is compared only with segments within
its size bounds; most text is never compared at all.

A notice can also stand among other words. In paragraphs with one of the words
that a notice can't do without, every window of words is a candidate. The best
windows begin and end with a bigram of the template, and enough of its bigrams
must stand close together, so few windows are compared.

Rules: letters are lower-cased and everything but letters and digits separates
words. The best match of all segments and windows counts, on ties the first
template. Windows have at most one and a half times a template's length. NULL
and empty texts match nothing. Repeated rows are each judged as they stand. An
empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.expressions import bound
from eventrisk.llm.tables import read

THRESHOLD = 0.8
#: Characters that the words of a notice have at most on average; longer segments can't be one.
LONGEST_WORD = 40
#: Words too common to tell that a notice may be near.
COMMON = "a and any are as at by copy following for free in is it not of or other person persons source the this to under use with without work you".split()

#: Notices by which texts commonly state their licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _normal(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _pairs(template: str) -> list[str]:
    words = _normal(template)
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _size_bounds(template: str) -> tuple[int, int]:
    """Fewest and most bigrams of a segment that can reach the threshold."""
    size = len(set(_pairs(template)))
    ratio = THRESHOLD / (2 - THRESHOLD)
    return int(-(-size * ratio // 1)), int(size / ratio)


def telling_words(template: str) -> set[str]:
    """Words of which any text similar enough to the template has at least one."""
    found, left = set(), set(_pairs(template))
    for word in sorted(set(_normal(template)), key=lambda w: (w in COMMON, -len(w), w)):
        if len(left) < _size_bounds(template)[0]:
            break
        found.add(word)
        left = {pair for pair in left if word not in pair.split()}
    return found


def word_pairs(words: Column) -> Column:
    """Pairs of neighbouring words, in their order."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def word_bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(word_pairs(words))


def _best(segment: Column) -> Column:
    """The most similar template of one segment's bigrams as (dice, -template number)."""

    def with_template(k: int, template: str) -> Column:
        known = sorted(set(_pairs(template)))
        low, high = _size_bounds(template)
        shared = F.size(F.array_intersect(segment, F.array(*map(F.lit, known))))
        dice = 2 * shared / (F.size(segment) + len(known))
        return F.when(F.size(segment).between(low, high), F.struct(dice.alias("dice"), F.lit(-k).alias("k")))

    return F.array_max(F.array(*(with_template(k, text) for k, (_, text) in enumerate(TEMPLATES))))


def _best_window(pairs: Column) -> Column:
    """The most similar template of any window of a paragraph's bigrams, as (dice, -template number)."""

    def with_template(known: Column, k: int, template: str) -> Column:
        own = _pairs(template)
        size, fewest = len(set(own)), _size_bounds(template)[0]
        longest = int(len(own) * (2 - THRESHOLD) / THRESHOLD)
        own = F.array(*map(F.lit, sorted(set(own))))

        def dice(first: Column, last: Column) -> Column:
            window = F.slice(pairs, first + 1, last - first + 1)
            return bound(window, lambda w: 2 * F.size(F.array_intersect(w, own)) / (F.size(F.array_distinct(w)) + size))

        def from_place(places: Column, i: Column) -> Column:
            first = F.get(places, i)
            ends = F.filter(F.slice(places, i + fewest, F.lit(longest)), lambda last: last - first < longest)
            return F.array_max(F.transform(ends, lambda last: dice(first, last)))

        def best(places: Column) -> Column:
            starts = F.filter(
                F.sequence(F.lit(0), F.size(places) - fewest),
                lambda i: F.get(places, i + (fewest - 1)) - F.get(places, i) < longest,
            )
            return F.when(F.size(places) >= fewest, F.array_max(F.transform(starts, lambda i: from_place(places, i))))

        places = F.transform(F.filter(known, lambda p: F.array_contains(own, p["pair"])), lambda p: p["place"])
        return bound(bound(places, best), lambda d: F.when(d.isNotNull(), F.struct(d.alias("dice"), F.lit(-k).alias("k"))))

    of_any = sorted({pair for _, text in TEMPLATES for pair in _pairs(text)})
    placed = F.transform(pairs, lambda pair, i: F.struct(i.alias("place"), pair.alias("pair")))
    known = F.filter(placed, lambda p: p["pair"].isin(of_any))
    return bound(known, lambda p: F.array_max(F.array(*(with_template(p, k, text) for k, (_, text) in enumerate(TEMPLATES)))))


def match_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, dice): the licence of the best match at the threshold or above, else NULL and the best value."""
    sizes = [_size_bounds(text) for _, text in TEMPLATES]
    fewest, most = min(low for low, _ in sizes), max(high for _, high in sizes)
    text = F.coalesce("text", F.lit(""))
    paragraphs = F.split(text, r"\n[\x20\t\r]*\n")
    segments = F.concat(F.split(text, "\n"), paragraphs)
    telling = "|".join(sorted(set().union(*(telling_words(text) for _, text in TEMPLATES))))

    def words_of(segment: Column) -> Column:
        return F.split(F.trim(F.regexp_replace(F.lower(segment), r"[^\p{L}\p{N}]+", " ")), " ")

    def judged(segment: Column) -> Column:
        return bound(words_of(segment), lambda w: F.when(F.size(w) > fewest, bound(word_bigrams(w), _best)))

    def searched(paragraph: Column) -> Column:
        return bound(bound(words_of(paragraph), word_pairs), _best_window)

    whole = F.transform(F.filter(segments, lambda s: F.length(s) <= most * LONGEST_WORD), judged)
    may_hold = F.filter(paragraphs, lambda p: p.rlike(rf"(?i)(?<![a-z0-9])(?:{telling})(?![a-z0-9])"))
    best = F.array_max(F.concat(whole, F.transform(may_hold, searched)))
    names = F.array(*(F.lit(name) for name, _ in TEMPLATES))
    return docs.select("doc_id", best.alias("best")).select(
        "doc_id",
        F.when(F.col("best.dice") >= THRESHOLD, F.get(names, -F.col("best.k"))).alias("license"),
        F.coalesce("best.dice", F.lit(0.0)).alias("dice"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notice that every document carries, if any."""
    return match_licenses(read(spark, data_dir, "documents"))
