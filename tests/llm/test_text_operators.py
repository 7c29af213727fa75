"""Text operators against plain versions of the same rules, on made-up rows.

All texts here are invented for the tests, personal data and insults included.
"""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from eventrisk.llm import (
    common_lines,
    compression_quality,
    contamination,
    curriculum,
    license_match,
    personal_data,
    quality_thresholds,
    repeated_passages,
    set_similarity,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, part string, digest string, n_words string, start string"
SPACE = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(500)}"
    passage = " ".join(word() for _ in range(20))
    texts = [None, "", " \n\t ", "one", "One  two", "é 𝒳 ñ", "same line\n" + passage, passage]
    for k in range(30):
        own = [word() for _ in range(rng.choice([5, 12, 13, 14, 40, 90]))]
        texts.append(" ".join(own) + ("\n Same LINE \n" if k % 2 else "\n") + (passage.replace(" ", "\n", 1) if k % 3 == 0 else ""))
        texts.append(" ".join(own[: len(own) - k % 3]))
    return [*texts, "again and " * 3000, texts[9], texts[9]]


@pytest.fixture(scope="module")
def rows():
    texts = made_texts()
    random.Random(1).shuffle(texts)
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with NULL sources and with columns named like ones that the operators use."""
    data = [(i, x, "en" if i % 4 else None, f"s{i % 3}" if i % 5 else None, "x", None, "y", "z") for i, x in rows.items()]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages(docs, rows):
    words = {i: (x or "").encode().split() for i, x in rows.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    assert got.keys() == rows.keys()
    for i, own in words.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(k, k + 13)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (got[i]["text"], got[i]["n_words"], got[i]["n_removed"]) == (kept, len(own), len(gone))


def test_passages_of_many_words_branch_little():
    """An automaton looks through the characters that may follow one by one, so few may follow at any place."""
    words = [f"w{k}" for k in range(20_000)]
    [(automaton, codes)] = repeated_passages._automata([(1, " ".join(words))])
    assert len({tile[0] for tile in automaton.keys()}) < 200
    assert list(repeated_passages._covered(codes.read([b"new", *map(str.encode, words[5:45]), b"new"]), 2, automaton)) == [(1, 41)]


def test_passages_sent_stay_in_proportion_to_repeated_text(spark):
    """One long text, a whole copy of it and many documents that repeat 20 words of it."""
    rng = random.Random(8)
    long = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    texts = {0: " ".join(long), 500: " ".join(long)}
    for i in range(1, 300):
        at = rng.randrange(len(long) - 20)
        texts[i] = " ".join([f"own{i}", *long[at : at + 20], f"end{i}"])
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    sent = {i: sum(len(p["passage"].split()) for p in r["passages"]) for i, r in by_id(repeated_passages.earlier_passages(docs)).items()}
    assert sent.keys() == texts.keys() - {0}
    longest = repeated_passages.STRETCH + repeated_passages.WINDOW - 1
    assert max(sent[i] for i in range(1, 300)) <= 2 * longest
    assert sent[500] <= 1.25 * len(long)
    removed = by_id(repeated_passages.remove_repeated_passages(docs))
    assert removed[500]["n_removed"] == len(long) and {removed[i]["n_removed"] for i in range(1, 300)} == {20}


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines(docs, rows, keep_first):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = collections.defaultdict(set)
    for i, x in rows.items():
        for line in (x or "").split("\n"):
            holders[key(line)].add(i)
    got = by_id(common_lines.drop_common_lines(docs, keep_first=keep_first))
    seen = set()
    for i in sorted(rows):
        lines, kept = (rows[i] or "").split("\n"), []
        for line in lines:
            common = key(line) and len(holders[key(line)]) >= 10
            if not common or keep_first and key(line) not in seen:
                kept.append(line)
            seen.add(key(line))
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def groups_by_all_pairs(rows, length, percent):
    sets = {}
    for i, x in rows.items():
        words = (x or "").translate(LOWER).encode().split()
        sets[i] = {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 80)])
def test_similar_documents(docs, rows, length, percent):
    got = by_id(set_similarity.similar_documents(docs, length, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == groups_by_all_pairs(rows, length, percent)


def test_similar_documents_in_many_blocks(spark, monkeypatch):
    """Versions of one text, many of them just below the similarity, so that leaders leave most links to find."""
    monkeypatch.setattr(set_similarity, "BLOCK_TOKENS", 500)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(100)]
    rows = {i: " ".join(rng.choice("xyz") if rng.random() < 0.03 else w for w in base) for i in range(150)}
    docs = spark.createDataFrame([*rows.items()], "doc_id long, text string")
    expected = groups_by_all_pairs(rows, 3, 90)
    assert 1 < len({group for _, group in expected.values()}) < len(rows)
    got = by_id(set_similarity.similar_documents(docs, 3, 90))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == expected


def test_benchmark_text(spark, docs, rows):
    words = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").translate(LOWER))
    items = {1: rows[8], 2: None, 3: "", 4: "One, two", 5: rows[20], 6: rows[20]}
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, x in items.items():
        own = words(x)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k : k + size])].add(str(item))
    got = by_id(contamination.find_benchmark_text(docs, benchmark))
    for i, x in rows.items():
        own, hit, found = words(x), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(own), len(hit), sorted(found))


def test_benchmark_text_that_repeats_one_word_is_one_match(spark):
    benchmark = spark.createDataFrame([("a", "again " * 100_000), ("b", "again " * 20)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "so " + "again " * 200_000), (2, "again " * 12), (3, "and " + "again " * 13)], "doc_id long, text string")
    got = by_id(contamination.find_benchmark_text(docs, benchmark))
    assert {i: [tuple(m) for m in r["matches"]] for i, r in got.items()} == {
        1: [("a", 1, 200_000), ("b", 1, 200_000)],
        2: [],
        3: [("a", 1, 13), ("b", 1, 13)],
    }


def test_mix_meets_every_target(docs, rows):
    got = by_id(curriculum.mix_sources(docs))
    assert {i: r["size"] for i, r in got.items()} == {i: len((x or "").encode().split()) for i, x in rows.items()}
    taken, targets = collections.Counter(), {}
    for r in got.values():
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert all(abs(taken[s] - target) <= 0.5 for s, target in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in got.values()))


def test_text_statistics(docs, rows):
    got = by_id(quality_thresholds.apply_thresholds(docs))
    for i, x in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", x or "")
        lines = [line for line in (x or "").split("\n") if line.strip(SPACE)]
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeat = {j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeat))
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == want
        assert not (got[i]["kept"] and got[i]["base_failed"])


def test_thresholds_move_smoothly_from_language_to_source(spark):
    """Sources of 1 to 20,000 texts whose words are longer than those of the rest of their language."""
    sizes = [1, 150, 250, 20_000]
    rows = "doc_id, 'en' AS lang, {} AS source, 20L AS n_words, {}L AS word_chars, 0L AS n_symbols, 1L AS n_lines, 0L AS n_dup_lines, 0L AS n_repeat_words, false AS base_failed"
    table = spark.range(100_000).toDF("doc_id").selectExpr(*rows.format("'rest'", 80).split(", "))
    for n in sizes:
        table = table.union(spark.range(n).toDF("doc_id").selectExpr(*rows.format(f"'{n}'", 200).split(", ")))
    limits = {r["source"]: r["word_length_most"] for r in quality_thresholds.adaptive_thresholds(table).collect()}
    # Words of 4 characters in the language, of 10 in the source, and three times the least spread of 1 above that.
    for n in sizes:
        assert limits[str(n)] == pytest.approx((n * 10 + 200 * 4) / (n + 200) + 3)


def test_personal_data_formats(spark):
    texts = {
        1: "a@b.c_d@e.f x@y@z.w",
        2: "1.2.3.4.5 300.1.1.1 4111 1111 1111 1111",
        3: "𝒳 +1 (234) 567-8900. +12",
        4: None,
        5: 'token = "' + "0a1b2c3d" * 5 + '"',
    }
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(docs))
    places = lambda i, kind: [tuple(s) for s in got[i][kind]]
    assert places(1, "email") == [(0, 5), (5, 11), (14, 19)]
    assert places(2, "ip") == [(0, 7)] and places(2, "card") == []
    assert places(3, "phone") == [(2, 19)]
    assert [s["kind"] for s in got[5]["others"]] == ["secret"]
    assert all(not got[4][kind] for kind in ("email", "ip", "card", "phone", "others"))


def test_personal_data_without_a_fixed_format(spark):
    """Made-up sentences, each with the personal data it holds or none."""
    key = "0a1b2c3d" * 5
    planted = {
        "The form was signed by Anna Lindqvist on Monday.": [("person", "Anna Lindqvist")],
        "Please ask Dr. Okonkwo about it.": [("person", "Dr. Okonkwo")],
        "She lives at 12 Green Hill Road since May.": [("address", "12 Green Hill Road")],
        "Er wohnt in der Lindenstraße 14a, oben.": [("address", "Lindenstraße 14a")],
        "He was born on 12/03/1984 in a small town.": [("birth_date", "12/03/1984")],
        "Date of birth: March 4, 1990.": [("birth_date", "March 4, 1990")],
        "Her passport number is X1234567, it says.": [("identity", "X1234567")],
        f'token = "{key}"': [("secret", key)],
        "Her account is 8830 1234 77 there.": [("number", "8830 1234 77")],
        "The town has 1234567 people.": [],
        "We sent order 1234567 last week.": [],
        "Invoice no. 20230017 is paid.": [],
        f"Fixed in commit {key}.": [],
        "The fair opens on 12/03/1984 at noon.": [],
        "They study at George Mason University and walk down George Street.": [],
        "Of All The Words In Here None Is A Name.": [],
        "": [],
    }
    docs = spark.createDataFrame([*enumerate(planted)], "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(docs))
    found = {text: [(kind, text[start:end]) for kind, start, end in got[i]["others"]] for i, text in enumerate(planted)}
    assert found == planted


def test_license_notices(spark):
    texts = {1: "Some text.\nreleased under the MIT license", 2: "no notice here at all", 3: None, 4: "Licensed under CC BY-NC 4.0."}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert {i: r["license"] for i, r in by_id(license_match.match_licenses(docs)).items()} == {1: "MIT", 2: None, 3: None, 4: "CC-BY-NC-4.0"}


def test_license_notices_among_other_words(spark):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n'
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation\n'
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and\n"
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    )
    other = "some words on quite another matter " * 40
    texts = {
        1: f"MIT License\n\n{mit}\n\nThe end.",
        2: mit.replace("\n", " "),
        3: "Copyright 2020 The Authors. Licensed under the Apache License, Version 2.0.",
        4: f"{other} released under the MIT_License, and {other}",
        5: f"{other}{mit} {other}",
        6: f"{other} the license of the software is not under the terms of this work {other}",
        7: "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version. It comes without any warranty.",
    }
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {i: r["license"] for i, r in by_id(license_match.match_licenses(docs)).items()}
    assert got == {1: "MIT", 2: "MIT", 3: "Apache-2.0", 4: "MIT", 5: "MIT", 6: None, 7: "LGPL-2.1"}


def labelled(spark, marks, n=400):
    """Made-up texts; those labelled 1 hold one of ``marks``."""
    rng = random.Random(2)
    data = []
    for i in range(n):
        words = [f"w{rng.randrange(200)}" for _ in range(60)]
        if i % 2:
            words[rng.randrange(55)] = rng.choice(marks)
            words[rng.randrange(55)] = rng.choice(marks)
        data.append((i, " ".join(words), i % 2))
    return spark.createDataFrame(data, "doc_id long, text string, label int")


def test_toxicity_ranks_unseen_texts(spark):
    sample = labelled(spark, ["idiot", "grumbelfitz", "grumbelfatz"])
    scores = by_id(toxicity.score_toxicity(spark.createDataFrame([(1, "w1 w2 you idiot w3 w4 " * 3), (2, "w5 w6 w7 w8 w9 " * 3), (3, None)], "doc_id long, text string"), sample))
    assert scores[1]["score"] > 0.5 > scores[2]["score"] and 0 <= scores[3]["score"] <= 1


def test_compression_ranks_unseen_texts(spark):
    sample = labelled(spark, ["w1"]).selectExpr("doc_id", "if(label = 1, text, regexp_replace(text, ' ', '### ')) AS text", "label")
    texts = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(90))), (2, "### ".join(f"w{k}" for k in range(90))), (3, "")], "doc_id long, text string")
    scores = by_id(compression_quality.score_quality(texts, sample))
    assert scores[1]["score"] > 0.5 > scores[2]["score"] and 0 <= scores[3]["score"] <= 1


def test_compression_judges_long_texts_like_their_parts(spark):
    sample = labelled(spark, ["w1"]).selectExpr("doc_id", "if(label = 1, text, regexp_replace(text, ' ', '### ')) AS text", "label")
    rng = random.Random(4)
    parts = [" ".join(f"w{rng.randrange(200)}" for _ in range(300)) for _ in range(100)]
    texts = [(1, parts[0]), (2, " ".join(parts)), (3, parts[0].replace(" ", "### ")), (4, " ".join(parts).replace(" ", "### "))]
    scores = by_id(compression_quality.score_quality(spark.createDataFrame(texts, "doc_id long, text string"), sample))
    assert min(scores[1]["score"], scores[2]["score"]) > 0.9 and max(scores[3]["score"], scores[4]["score"]) < 0.1


@pytest.mark.parametrize("n", [2, 4, 10])
def test_classifiers_learn_from_few_texts(spark, n):
    bad = "### ".join(f"w{k}" for k in range(90))
    good = " ".join(f"w{k}" for k in range(90))
    texts = spark.createDataFrame([(1, good), (2, bad)], "doc_id long, text string")
    sample = spark.createDataFrame([(i, good if i % 2 else bad, i % 2) for i in range(n)], "doc_id long, text string, label int")
    scores = by_id(compression_quality.score_quality(texts, sample))
    assert scores[1]["score"] > 0.5 > scores[2]["score"]
    insult = "you idiot and you fool " * 5
    sample = spark.createDataFrame([(i, insult if i % 2 else good, i % 2) for i in range(n)], "doc_id long, text string, label int")
    scores = by_id(toxicity.score_toxicity(texts.union(spark.createDataFrame([(3, insult)], "doc_id long, text string").selectExpr("doc_id", "text")), sample))
    assert scores[3]["score"] > 0.5 > scores[1]["score"]


def test_reports_give_digests_of_what_they_keep_and_find(spark, tmp_path):
    """Ten made-up documents that share the line "Home" and, from the second on, 13 words of the first."""
    shared = " ".join(f"w{k}" for k in range(13))
    texts = {i: f"é{i} {shared}  end\n HOME\t" for i in range(1, 11)}
    texts |= {11: "ask a@b.cd or 10.0.0.1, then c@d.ef", 12: None, 13: "Home\n\nlast"}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [("b", shared.upper()), ("a", f"{shared} end"), ("c", "not there")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    passages = by_id(repeated_passages.repeated_passage_report(spark, str(tmp_path)))
    assert passages[1]["kept_sha256"] == digest(f"é1 {shared} end HOME") and passages[1]["n_removed"] == 0
    # The window that ends with "end" and the one that ends with "HOME" stand in the first document too.
    assert passages[2]["kept_sha256"] == digest("é2") and passages[2]["n_removed"] == 15
    assert passages[12]["kept_sha256"] == digest("")

    lines = by_id(common_lines.common_line_report(spark, str(tmp_path)))
    assert lines[2]["kept_sha256"] == digest(f"é2 {shared}  end") and lines[2]["n_dropped"] == 1
    assert lines[13]["kept_sha256"] == digest("\nlast") and (lines[12]["n_lines"], lines[12]["kept_sha256"]) == (1, digest(""))

    overlap = by_id(contamination.benchmark_overlap(spark, str(tmp_path)))
    assert (overlap[3]["n_items"], overlap[3]["items_sha256"], overlap[3]["contaminated"]) == (2, digest("a,b"), True)
    assert (overlap[13]["n_items"], overlap[13]["items_sha256"], overlap[13]["contaminated"]) == (0, digest(""), False)

    personal = by_id(personal_data.personal_data_spans(spark, str(tmp_path)))
    found = "email:4:10,email:29:35,ip:14:22"
    assert (personal[11]["n_email"], personal[11]["n_ip"], personal[11]["spans"]) == (2, 1, found)
    assert personal[11]["base_sha256"] == digest(found) and personal[12]["base_sha256"] == digest("")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    sample = none.selectExpr("doc_id", "text", "1 AS label")
    results = [
        repeated_passages.remove_repeated_passages(none),
        common_lines.drop_common_lines(none),
        curriculum.mix_sources(none),
        quality_thresholds.apply_thresholds(none),
        personal_data.find_personal_data(none),
        license_match.match_licenses(none),
        set_similarity.similar_documents(none),
        contamination.find_benchmark_text(none, none.selectExpr("doc_id AS item_id", "text")),
        toxicity.score_toxicity(none, sample),
        compression_quality.score_quality(none, sample),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_short_similar_sets_share_a_part_though_equal_ones_are_empty(monkeypatch):
    # Sets of 10 tokens and the same with 2 more, all in the lowest third of the hashes, so that most parts are empty.
    rng = np.random.default_rng(1)
    pairs = [(np.sort(row[:10]), np.sort(row)) for row in rng.integers(0, (1 << 64) // 3, (500, 12), np.uint64)]

    def without_common_part():
        parts = [set(set_similarity._part_rows(tokens, np.array([0, len(tokens)]), 80)[0]) for pair in pairs for tokens in pair]
        return sum(a.isdisjoint(b) for a, b in zip(parts[::2], parts[1::2]))

    assert without_common_part() == 0
    monkeypatch.setattr(set_similarity, "FEW", 0)
    assert without_common_part() > 0
