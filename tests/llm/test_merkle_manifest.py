"""The manifest's roots, proofs and versions against trees built whole, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from eventrisk.llm import merkle_manifest as M

SCHEMA = "doc_id long, text string, lang string, place string, digest string, block string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes, leaf):
    """(root, neighbours of the leaf) of a tree built level by level."""
    near = ""
    while len(nodes) > 1:
        run = leaf // 8 * 8
        near += "".join(n for i, n in enumerate(nodes[run : run + 8], run) if i != leaf)
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        leaf //= 8
    return nodes[0], near


@pytest.mark.parametrize("levels", [4, 1])
def test_versions_equal_rebuilt_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    rng = random.Random(4)
    langs = [None, "", *(f"l{k}" for k in range(9)), "é"]
    rows = [(i, rng.choice(["Text", "text", None, "Ünd"]) , rng.choice(langs[:3] + langs)) for i in range(300)]
    rows += [(None, "Text", "alone"), rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA).repartition(4)
    leaf = M.row_digest([F.col("doc_id"), F.col("lang"), F.col("text")])
    changed = F.when(F.col("doc_id") % 5 == 0, M.row_digest([F.col("doc_id"), F.col("lang"), F.lower("text")]))
    got = M.audit_changes(docs, "lang", "doc_id", leaf, changed).collect()

    trees = {}
    for i, text, lang in rows:
        trees.setdefault(lang, []).append((-1 if i is None else i, row_digest(i, lang, text), text))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tree = {lang: sorted(trees[lang], key=lambda leaf: leaf[:2]) for lang in order}
    subroots = [grown([d for _, d, _ in tree[lang]], 0)[0] for lang in order]
    wanted = []
    for k, lang in enumerate(order):
        leaves = [d for _, d, _ in tree[lang]]
        for at, (i, digest, text) in enumerate(tree[lang]):
            root, upper = grown(subroots, k)
            now = row_digest(i, lang, text.lower() if text else text) if i % 5 == 0 else digest
            version = grown(leaves[:at] + [now] + leaves[at + 1 :], 0)[0]
            folded = grown(subroots[:k] + [version] + subroots[k + 1 :], 0)[0]
            wanted.append((None if i < 0 else i, digest, subroots[k], root, sha(grown(leaves, at)[1] + upper), folded))
    key = lambda r: (r[0] or -1, *r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(wanted, key=key)


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, lang string")
    leaf = M.row_digest([F.col("doc_id")])
    assert M.audit_changes(docs.where("doc_id > 1"), "lang", "doc_id", leaf, leaf).count() == 0
    row = M.audit_changes(docs, "lang", "doc_id", leaf, F.lit(None).cast("string")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == row_digest(1)
    assert row["proof_sha256"] == sha("")
