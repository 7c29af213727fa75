"""Conversation repair against a plain search over all edits, on made-up turns."""

import hashlib
import random
from functools import lru_cache

import pytest

from eventrisk.llm import conversation_repair
from eventrisk.llm.conversation_repair import repair, repair_report

SPACE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, place string, conversation string, fault string"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        found.append("b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else ".")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit) by trying every edit from every state."""
    marks = faults(turns)
    kinds = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(None)
    def best(k, last, inserted):
        options = []
        if k == len(turns) and last in ("", "a"):
            options.append((0, ""))
        if inserted < 3:
            for role in "ua":
                if (last, role) in kinds:
                    cost, rest = best(k, role, inserted + 1)
                    options.append((cost + 5, "I" + rest))
        if k < len(turns):
            cost, rest = best(k + 1, last, 0)
            options.append((cost + 2, "D" + rest))
            if marks[k] in ".t":
                stays = 5 * (marks[k] == "t")
                for edit, price, role in (("K", 0, turns[k][1][:1]), ("R", 1, "u"), ("R", 1, "a")):
                    if (last, role) in kinds:
                        cost, rest = best(k + 1, role, 0)
                        options.append((cost + price + stays, edit + rest))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


def repaired_text(turns, audit):
    rows, lines = iter(turns), []
    last = None
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            last = role[0]
            lines.append(f"{role}:{text}")
    return "\n".join(lines)


def made_conversations():
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    ends = [".", "!", "?", "", " .\n", " "]
    rows = []
    for conv in [None, *range(120)]:
        for turn in range(rng.choice([0, 1, 2, 5, 9])):
            text = rng.choice(["", " \n", None, f"Words {rng.randrange(4)}{rng.choice(ends)}", f"Words {rng.randrange(999)}."])
            rows += [(conv, rng.choice([turn, turn, None, turn + 2]), rng.choice(roles), text)] * rng.choice([1, 1, 1, 2])
    # A long conversation of equal turns, so that it has long runs and several blocks.
    rows += [(500, k, "user" if k % 90 else "assistant", f"Turn {k}.") for k in range(220)]
    return rows


@pytest.mark.parametrize("bits", [12, 5])
def test_repair_is_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)
    rows = made_conversations()
    ids = sorted({r[0] for r in rows} - {None}) + [None, 999]
    data = spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA).repartition(5)
    got = {r["conv_id"]: r for r in repair_report(data, spark.createDataFrame([(i, ) for i in ids], "conv_id long")).collect()}
    assert set(got) == set(ids)
    for conv in ids:
        turns = [(t, " " if role is None else role, " " if text is None else text) for c, t, role, text in rows if c == conv]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        numbers = {t for t, _, _ in turns} - {None}
        initials = [role[:1] for _, role, _ in turns]
        marks = faults(turns)
        row = got[conv]
        assert (row["cost"], row["audit"]) == cheapest(tuple(turns)), conv
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(map(marks.count, "bdt"))
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row["repaired_sha256"] == hashlib.sha256(repaired_text(turns, row["audit"]).encode()).hexdigest()


def test_repaired_turns_and_empty_table(spark):
    # Made up: an answer without its question.
    data = spark.createDataFrame([(1, 4, "assistant", "Yes."), (1, 2, "user", "Hm?"), (1, 3, "user", "Well?")], "conv_id long, turn long, role string, text string")
    turns, _ = repair(data)
    got = [(r["edit"], r["role"], r["turn"], r["text"]) for r in turns.orderBy("conversation", "block", "step").collect()]
    assert got == [("D", "user", 2, "Hm?"), ("K", "user", 3, "Well?"), ("K", "assistant", 4, "Yes.")]
    turns, report = repair(data.where("turn > 9"))
    assert turns.count() == report.count() == 0
