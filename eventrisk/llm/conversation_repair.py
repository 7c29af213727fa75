"""Repair the turn structure of conversations at the least cost, with an audit of every edit.

A repaired conversation has an optional system turn first and then pairs of a
user's and an assistant's turn, or no turn at all. Turns are kept (K, free),
given another role (R, 1), deleted (D, 2) or inserted without text (I, 5).
Blank and duplicate turns must go; a truncated turn that stays costs 5 more. Of
equally cheap repairs the one with the smallest audit string is taken.

How far a conversation has got is one of four states, so a turn is a min-plus
matrix that depends only on its role's initial and its fault. Equal turns in a row
are one run: its matrix power is applied from cached squares. A pass from the end
gives the cost still to come after each run, and a pass from the start unrolls the
edits from these costs.

Conversations of any length are handled: turns are sorted over all tasks by range,
and only their symbols, in blocks, meet by conversation, as a sorted stream. Texts
are joined to the edits afterwards.

Rules: turns stand in order of ``turn`` (NULL first), ties by role and text. NULL
roles and texts count as one blank. Only the first fault of a turn counts: blank
(nothing but ASCII whitespace), duplicate (role and text seen earlier in the
conversation) or truncated (not ended by ``.``, ``!`` or ``?``). A NULL
``conv_id`` is a conversation of its own. An empty table gives an empty result.
Other columns are not looked at.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.llm.tables import store

SPACE = " \t\n\v\f\r"
#: Turns whose symbols travel together, as a power of two.
BLOCK_BITS = 12
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 50

# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
#: State after a user's or assistant's turn, whichever may follow.
FOLLOWING = (2, 2, 3, 2)
ROLES = {2: "u", 3: "a"}
#: State after a kept turn, by the initial of its role.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: Cost of what must still be inserted at the end of a conversation.
END = (0, 2 * INSERT, INSERT, 0)


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of a turn; its symbol is the role's initial and the fault's."""
    initial, fault = symbol
    edits = [("D", DELETE, state)]
    if fault not in "bd":
        stays = TRUNCATED if fault == "t" else 0
        if state in KEPT.get(initial, {}):
            edits.append(("K", stays, KEPT[initial][state]))
        edits.append(("R", stays + RELABEL, FOLLOWING[state]))
    return edits


def _product(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    return [[min(min(x + y for x, y in zip(row, column)), NEVER) for column in zip(*b)] for row in a]


@lru_cache(None)
def _power(symbol: str, k: int) -> list[list[int]]:
    """Least cost from state to state over ``2 ** k`` equal turns, insertions before each included."""
    if k:
        half = _power(symbol, k - 1)
        return _product(half, half)
    turn, insert = ([[NEVER] * 4 for _ in range(4)] for _ in range(2))
    for state in range(4):
        for _, cost, then in _edits(symbol, state):
            turn[state][then] = min(turn[state][then], cost)
        insert[state][FOLLOWING[state]] = INSERT
        insert[state][state] = 0
    return _product(_product(_product(insert, insert), insert), turn)


@lru_cache(1 << 16)
def _before(symbol: str, n: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to come by state before ``n`` equal turns, from that after them."""
    costs = [[c] for c in after]
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs = _product(_power(symbol, k), costs)
    return tuple(c for c, in costs)


@lru_cache(1 << 16)
def _unrolled(symbol: str, n: int, after: tuple[int, ...], state: int) -> tuple[str, str, int]:
    """(edits, roles, last state) over ``n`` equal turns; a kept turn's role is ``=``, a deleted one's ``-``."""
    edits, roles = [], []
    costs = [after]
    for _ in range(n):
        costs.append(_before(symbol, 1, costs[-1]))
    for left in range(n, 0, -1):
        here, then = costs[left], costs[left - 1]
        while True:
            options = [(edit, to) for edit, cost, to in _edits(symbol, state) if cost + then[to] == here[state]]
            if INSERT + here[FOLLOWING[state]] == here[state]:
                options.append(("I", FOLLOWING[state]))
            edit, state = min(options)
            edits.append(edit)
            roles.append({"K": "=", "D": "-"}.get(edit) or ROLES[state])
            if edit != "I":
                break
    return "".join(edits), "".join(roles), state


def _runs(symbols: list[str]) -> list[tuple[str, int]]:
    return [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]


def _costs_to_come(batches):
    """Adds the costs after each run, and whether a block is its conversation's last; blocks come from the last to the first."""
    conversation, after = None, END
    for batch in batches:
        costs, totals, last = [], [], []
        for key, symbols in zip(batch.column("conversation").to_pylist(), batch.column("symbols").to_pylist()):
            last.append(key != conversation)
            if key != conversation:
                conversation, after = key, END
            found = []
            for symbol, n in reversed(_runs(symbols)):
                found.append(after)
                # Only differences decide, so equal situations share a cached result.
                least = min(after)
                after = tuple(c + least for c in _before(symbol, n, tuple(c - least for c in after)))
            costs.append([c for run in reversed(found) for c in run])
            totals.append(after[0])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(costs, pa.list_(pa.int64())), pa.array(totals, pa.int64()), pa.array(last, pa.bool_())],
            names=[*batch.schema.names, "after", "cost", "last"],
        )


def _chosen_edits(batches):
    """The edits of each block and its illegal neighbours; blocks come in order."""
    conversation, state, before = None, 0, ""
    for batch in batches:
        out = {"audit": [], "roles": [], "illegal": []}
        for key, symbols, after, last in zip(*(batch.column(c).to_pylist() for c in ("conversation", "symbols", "after", "last"))):
            if key != conversation:
                conversation, state, before = key, 0, ""
            edits, roles = [], []
            for k, (symbol, n) in enumerate(_runs(symbols)):
                costs = after[4 * k : 4 * k + 4]
                least = min(costs)
                edit, role, state = _unrolled(symbol, n, tuple(c - least for c in costs), state)
                edits.append(edit)
                roles.append(role)
            while last and END[state]:
                state = FOLLOWING[state]
                edits.append("I")
                roles.append(ROLES[state])
            initials = [*before, *(symbol[0] for symbol in symbols)]
            out["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
            before = initials[-1]
            out["audit"].append("".join(edits))
            out["roles"].append("".join(roles))
        kept = {c: batch.column(c) for c in ("conversation", "block", "places", "cost")}
        yield pa.RecordBatch.from_pydict(kept | out | {"illegal": pa.array(out["illegal"], pa.int64())})


def _edit_rows(batches):
    """One row for each edit; ``place`` is that of its turn, NULL for insertions."""
    for batch in batches:
        for key, block, places, audit, roles in zip(*(batch.column(c).to_pylist() for c in ("conversation", "block", "places", "audit", "roles"))):
            edits = np.frombuffer(audit.encode(), np.uint8)
            of_turn = edits != ord("I")
            place = np.zeros(len(edits), np.int64)
            place[of_turn] = places
            yield pa.RecordBatch.from_pydict({
                "conversation": pa.array([key] * len(edits), pa.string()),
                "block": pa.array(np.full(len(edits), block)),
                "step": pa.array(np.arange(len(edits))),
                "place": pa.array(place, mask=~of_turn),
                "edit": pa.array(list(audit), pa.string()),
                "new_role": pa.array(list(roles), pa.string()),
            })


def _key(conv_id: str) -> Column:
    """The conversation's id as a text that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(conv_id).cast("string")), F.lit(""))


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with their place in the order of all, and their fault, stored."""
    blank = F.lit(" ")
    rows = turns.select(
        "conv_id",
        _key("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), blank).alias("role"),
        F.coalesce(F.col("text").cast("string"), blank).alias("text"),
    )
    order = [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role")]
    # The bounds between tasks are drawn from the beginnings of texts, so that they stay small.
    dealt = rows.repartitionByRange(*order, F.substring("text", 1, 64))
    return store(dealt.sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id()))


def _with_faults(rows: DataFrame) -> DataFrame:
    """Adds ``fault``: b(lank), d(uplicate), t(runcated) or a dot."""
    rows = rows.withColumn("digest", F.sha2("text", 256))
    repeated = rows.groupBy("conversation", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (
        F.when(end == "", "b").when(F.col("place") > F.col("first"), "d").when(~end.isin(".", "!", "?"), "t").otherwise(".")
    )
    return rows.select("conversation", "role", "digest", "place", "turn", "text").join(
        repeated.drop("n"), ["conversation", "role", "digest"], "left"
    ).select("conversation", "turn", "place", "role", fault.alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns and a report of the conversations.

    Turns: (conversation, block, step, edit, conv_id, turn, role, text), in the
    order of ``block`` and ``step``; deleted ones are left in with the edit ``D``.

    Report: (conversation, gaps, blank, duplicate, truncated, illegal, cost, audit).
    ``gaps`` are missing numbers between a conversation's first and last turn,
    ``illegal`` neighbouring turns whose roles can't follow each other.
    """
    rows = _ordered(turns)
    faulty = store(_with_faults(rows))
    initial = F.substring("role", 1, 1)
    symbol = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), F.col("fault"))
    in_block = F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"))))
    blocks = (
        faulty.groupBy("conversation", F.shiftright("place", BLOCK_BITS).alias("block"))
        .agg(in_block.alias("turns"))
        .select("conversation", "block", F.col("turns.place").alias("places"), F.col("turns.symbol").alias("symbols"))
    )
    kind = "conversation string, block long, places array<long>"
    edits = store(
        blocks.repartition("conversation")
        .sortWithinPartitions("conversation", F.desc("block"))
        .mapInArrow(_costs_to_come, f"{kind}, symbols array<string>, after array<long>, cost long, last boolean")
        .sortWithinPartitions("conversation", "block")
        .mapInArrow(_chosen_edits, f"{kind}, cost long, audit string, roles string, illegal long")
    )

    of_edit = edits.mapInArrow(_edit_rows, "conversation string, block long, step long, place long, edit string, new_role string")
    role = F.when(F.col("new_role") == "u", "user").when(F.col("new_role") == "a", "assistant").otherwise(F.col("role"))
    repaired = of_edit.join(rows.drop("conversation"), "place", "left").select(
        "conversation", "block", "step", "edit", "conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    number = lambda fault: F.count_if(F.col("fault") == fault)
    faults = faulty.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        number("b").alias("blank"),
        number("d").alias("duplicate"),
        number("t").alias("truncated"),
    )
    audits = edits.groupBy("conversation").agg(
        F.sum("illegal").alias("illegal"),
        F.min_by("cost", "block").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "audit")))["audit"], "").alias("audit"),
    )
    return repaired, faults.join(audits, "conversation")


def _hashed(batches):
    """SHA-256 of each conversation's lines, which come in order; no conversation is held whole."""
    conversation, digest = None, None
    for batch in batches:
        done = []
        for key, line in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist()):
            if key != conversation:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = key, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_pydict({"conversation": [k for k, _ in done], "repaired_sha256": [d for _, d in done]}, schema=_HASHES)
    if digest:
        yield pa.RecordBatch.from_pydict({"conversation": [conversation], "repaired_sha256": [digest.hexdigest()]}, schema=_HASHES)


_HASHES = pa.schema([("conversation", pa.string()), ("repaired_sha256", pa.string())])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What repairing ``turns`` found and did, with a digest of the result, for every ``conv_id`` of ``conversations``.

    Conversations without turns have zeros, an empty audit and the digest of no text.
    """
    repaired, report = repair(turns)
    lines = repaired.where("edit <> 'D'").select("conversation", "block", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (
        lines.repartition("conversation")
        .sortWithinPartitions("conversation", "block", "step")
        .mapInArrow(_hashed, "conversation string, repaired_sha256 string")
    )
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conversations.select("conv_id").distinct().withColumn("conversation", _key("conv_id"))
        .join(report, "conversation", "left")
        .join(digests, "conversation", "left")
        .select(
            "conv_id",
            *(F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in numbers),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
