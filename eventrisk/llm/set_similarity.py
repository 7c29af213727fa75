"""Group documents whose sets of word shingles have a high Jaccard similarity, exactly.

Documents with the same set are one class from the start. For the others:

1. Each set is cut into parts by hash range, a few more parts than two similar
   sets can differ in, so that similar sets have equal parts. Only parts found
   in several sets matter. They are looked for in a few passes, so that only a
   share of all parts is on disk at once, and a filter of them keeps most others
   from being sent a second time. One set of each such part leads: it is compared
   with the others, and confirmed links make the first groups.
2. What is left are sets that share a part with a set they are not linked with.
   They are partitioned by their most frequent part, which gathers similar sets.
   These partitions are the rows of a token-group matrix: each has the union of
   its members' tokens. A set is held against the partitions that it shares as
   many parts with as any two similar sets have in common. Its tokens in the union
   bound its overlap with every member; only if the bound allows a link is the
   partition opened and the set compared.

Partitions are held and asked in blocks of a bounded number of tokens, so many
sets that are almost similar enough take neither one task nor one row for each
pair, and no link is lost.

Rules: words stand between ASCII whitespace, A-Z lower-cased. A text of fewer
words than a shingle has one shingle of all its words. NULL and blank texts have
an empty set and are linked with nothing. Rows with the same ``doc_id`` share a
result if their texts do. Rows without an id are left out. An empty table gives
an empty result. Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.llm.components import connected_components
from eventrisk.llm.tables import intermediate, read, store, texts
from eventrisk.llm.words import LOWER, Words, map_words, mix, sequence_hashes

#: Parts beyond the number that similar sets can differ in, so that some equal part is not empty.
SPARE_PARTS = 3
#: Sets up to this size are matched by leaving out tokens instead: their parts would often be empty.
SMALL = 9
#: Sets up to this size whose equal parts may all be empty are matched by their smallest tokens as well. For larger ones
#: that would take so many differences in so few parts that its chance is below 1e-19 for any two sets.
FEW = 200
#: Passes over the texts that look for parts of several sets, each among its own share of the hashes.
PASSES = 4
#: Largest number of bits, as a power of two, of the filter that knows the parts of several sets.
FILTER_BITS = 29
FILTER_BLOCK_BITS = 16
#: Tokens of a block of sets that one task compares with another block.
BLOCK_TOKENS = 1 << 18


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, first): each text's distinct shingle hashes in ascending order, text i from ``first[i]`` on."""
    hashes = sequence_hashes(words.hashes, length)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= length:
            tokens = np.sort(hashes[a : b - length + 1])
            sets.append(tokens[np.concatenate([[True], tokens[1:] != tokens[:-1]])])
        else:
            sets.append(sequence_hashes(words.hashes[a:b], b - a) if b > a else hashes[:0])
    return np.concatenate([hashes[:0], *sets]), np.cumsum([0, *map(len, sets)])


def _digests(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]])


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of size classes; sets that can be similar lie in the same or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def _part_rows(tokens: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(part hash, index of its set, cut) for the parts of every set, as its own and the next size class cut them.

    ``cut % 8`` tells how many parts of that cut a set has in common with any similar one, at the least.
    """
    sizes = np.diff(first)
    bounds = size_classes(percent, int(sizes.max(initial=1)) * 2)
    set_of = np.repeat(np.arange(len(sizes)), sizes)
    hashes, sets, cuts = [], [], []
    for shift in (0, 1):
        kind = np.searchsorted(bounds, sizes, side="right") - 1 + shift
        largest = bounds[np.minimum(kind + 1, len(bounds) - 1)] - 1
        # Two sets of at most this size with the wanted similarity differ in so many tokens at most.
        differ = 2 * largest * (100 - percent) // (100 + percent)
        parts = (differ + 1 + SPARE_PARTS).astype(np.uint64)
        part = ((tokens >> np.uint64(32)) * parts[set_of]) >> np.uint64(32)
        new = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (set_of[1:] != set_of[:-1])])) if len(part) else []
        if len(new):
            total = np.add.reduceat(mix(tokens), new)
            keep = sizes[set_of[new]] > SMALL
            label = part[new] * np.uint64(1 << 20) + kind[set_of[new]].astype(np.uint64)
            hashes.append(mix(total ^ mix(label + np.uint64(1)))[keep])
            sets.append(set_of[new][keep])
            # Of the equal parts of two similar sets, only those that are empty in both have no row.
            empty = parts.astype(np.int64) - np.bincount(set_of[new], minlength=len(sizes))
            cuts.append((kind * 8 + np.maximum(SPARE_PARTS + 1 - empty, 1))[set_of[new]][keep])
            # With so many empty parts there may be no other equal one. Similar sets then share one of their smallest tokens.
            few = (empty > SPARE_PARTS) & (sizes > SMALL) & (sizes <= FEW)
            least = few[set_of] & (np.arange(len(tokens)) - first[set_of] <= (sizes * (100 - percent) // 100)[set_of])
            hashes.append(mix(tokens[least] ^ np.uint64(0x27D4EB2F)))
            sets.append(set_of[least])
            cuts.append(np.ones(least.sum(), np.int64))
    # A small set and one that is similar to it are equal once the few tokens they differ in are left out.
    for i in np.flatnonzero((sizes > 0) & (sizes * percent <= SMALL * 100)):
        own = mix(tokens[first[i] : first[i + 1]])
        most = min(len(own), SMALL) * (100 - percent) // percent
        out = [own[list(gone)].sum(dtype=np.uint64) for n in range(most + 1) for gone in combinations(range(len(own)), n)]
        left = own.sum(dtype=np.uint64, keepdims=True) - np.array(out, np.uint64)
        hashes.append(mix(left ^ np.uint64(0x5BD1E995)))
        sets.append(np.full(len(out), i))
        cuts.append(np.ones(len(out), np.int64))
    none = np.zeros(0, np.int64)
    return np.concatenate([tokens[:0], *hashes]), np.concatenate([none, *sets]), np.concatenate([none, *cuts])


def _part_filter(parts: DataFrame) -> tuple[int, np.ndarray]:
    """(shift, bits) that know the hashes in ``parts``: ``hash >> shift`` is the place of its bit.

    It has a bit in 16 set, unless it would be larger than ``FILTER_BITS`` allows;
    then it lets more other hashes pass.
    """
    size = min(max((16 * parts.count()).bit_length(), FILTER_BLOCK_BITS), FILTER_BITS)
    shift = np.uint64(64 - size)

    def packed(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << FILTER_BLOCK_BITS, bool)
        bits[(table.column("part").to_numpy().view(np.uint64) >> shift) & np.uint64(len(bits) - 1)] = True
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    block = F.shiftrightunsigned("part", 64 - size + FILTER_BLOCK_BITS) if size > FILTER_BLOCK_BITS else F.lit(0).cast("long")
    found = np.zeros(1 << size, bool)
    for k, bits in parts.withColumn("block", block).groupBy("block").applyInArrow(packed, "block long, bits binary").collect():
        found[k << FILTER_BLOCK_BITS : (k + 1) << FILTER_BLOCK_BITS] = np.unpackbits(np.frombuffer(bits, np.uint8))
    return int(shift), np.packbits(found)


def _similar(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set digests whose sets are similar enough."""
    a = tokens.select(F.col("digest").alias("a"), F.col("tokens").alias("a_tokens"), F.col("size").alias("a_size"))
    b = tokens.select(F.col("digest").alias("b"), F.col("tokens").alias("b_tokens"), F.col("size").alias("b_size"))
    sized = pairs.join(a.select("a", "a_size"), "a").join(b.select("b", "b_size"), "b")
    possible = sized.where(F.least("a_size", "b_size") * 100 >= percent * F.greatest("a_size", "b_size")).select("a", "b")
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    both = possible.join(a, "a").join(b, "b").select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"), shared.alias("shared"))
    return both.where(F.col("shared") * 100 >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _open_parts(members: DataFrame) -> DataFrame:
    """The rows of (part, digest, cut, component) whose part has sets of several groups."""
    groups = members.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return store(members.join(groups.select("part"), "part"))


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each part's leader and its other sets."""
    leaders = members.groupBy("part").agg(F.min("digest").alias("a"))
    return members.withColumnRenamed("digest", "b").join(leaders, "part").where("a != b").select("a", "b").distinct()


def _flat(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, first) of a column of token lists, as ``shingle_sets`` gives them."""
    lists = sets.column("tokens")
    return pc.list_flatten(lists).to_numpy(), np.cumsum([0, *pc.list_value_length(lists).to_numpy()])


def _compare_blocks(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Links (a, b) between the sets of two blocks (digest, component, tokens), enough to join all that are linked."""

    def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
        links = [np.zeros((0, 2), np.int64)]
        if held.num_rows and asked.num_rows:
            (members, first), (tokens, begin) = _flat(held), _flat(asked)
            sizes = np.diff(first)
            order = np.argsort(members, kind="stable")
            union, owner = members[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            low, high = np.searchsorted(union, tokens), np.searchsorted(union, tokens, side="right")
            in_union = np.diff(np.concatenate([[0], np.cumsum(high > low)])[begin])
            names, groups = held.column("digest").to_numpy(), held.column("component").to_numpy().copy()
            digests, own = asked.column("digest").to_numpy(), asked.column("component").to_numpy()
            for i in np.flatnonzero(in_union * 100 >= np.diff(begin) * percent):
                start, count = low[begin[i] : begin[i + 1]], (high - low)[begin[i] : begin[i + 1]]
                rows = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                shared = np.bincount(owner[rows], minlength=len(sizes))
                near = np.flatnonzero((shared * 100 >= (len(start) + sizes - shared) * percent) & (groups != own[i]))
                found, one = np.unique(groups[near], return_index=True)
                links.append(np.stack([np.full(len(one), digests[i]), names[near[one]]], axis=1))
                if len(found) > 1:
                    groups[np.isin(groups, found)] = found[0]
        a, b = np.concatenate(links).T
        return pa.table({"a": a, "b": b})

    return compare


def _open_partitions(open_parts: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets that share a part and are in different groups so far."""
    ranked = open_parts.join(open_parts.groupBy("part").count(), "part")
    largest = F.max(F.struct("count", "part")).getField("part").alias("partition")
    held = store(ranked.groupBy("digest", "component").agg(largest).join(tokens.select("digest", "size"), "digest"))
    rows = store(open_parts.select("part", "digest", "cut").join(held, "digest"))
    present = rows.groupBy("part", F.col("partition").alias("other")).agg(F.count_distinct("digest").alias("holders"))
    # Similar sets of different groups have these parts in common, all of them open. A set's own rows don't count.
    asked = store(
        rows.join(present, "part")
        .where("partition < other OR partition = other AND holders > 1")
        .groupBy("digest", "component", "size", F.col("other").alias("partition"), "cut")
        .count()
        .where("count >= cut % 8")
        .select("digest", "component", "size", "partition")
        .distinct()
    )

    def blocks(sets: DataFrame, name: str) -> DataFrame:
        return sets.groupBy("partition").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).cast("int").alias(name))

    counts = store(blocks(held, "n_held").join(blocks(asked, "n_asked"), "partition"))

    def dealt(sets: DataFrame, counts: DataFrame, own: str, other: str) -> DataFrame:
        """Each set in its block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("digest"), F.col(f"n_{own}")).cast("int").alias(own)
        turns = F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(other)
        placed = sets.join(counts, "partition").select("partition", "digest", "component", block, turns)
        rows = placed.join(tokens.select("digest", "tokens"), "digest")
        # New names for the columns that both sides have from the same table.
        return rows.select(*(F.col(c).alias(c) for c in rows.columns)).groupBy("partition", "held", "asked")

    def links(half: int) -> DataFrame:
        """Those of half the partitions, so that the other half's tokens are not on disk meanwhile."""
        own = counts.where(F.pmod(F.xxhash64("partition"), F.lit(2)) == half)
        both = dealt(held, own, "held", "asked").cogroup(dealt(asked, own, "asked", "held"))
        return store(both.applyInArrow(_compare_blocks(percent), "a long, b long"))

    return links(0).union(links(1))


def _labelled(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(digest, doc_id, n_shingles, component) of (doc_id, text); equal components are linked."""

    def id_hashes(ids: np.ndarray) -> np.ndarray:
        return mix(ids.astype(np.int64).view(np.uint64)).view(np.int64)

    def known_to(known: Broadcast, hashes: np.ndarray) -> np.ndarray:
        """Which hashes the broadcast filter lets pass."""
        shift, bits = known.value
        at = hashes.view(np.uint64) >> np.uint64(shift)
        return (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1

    def described(ids: np.ndarray, words: Words) -> dict[str, np.ndarray]:
        tokens, first = shingle_sets(words, length)
        return {"doc_id": ids, "n_shingles": np.diff(first), "digest": _digests(tokens, first).view(np.int64), "id_hash": id_hashes(ids)}

    def parts(_: np.ndarray, words: Words) -> dict[str, np.ndarray]:
        tokens, first = shingle_sets(words, length)
        hashes, sets, cuts = _part_rows(tokens, first, percent)
        return {"part": hashes.view(np.int64), "digest": _digests(tokens, first)[sets].view(np.int64), "cut": cuts}

    sets = store(map_words(docs, LOWER, "doc_id long, n_shingles long, digest long, id_hash long", described))
    def in_several(share: int) -> DataFrame:
        def own_share(ids: np.ndarray, words: Words) -> dict[str, np.ndarray]:
            rows = parts(ids, words)
            keep = rows["part"] % PASSES == share
            return {name: rows[name][keep] for name in ("part", "digest")}

        ends = map_words(docs, LOWER, "part long, digest long", own_share).groupBy("part").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
        return store(ends.where("low < high").select("part"))

    shared = reduce(DataFrame.union, map(in_several, range(PASSES)))
    known = docs.sparkSession.sparkContext.broadcast(_part_filter(shared))

    def known_parts(ids: np.ndarray, words: Words) -> dict[str, np.ndarray]:
        rows = parts(ids, words)
        keep = known_to(known, rows["part"])
        return {name: column[keep] for name, column in rows.items()}

    in_common = F.count("*").over(Window.partitionBy("digest", "cut"))
    members = store(
        map_words(docs, LOWER, "part long, digest long, cut long", known_parts)
        .join(shared.hint("shuffle_hash"), "part")
        .distinct()
        .withColumn("in_common", in_common)
        .where("in_common >= cut % 8")
        .select("part", "digest", "cut")
    )
    # One text of each set that is compared; a filter of their ids spares the texts a shuffle. What else it lets pass is joined with nothing.
    one_each = store(sets.join(members.select("digest").distinct(), "digest").groupBy("digest").agg(F.min("id_hash").alias("part")).select("part"))
    chosen = docs.sparkSession.sparkContext.broadcast(_part_filter(one_each))

    def token_rows(ids: np.ndarray, words: Words) -> dict[str, np.ndarray | pa.Array]:
        tokens, first = shingle_sets(words, length)
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(tokens.view(np.int64)))
        keep = pa.array(known_to(chosen, id_hashes(ids)))
        return {"digest": pa.array(_digests(tokens, first).view(np.int64)).filter(keep), "size": pa.array(np.diff(first)).filter(keep), "tokens": lists.filter(keep)}

    tokens = store(map_words(docs, LOWER, "digest long, size long, tokens array<long>", token_rows)).dropDuplicates(["digest"])

    def grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
        named = connected_components(links).withColumnRenamed("node", "digest")
        return rows.join(named, "digest", "left").withColumn("component", F.coalesce("component", "digest"))

    led = store(_similar(_leader_pairs(members), tokens, percent))
    rest = _open_partitions(_open_parts(grouped(members, led)), tokens, percent)
    return store(grouped(sets.drop("id_hash"), led.union(rest)), keep=True)


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) where documents link at a Jaccard similarity of ``percent`` or more.

    ``component_id`` is the smallest ``doc_id`` that a document reaches by links.
    """
    with intermediate(docs.sparkSession):
        labelled = _labelled(texts(docs), length, percent)
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest.hint("shuffle_hash"), "component").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by 3-word shingles and a similarity of 0.9."""
    return similar_documents(read(spark, data_dir, "documents"), length=3, percent=90)
