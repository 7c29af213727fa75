"""Re-sent copies, revisions and the merge of new event records into a table.

A collector sees each event record possibly several times: exact copies
(re-sent, identical in every column) and revisions (same GLOBALEVENTID, later
DATEADDED, changed values). These operators keep one copy of each distinct
record, or only the latest version of each event, and merge new records into
what is already stored so that the outcome does not depend on how records were
split into batches or in which order the batches came.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_KEY = "GLOBALEVENTID"
VERSION_TIME = "DATEADDED"


def drop_resent(records: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column."""
    return records.dropDuplicates()


def _same_record(a: DataFrame, b: DataFrame, cols: list[str]):
    # Null-safe equality in every column: a copy with NULL in a column is
    # still a copy.
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])


def new_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct incoming rows that are not already stored (all columns compared).

    The event id and publication time lead the comparison, so the anti-join
    hashes on them and only compares the other columns within a match.
    """
    cols = stored.columns
    fresh = drop_resent(incoming.select(*cols))
    a, b = fresh.alias("a"), stored.alias("b")
    cond = _same_record(a, b, [EVENT_KEY, VERSION_TIME, *[c for c in cols if c not in (EVENT_KEY, VERSION_TIME)]])
    return a.join(b, cond, "left_anti").select(*[F.col(f"a.{c}") for c in cols])


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per event id: the row with the greatest publication time.

    A single aggregation keyed by event id with a partial step before the
    shuffle, so each scan task already reduces the revisions it holds. Rows
    tied on the greatest time are copies of each other, so any of them is the
    current version.
    """
    cols = records.columns
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(VERSION_TIME))
    return records.groupBy(EVENT_KEY).agg(latest.alias("_row")).select("_row.*").select(*cols)


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by event id; the latest time wins.

    Associative and commutative over batches, so any split of the records into
    batches applied in any order yields the same table. The records are dealt by
    ranges of event ids first: that one shuffle serves the aggregation, and a
    table stored by id ranges as well.
    """
    records = stored.unionByName(incoming.select(*stored.columns))
    return latest_versions(records.repartitionByRange(EVENT_KEY))
