"""Study cases and the assignment of events to them.

A case is a row ``(case_id, countries, start_day, end_day, onset, lead_days)``;
a NULL onset marks a calm control. Every case is served by the same single
scan of the event table: events are matched to cases with one hash join on
the country value, so the cost grows with the events, not with events times
cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk import schema as S
from eventrisk.functions.codes import day_number

# Case tables up to this many (case, country) rows are broadcast to the scan;
# larger ones fall back to a shuffled hash join on the country value, where
# adaptive execution splits a hot country's partitions.
BROADCAST_MAX_CASE_COUNTRIES = 200_000

# Up to this many distinct countries are also pushed into the Parquet scan as
# a literal IN filter, on top of the overall period of all cases.
PUSHDOWN_MAX_COUNTRIES = 10_000

# The thirteen study cases of the original early-warning study: countries as
# queried (three-letter actor codes and two-letter place codes mixed), the
# import period as yyyymmdd, the onset date (None for a calm control) and the
# lead time in days.
ORIGINAL_STUDY_CASES = [
    ("israel_palestine", ["ISR", "PSE", "WE", "GZ"], 20230601, 20231231, "2023-10-07", 30),
    ("rus_ukr", ["RUS", "UKR"], 20211101, 20220430, "2022-02-24", 30),
    ("ethiopia", ["ETH"], 20200601, 20210131, "2020-11-04", 30),
    ("sudan", ["SDN"], 20221101, 20230630, "2023-04-15", 30),
    ("ind_pak_2025", ["IND", "PAK"], 20250101, 20250731, "2025-05-07", 30),
    ("arm_aze", ["ARM", "AZE"], 20200601, 20201231, "2020-09-07", 30),
    ("myanmar", ["MMR", "BM"], 20200901, 20210430, "2021-02-01", 30),
    ("afghanistan", ["AFG"], 20210101, 20211031, "2021-08-15", 30),
    ("kyr_taj", ["KGZ", "TJK"], 20220601, 20221231, "2022-09-14", 30),
    ("niger", ["NER"], 20230101, 20231031, "2023-07-26", 30),
    ("canada", ["CAN"], 20180101, 20191231, None, 30),
    ("newzealand", ["NZL"], 20180101, 20191231, None, 30),
    ("switzerland", ["CHE"], 20180101, 20191231, None, 30),
]


def original_study_cases(spark: SparkSession) -> DataFrame:
    """The original study's thirteen cases as a case table."""
    import datetime as dt

    rows = [
        (c, countries, s, e, dt.date.fromisoformat(o) if o else None, lead)
        for c, countries, s, e, o, lead in ORIGINAL_STUDY_CASES
    ]
    return spark.createDataFrame(rows, S.STUDY_CASES)


def conflict_cases(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("onset").isNotNull())


def control_cases(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("onset").isNull())


def named_case(cases: DataFrame, case_id: str) -> DataFrame:
    """The one case called ``case_id``; an unknown name fails the job."""
    one = cases.where(F.col("case_id") == F.lit(case_id))
    if one.limit(1).count() == 0:
        raise ValueError(f"unknown study case: {case_id!r}")
    return one



def filter_countries(events: DataFrame, countries: list[str]) -> DataFrame:
    """Events with any of the three country columns in ``countries`` (exact)."""
    cond = None
    for c in S.COUNTRY_COLUMNS:
        term = F.col(c).isin(countries)
        cond = term if cond is None else (cond | term)
    return events.where(cond)


def _case_countries(cases: DataFrame, before_onset: bool) -> DataFrame:
    """One row per case and distinct country, with the case's day bounds."""
    onset_day = day_number("onset")
    last_day = F.col("end_day")
    if before_onset:
        # The onset day and later days never reach a labeled series, and
        # shares are per day, so they can be cut inside the join.
        last_day = F.when(
            F.col("onset").isNotNull(), F.least(last_day, onset_day - 1)
        ).otherwise(last_day)
    return cases.select(
        "case_id",
        "onset",
        "lead_days",
        F.col("start_day").alias("_first_day"),
        last_day.alias("_last_day"),
        F.array_distinct("countries").alias("_countries"),
        F.explode(F.array_distinct("countries")).alias("_country"),
    ).where(F.col("_country").isNotNull())


def _scan_bounds(case_countries: DataFrame) -> tuple[int | None, int | None, list[str] | None, int]:
    """Overall period and country list of all cases, for the scan filter, and the row count.

    Reads only the small case table. Returns no country list when there are
    too many countries for a literal filter to help.
    """
    row = case_countries.agg(
        F.min("_first_day").alias("lo"),
        F.max("_last_day").alias("hi"),
        F.count_distinct("_country").alias("n"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    countries = None
    if row["n"] is not None and 0 < row["n"] <= PUSHDOWN_MAX_COUNTRIES:
        countries = [
            r[0] for r in case_countries.select("_country").distinct().collect()
        ]
    return row["lo"], row["hi"], countries, row["rows"]


def assign_cases(
    events: DataFrame,
    cases: DataFrame,
    *,
    before_onset: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Attach each event row to every case whose period and countries it matches.

    A row belongs to a case when ``start_day <= SQLDATE <= end_day`` and any of
    its three country columns equals one of the case's countries exactly. It
    appears once per matching case however many columns match, and repeated
    event rows stay repeated. With ``before_onset`` the onset day and later
    days of conflict cases are left out.

    The join is an equi-join on the country value: each event offers its
    non-NULL country columns with their position, and a column only counts
    when no earlier column of the same row already matched the case. That
    gives exactly one output row per (event row, case) without an event id.

    Output: ``case_id, onset, lead_days`` followed by the ``keep`` event
    columns (all event columns by default).
    """
    keep = keep or [c for c in events.columns]
    case_countries = _case_countries(cases, before_onset)

    lo, hi, countries, n_rows = _scan_bounds(case_countries)
    if lo is None:
        # No case at all: an empty result with the right columns.
        return events.select(
            F.lit(None).cast("string").alias("case_id"),
            F.lit(None).cast("date").alias("onset"),
            F.lit(None).cast("int").alias("lead_days"),
            *keep,
        ).where(F.lit(False))

    needed = list(dict.fromkeys([*keep, "SQLDATE", *S.COUNTRY_COLUMNS]))
    ev = events.select(*needed).where(F.col("SQLDATE").between(lo, hi))
    if countries is not None:
        ev = filter_countries(ev, countries)

    offers = F.array(
        *[
            F.struct(F.lit(i).alias("_k"), F.col(c).alias("_country"))
            for i, c in enumerate(S.COUNTRY_COLUMNS, start=1)
        ]
    )
    ev = ev.select("*", F.inline(offers)).where(F.col("_country").isNotNull())

    side = F.broadcast(case_countries) if n_rows <= BROADCAST_MAX_CASE_COUNTRIES else case_countries

    joined = ev.join(side, "_country").where(
        F.col("SQLDATE").between(F.col("_first_day"), F.col("_last_day"))
    )

    def seen_before(k: int):
        # True when column k of the row also belongs to the case.
        return F.coalesce(
            F.array_contains(F.col("_countries"), F.col(S.COUNTRY_COLUMNS[k - 1])),
            F.lit(False),
        )

    first_match = (
        (F.col("_k") == 1)
        | ((F.col("_k") == 2) & ~seen_before(1))
        | ((F.col("_k") == 3) & ~seen_before(1) & ~seen_before(2))
    )
    return joined.where(first_match).select("case_id", "onset", "lead_days", *keep)
