"""From coded events to labeled daily share series, for any number of cases.

These compose the operators into the plans that every downstream job starts
from. They take DataFrames and return lazy DataFrames; all cases are served
by one scan of the event table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrisk.operators.cases import assign_cases, conflict_cases, control_cases
from eventrisk.operators.labels import lead_window
from eventrisk.operators.ordering import position_by_case, position_by_date
from eventrisk.operators.shares import share_matrix
from eventrisk.schema import ROOT_CODES

SERIES_COLUMNS = ["case_id", "date", *ROOT_CODES, "is_anomaly"]


def daily_share_matrix(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Wide daily shares per case over the whole period, days after onset included."""
    assigned = assign_cases(events, cases, keep=["SQLDATE", "EventRootCode"])
    return share_matrix(assigned, ["case_id"])


def labeled_series(
    events: DataFrame, cases: DataFrame, lead_days=None, with_case_info: bool = False, total: str | None = None
) -> DataFrame:
    """Labeled daily shares of every case, up to the day before its onset.

    Conflict days in ``[onset - lead_days, onset)`` are 1, other days 0;
    control cases (no onset) keep their whole period, all 0. ``lead_days``
    overrides the lead time stored with each case. ``with_case_info`` keeps
    the case's ``onset`` and ``lead_days`` after the label. ``total`` names a
    last column for the day's event rows.
    """
    assigned = assign_cases(events, cases, before_onset=True, keep=["SQLDATE", "EventRootCode"])
    matrix = share_matrix(assigned, ["case_id"], carry=["onset", "lead_days"], total=total)
    lead = F.col("lead_days") if lead_days is None else F.lit(int(lead_days))
    extra = [*(["onset", "lead_days"] if with_case_info else []), *([total] if total else [])]
    return matrix.withColumn("is_anomaly", lead_window("onset", lead)).select(*SERIES_COLUMNS, *extra)


def conflict_series(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Labeled series of the cases with an onset."""
    return labeled_series(events, conflict_cases(cases))


def control_series(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Series of the calm control cases, all labeled 0."""
    return labeled_series(events, control_cases(cases))


def unified_series(series: DataFrame) -> DataFrame:
    """The labeled series with ``pos`` by case then date. Reads ``series`` twice, so it should be a stored table."""
    return position_by_case(series, "pos").select("pos", *SERIES_COLUMNS)


def pooled_series(series: DataFrame) -> DataFrame:
    """The labeled series without a case column, ``pos`` by date then case_id. Reads ``series`` twice as well."""
    cols = [c for c in SERIES_COLUMNS if c != "case_id"]
    return position_by_date(series, "pos").select("pos", *cols)
