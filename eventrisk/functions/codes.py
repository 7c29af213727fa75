"""Column expressions for event days and root codes.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventrisk.schema import ROOT_CODES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(day: Column | str) -> Column:
    """Integer yyyymmdd to a date.

    Built from integer arithmetic instead of string parsing, so that it is
    cheap and exact; an impossible date such as 20230231 fails the job under
    ANSI mode rather than silently becoming NULL.
    """
    d = _col(day)
    return F.make_date(
        (d / 10000).cast("int"), ((d / 100) % 100).cast("int"), (d % 100).cast("int")
    )


def day_number(date: Column | str) -> Column:
    """A date back to integer yyyymmdd, for comparisons on the raw column."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def normalize_code(code: Column | str, width: int = 2) -> Column:
    """Left-pad a code with zeros up to ``width`` characters.

    Longer values are kept whole (Spark's ``lpad`` alone would truncate
    ``123`` to ``12``), blanks are not trimmed and NULL stays NULL.
    """
    c = _col(code)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def is_valid_code(code: Column | str) -> Column:
    """True when an already normalized code is one of the twenty root codes."""
    return _col(code).isin(ROOT_CODES)


def code_kind(raw: Column | str) -> Column:
    """Classify a raw root code: 'valid', 'padded', 'null' or 'invalid'."""
    c = _col(raw)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.isin(ROOT_CODES), F.lit("valid"))
        .when((F.length(c) == 1) & normalize_code(c).isin(ROOT_CODES), F.lit("padded"))
        .otherwise(F.lit("invalid"))
    )


def lead_start(onset: Column | str, days: Column | str | int) -> Column:
    """The first day of the warning window: onset minus ``days`` calendar days."""
    d = F.lit(days) if isinstance(days, int) else _col(days)
    return F.date_sub(_col(onset), d)


def month_start(day: Column | str) -> Column:
    """First day of the month of an integer yyyymmdd day."""
    d = _col(day)
    return F.make_date((d / 10000).cast("int"), ((d / 100) % 100).cast("int"), F.lit(1))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that aggregates and windows skip it consistently."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
