"""Labels for the days before an onset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventrisk.functions.codes import lead_start


def lead_window(onset: Column | str = "onset", lead_days: Column | str | int = "lead_days",
                date: Column | str = "date") -> Column:
    """1 when ``onset - lead_days <= date < onset``, else 0 (also for no onset)."""
    o = F.col(onset) if isinstance(onset, str) else onset
    d = F.col(date) if isinstance(date, str) else date
    inside = (d >= lead_start(o, lead_days)) & (d < o)
    return F.when(inside, F.lit(1)).otherwise(F.lit(0)).cast("int")





def invalid_label(label: Column | str = "is_anomaly") -> Column:
    """True for a label that is NULL, NaN or a number other than 0 and 1."""
    c = F.col(label) if isinstance(label, str) else label
    return c.isNull() | F.isnan(c) | ~c.isin(0, 1)
