"""Every job with a SQL statement of its result equals that statement, run by DuckDB.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

import importlib

import pytest

from eventrisk.plans import sql as SQL
from oracle import compare

JOB_MODULES = [
    "eventrisk.plans.event_jobs",
    "eventrisk.plans.labeled_jobs",
    "eventrisk.plans.feature_jobs",
    "eventrisk.plans.ingest_jobs",
    "eventrisk.plans.stream_jobs",
]


def job(name):
    for m in JOB_MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", SQL.names())
def test_matches_sql_small(spark, small_dir, name):
    ok, msg = compare(job(name)(spark, small_dir), small_dir, SQL.statement(name))
    assert ok, msg


@pytest.mark.parametrize("name", SQL.names())
def test_matches_sql_odd(spark, odd_dir, name):
    ok, msg = compare(job(name)(spark, odd_dir), odd_dir, SQL.statement(name))
    assert ok, msg
