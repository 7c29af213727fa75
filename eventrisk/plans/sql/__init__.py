"""SQL statements that state what each exact job returns.

Each file is one statement over views named after the tables (news_events,
study_cases, root_codes, labeled_days). They are written for DuckDB and serve
as an independent statement of the jobs' results in the tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL statement stored as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all stored statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
