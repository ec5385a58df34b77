"""Reference SQL for the figure and quality jobs, for checking results.

Each ``sql/<job>.sql`` file states in DuckDB SQL what the job of the same
name returns, over views named after the input tables. Files that start with a
comma continue the shared ``_fact_prefix.sql`` (the dimension and fact
table); the loader joins the two into one statement.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PREFIX = "_fact_prefix.sql"


def reference_sql(name: str) -> str:
    """The full reference statement for job ``name``."""
    body = (_SQL_DIR / f"{name}.sql").read_text()
    prefix = (_SQL_DIR / _PREFIX).read_text()
    return prefix.rstrip() + "\n" + body


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.name.startswith("_"))
