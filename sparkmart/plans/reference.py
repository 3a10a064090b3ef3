"""Reference SQL (DuckDB dialect) stating what several jobs return, kept in
``plans/sql/<job>.sql`` and used to test the jobs."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, over views named after the landing tables."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as f:
                out[name[:-4]] = f.read()
    return out
