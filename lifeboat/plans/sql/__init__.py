"""Reference SQL of jobs whose result SQL can state exactly.

Each file holds one query over the project tables (as views under their table
names), written for DuckDB. Tests compare each job with its query.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
