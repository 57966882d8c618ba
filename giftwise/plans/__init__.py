"""Jobs over the input tables.

Each public function takes a Spark session and the folder that holds the
input tables and returns a lazy DataFrame. Some jobs have an independent
DuckDB statement of what they return, kept beside them as `<job>.sql`; the
test suite runs both and compares the results.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The DuckDB statement for job `name`, or None when the job has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
