"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each file is named for the relation it computes; the tables are read as views
named like the source tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
