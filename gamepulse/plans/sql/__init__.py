"""Reference SQL (DuckDB dialect) stating what the batch queries return.

``common.sql`` holds the shared steps as a WITH list; each other file is the
final SELECT of one query, named after it. The SQL reads the stored tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def reference_sql(name: str) -> str:
    common = (_HERE / "common.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return f"{common}\n{body}"
