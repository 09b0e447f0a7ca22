"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` file beside the job modules is a plain SQL query over the
product tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this package."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
