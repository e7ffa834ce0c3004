"""DuckDB SQL that states what some queries return, used to test them.

The statements read the input tables registered as views under their own
names.  Each lives in ``plans/sql/<query>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
