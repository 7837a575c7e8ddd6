"""DuckDB SQL stating the results of the queries that plain SQL over the same tables can express.

Each ``sql/<query>.sql`` file reads the input tables as views of their names.
The test suite runs them against DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
