"""Expected-result SQL for the ready-to-run queries, as plain DuckDB/ANSI SQL.

Each ``sql/<query>.sql`` states, independently of the Spark plan, what the
query of the same name in :mod:`sightline.plans.batch` returns when the tables
``detections``, ``locations`` and ``location_updates`` are registered as views.
The test suite runs both and compares the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str | None:
    """The expected-result SQL for query ``name``, or None when its result is not exact."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_expected_sql() -> dict[str, str]:
    """Expected-result SQL of every query that has one, by query name."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
