"""SQL statements that state what a job returns.

Each ``sql/<job>.sql`` file is plain DuckDB SQL over views named after the
input tables (``raw_bookings``, ``booking_corrections``, ``road_trips``).
They serve as an independent statement of each job's result: the tests run
them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_statements() -> dict[str, str]:
    """Job name to SQL text, for every job with a statement."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
