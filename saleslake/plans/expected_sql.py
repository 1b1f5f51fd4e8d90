"""DuckDB SQL stating what the batch queries return, over the input tables as views."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, one ``.sql`` file per query in the ``sql`` folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
