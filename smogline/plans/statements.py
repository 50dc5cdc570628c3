"""DuckDB SQL stating what each query returns, for testing the Spark jobs.

Each ``sql/<query>.sql`` file is one query over views named like the
tables.  Files starting with an underscore hold shared common-table
expressions, inserted where a query names them as ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return expand(body)


def expand(text: str) -> str:
    """Replace every ``{{name}}`` with the fragment in ``_name.sql``."""
    return _PLACEHOLDER.sub(lambda m: _fragment(m.group(1)), text)


def sql_statements() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query file."""
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
