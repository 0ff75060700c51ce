"""DuckDB statements stating what several jobs return, over views named like the
source tables. They serve as independent checks of the Spark jobs; each file in
``sql/`` is one statement, and ``{name}`` inside it stands for another file's
statement as a subquery."""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The full statement of ``name`` with every reference expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda m: statement(m.group(1)), text)


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
