"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<query>.sql`` file reads the stored tables as views under their
own names.  ``{other}`` stands for another query's SQL as a subquery, so
composite queries are stated from their parts.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every ``{part}`` expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines)
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), body)
