"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside a job's module is one SELECT over the common
``current_lines.sql`` block (views ``deliveries``, ``delivery_rows`` and
``category_targets`` must exist). The tests run these statements in DuckDB over
the same tables and compare the rows with the Spark job's result.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_PRELUDE = _ROOT / "sources" / "current_lines.sql"


def sql_names() -> dict[str, Path]:
    """Every reference statement shipped with the package, by job name."""
    found = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        if path != _PRELUDE:
            found[path.stem] = path
    return found


def reference_sql(name: str, start: str | _dt.date, end: str | _dt.date) -> str:
    """The full DuckDB statement for job ``name`` over the inclusive range."""
    body = sql_names()[name].read_text()
    prelude = _PRELUDE.read_text()
    text = prelude.rstrip() + "\n" + body
    return text.replace(":start", str(start)).replace(":end", str(end))
