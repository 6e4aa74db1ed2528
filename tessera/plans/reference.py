"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each ``sql/<name>.sql`` file computes, over the tables registered as views under their
own names, the rows the job of the same name returns. The files serve as independent
checks (for example with DuckDB); the jobs never run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """All reference statements by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
