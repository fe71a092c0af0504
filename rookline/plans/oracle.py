"""DuckDB reference SQL for the jobs, used by the test suite.

Each file under ``sql/`` states what one job returns, in plain SQL over the
tables registered as views under their own names. A file may include the
text of another with ``{{name}}`` (used for the silver rows many reports
start from).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql`` with its includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
