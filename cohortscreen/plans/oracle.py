"""Oracle SQL of the jobs, for checking them against an independent engine.

``sql/<job>.sql`` states in plain SQL (DuckDB dialect, tables as views under their own
names) what the job of the same name returns. The statements are written from the raw
thresholds, not from :mod:`cohortscreen.rules`, so that they check the rules too. A
statement may use another as a subquery by writing ``{{other}}``; files whose name starts
with ``_`` are such shared parts and not jobs themselves.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_REF = re.compile(r"\{\{(\w+)\}\}")


def oracle_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: "(" + oracle_sql(m.group(1)) + ")", text)


def jobs_with_oracle_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
