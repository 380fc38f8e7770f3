"""Independent DuckDB formulations of the jobs, used to test them.

Each `sql/<name>.sql` states what the job of that name returns, over views
named after the raw tables.  `{countries}` and `{cities}` stand for the label
lookups and are expanded into subqueries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = ("countries", "cities")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for shared in SHARED:
        token = "{" + shared + "}"
        if token in text:
            body = (SQL_DIR / f"_{shared}.sql").read_text().strip()
            text = text.replace(token, f"({body})")
    return text.strip().rstrip(";")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
