"""Reference DuckDB queries that compute each job's expected output for the default campaign.

The queries run against views of the source tables and favor readability. They use correlated
subqueries and recursion where the jobs use aggregation and pointer jumping, so the two are unlikely
to share a bug. ``terms/`` holds shared CTEs, such as ``targets`` and ``eligible``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def load_statements(*folders: Path) -> dict[str, str]:
    """Load each ``.sql`` file in the folders, keyed by file stem, with its CTEs prepended."""
    files = (file for folder in folders for file in sorted(folder.glob("*.sql")))
    return {file.stem: prepend_ctes(file.read_text(encoding="utf-8")) for file in files}


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            file = SQL_FOLDER / "terms" / f"{name}.sql"
            if name not in ctes and file.exists():
                cte_sql = file.read_text(encoding="utf-8")
                collect_ctes(cte_sql)
                ctes[name] = cte_sql

    collect_ctes(statement)
    if not ctes:
        return statement
    cte_clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{statement})"
