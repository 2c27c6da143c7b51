"""Reference queries in DuckDB SQL, used to verify Spark job results independently.

A job's query is in ``<job>.sql`` next to its module, and reads views named after the source
tables. Logic shared between jobs lives in separate files. A directive such as ``-- with: daily_prices``
includes those as common table expressions (CTEs).
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_CTE_PATTERN = re.compile(r"^-- with: (.+)$", re.MULTILINE)


def get_job_statement(job: Callable) -> str | None:
    """Return a self-contained SQL statement for ``job``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return read_statement(path) if path.exists() else None


def read_statement(path: Path) -> str:
    """Read a SQL statement from a file and prepend the shared CTEs it depends on."""
    sql = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_shared_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that ``sql`` depends on, in dependency order."""
    ctes: dict[str, str] = {}
    for names in _SHARED_CTE_PATTERN.findall(sql):
        for name in names.split(", "):
            (path,) = Path(__file__).parent.rglob(f"{name}.sql")
            cte_sql = path.read_text(encoding="utf-8")
            ctes |= {**_resolve_shared_ctes(cte_sql), name: cte_sql}
    return ctes
