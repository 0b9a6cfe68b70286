"""Reference SQL for the jobs whose result SQL can state directly.

Each ``<job>.sql`` file sits beside the code of its job and is written for
DuckDB over the source tables registered as views under their own names,
with the jobs' default parameters.  The tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def all_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file of the package."""
    out = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out


def sql_for(name: str) -> str:
    return all_sql()[name]
