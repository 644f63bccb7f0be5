"""Load the reference SQL definitions stored alongside the jobs.

Each job with an exactly specified result has a ``<job>.sql`` file in its folder. The query targets
DuckDB and favours simplicity over scalability. It references the source tables by name and the CTEs
in ``shared_terms.sql``. The tests validate each job against its definition.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def with_shared_ctes(statement: str) -> str:
    """Build a complete query by prepending the shared CTEs to ``statement``."""
    ctes = Path(__file__).with_name("shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"


def sql_definition(job: Callable) -> str | None:
    """Return the reference SQL for ``job``, or None if the job has no exact result."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
