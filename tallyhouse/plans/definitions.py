"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify results."""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def get_definition_sql(job: Callable) -> str | None:
    """Return a job's reference SQL over the input tables, using default settings, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    if not path.exists():
        return None
    return f"{SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
