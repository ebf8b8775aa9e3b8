"""Reference definitions of each run's result in DuckDB SQL, written for clarity rather than scale.

The statements share no code with the Spark jobs, so they serve as an independent check.
"""

from collections.abc import Callable
from importlib.resources import files


def load_sql_definition(run: Callable) -> str | None:
    """Return the statement in the ``.sql`` file named after ``run``, or None if there is no file.

    The CTEs in ``export_records.sql`` are prepended so that the statement can reference them.
    """
    sql_file = files(run.__module__) / f"{run.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_ctes = (files(__name__) / "export_records.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
