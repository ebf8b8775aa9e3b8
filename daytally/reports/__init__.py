"""Predefined SQL reports: one Spark SQL statement per file, run through the ad-hoc job.

Each file starts with a description of the report. Where a naive query would suffer data skew
from a large shop, buyer or order, it also explains how the statement avoids it.
"""

from importlib.resources import files


def list_report_names() -> list[str]:
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL text of a report."""
    if name not in list_report_names():
        raise ValueError(
            f"unknown report {name!r}; there are: {', '.join(list_report_names())}"
        )
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
