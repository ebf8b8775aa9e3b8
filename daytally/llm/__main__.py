"""Command-line entry point: ``python -m daytally.llm REPORT TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from daytally.llm import queries
from daytally.scratch import scratch_released
from daytally.session import build_session

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if "tables" in inspect.signature(report).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "daytally.llm", description="Write a report on a text corpus."
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "tables", help="the folder with documents, benchmark, labels and pages"
    )
    parser.add_argument("output", help="a new folder for the report, as Parquet")
    args = parser.parse_args(argv)
    with scratch_released():
        REPORTS[args.report](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
