"""Command-line interface: ``python -m daytally JOB name=value ...``."""

import argparse
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException

from daytally.jobs.dispatch import JOBS, Job, run_job
from daytally.jobs.intake import BadInputError
from daytally.jobs.parameters import RequestError
from daytally.plans.listing import ANALYSES, as_job
from daytally.scratch import scratch_released
from daytally.session import build_session
from daytally.streaming.totals import ForeignRowsError


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its response. Exit with 2 on an invalid request, or 1 on job failure."""
    analysis_jobs = {analysis.__name__: as_job(analysis) for analysis in ANALYSES}
    parser = argparse.ArgumentParser(
        prog="daytally",
        description="Daily business summaries and ad-hoc SQL jobs on Spark.",
        epilog=f"jobs:\n{_format_job_list(JOBS)}\n\nanalyses, given data_root and output:\n{_format_job_list(analysis_jobs)}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB")
    parser.add_argument("parameters", nargs="*", type=_assignment, metavar="name=value")
    args = parser.parse_args(argv)
    jobs = JOBS | analysis_jobs
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; --help lists them")
    try:
        with scratch_released():
            print(run_job(build_session(), args.job, dict(args.parameters), jobs))
    except RequestError as error:
        parser.error(str(error))
    except (
        AnalysisException,
        BadInputError,
        FileNotFoundError,
        ForeignRowsError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _format_job_list(jobs: Mapping[str, Job]) -> str:
    width = max(map(len, jobs))
    return "\n".join(f"  {name:<{width}}  {job.purpose}" for name, job in jobs.items())


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value
