"""An append-only log of every request made to a warehouse."""

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daytally.files import Location
from daytally.sinks.partitions import create_empty_df, partition_name

DEAL_METRICS = ("gmv", "gross_order", "gross_item", "deal", "deal_order", "deal_item")

# The job run reports read the columns up to and including error_text.
_RUN_LOG_SCHEMA = (
    "run_id bigint, job_path string, job_id string, sum_for string, sql_text string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, error_text string, "
    "outcome string, elapsed_ms bigint, "
    + "".join(f"{name} bigint, " for name in DEAL_METRICS)
    + "logged_on date"
)


class RunLog:
    """Stores one small JSON file per run, so requests can log concurrently without a Spark job."""

    def __init__(self, location: Location):
        self._location = location

    def read(self) -> DataFrame:
        spark = self._location.spark
        if not self._location.exists():
            return create_empty_df(spark, StructType.fromDDL(_RUN_LOG_SCHEMA))
        return spark.read.json(
            self._location.path, _RUN_LOG_SCHEMA, pathGlobFilter="*.json"
        )

    @contextmanager
    def recording(self, started_at: datetime, **request: str | None) -> Iterator[dict]:
        """Log the block as one run of ``request``. Callers may add metrics to the yielded record.

        The ``outcome`` is ``succeeded``, ``failed`` if the block raises an error, or ``stopped``
        if it is interrupted. Stopped runs have no ``finished_at``.
        """
        start_time = time.monotonic()
        record = {**request, "run_id": time.time_ns(), "outcome": "stopped"}
        try:
            yield record
            record["outcome"] = "succeeded"
        except Exception as error:
            record.update(outcome="failed", error_text=format_error(error))
            raise
        finally:
            elapsed_ms = int(1000 * (time.monotonic() - start_time))
            record.update(started_at=started_at.isoformat(), elapsed_ms=elapsed_ms)
            if record["outcome"] != "stopped":
                finished_at = started_at + timedelta(milliseconds=elapsed_ms)
                record["finished_at"] = finished_at.isoformat()
            partition_dir = self._location / partition_name(logged_on=started_at.date())
            (partition_dir / f"{uuid.uuid4().hex}.json").create(json.dumps(record))


def format_error(error: Exception) -> str:
    """Return the exception type and message, without any JVM stack trace."""
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"
