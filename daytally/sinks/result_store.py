"""Result rows of stored SQL jobs, organised by job and date, each with an expiry timestamp."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when, year

from daytally.files import Location, hashed_folder_name
from daytally.operators.job_log import is_unexpired
from daytally.scratch import saved
from daytally.sinks.partitions import partition_name
from daytally.sinks.table import Table

_RESULT_SCHEMA = (
    "run_id bigint, rowid string, job_id string, datetime string, result string, "
    "written_at timestamp_ntz, expires_at timestamp_ntz, run_date string, shelf string"
)
_PARTITION_BY = ("run_date", "shelf")
_SHARED_BUCKET = "shared"


class ResultStore:
    """Result rows, partitioned by date and bucket (the ``shelf`` column).

    Each run writes to its job's own bucket, so replacing its rows does not rewrite other jobs'.
    Bulk-loaded rows share one bucket per date; a partition per job would make the partition
    count grow with the size of the log.
    """

    def __init__(self, location: Location):
        self._table = Table(location, _RESULT_SCHEMA, _PARTITION_BY)

    def read(self) -> DataFrame:
        """Read all stored rows, including expired ones."""
        return self._table.read().drop(*_PARTITION_BY)

    def read_job(self, job_id: str, day: date) -> DataFrame:
        """Read a job's rows for one day, including expired ones, from at most two partitions."""
        df = self._table.read(_get_job_partitions(job_id, day))
        return df.filter(col("job_id") == job_id).drop(*_PARTITION_BY)

    def live(self, now: datetime | None = None) -> DataFrame:
        """Return the rows that are unexpired as of ``now``, which defaults to query time."""
        return self.read().filter(is_unexpired(now))

    def replace(self, job_id: str, day: date, df: DataFrame) -> None:
        """Replace all rows for the job and day with ``df``, even if it is empty."""
        job_partition, shared_partition = _get_job_partitions(job_id, day)
        metadata = {
            "job_id": job_id,
            "datetime": day,
            "run_date": day,
            "shelf": hashed_folder_name(job_id),
        }
        df = df.withColumns({name: lit(str(value)) for name, value in metadata.items()})
        self._table.recover()
        if self._holds(shared_partition, job_id):
            is_other_job = col("job_id") != job_id
            self._table.rewrite(
                [job_partition, shared_partition],
                lambda existing_df: existing_df.filter(is_other_job).unionByName(df),
            )
        else:
            self._table.overwrite(df, [job_partition])

    def load(self, df: DataFrame) -> None:
        """Overwrite the entire store with ``df``, which may span any jobs and dates."""
        day = col("datetime").try_cast("date")
        run_date = when(year(day).between(1, 9999), day.cast("string")).otherwise(
            "undated"
        )
        df = df.withColumns({"run_date": run_date, "shelf": lit(_SHARED_BUCKET)})
        self._table.recover()
        self._table.overwrite(self._table.packed(df), self._table.partitions())

    def purge(self, now: datetime) -> DataFrame:
        """Delete expired rows, rewriting only the dates that contain them.

        A single write moves those dates' unexpired rows into their shared buckets, replacing the
        per-job partitions. Driver-side work scales only with the number of dates.

        Returns ``purged_rows``, ``kept_rows`` and ``next_expiry`` for each job and date.
        """
        self._table.recover()
        not_expired = is_unexpired(now)
        report_df = saved(
            self._table.read()
            .groupBy("job_id", "datetime", *_PARTITION_BY)
            .agg(
                count_if(~not_expired).alias("purged_rows"),
                count_if(not_expired).alias("kept_rows"),
                F.min(when(not_expired, col("expires_at"))).alias("next_expiry"),
            ),
            "purge",
        )
        shared_bucket = {"shelf": lit(_SHARED_BUCKET)}
        self._table.rewrite(
            self._stale(report_df),
            lambda df: df.filter(not_expired).withColumns(shared_bucket),
        )
        return report_df.drop(*_PARTITION_BY)

    def _stale(self, report_df: DataFrame) -> list[str]:
        """List the partitions to purge: dates with expired rows, or with only empty folders."""
        date_flags_df = report_df.groupBy("run_date").agg(
            F.sum("purged_rows") > 0,
            (F.sum("kept_rows") > 0) & every(col("shelf") == _SHARED_BUCKET),
        )
        table_dir = self._table.location
        stale_partitions = []
        empty_partitions = set(table_dir.matching("run_date=*"))
        for (
            run_date,
            has_expired,
            retains_only_shared_bucket,
        ) in date_flags_df.collect():
            empty_partitions.discard(partition_name(run_date=run_date))
            if has_expired:
                bucket_spec = (
                    {"shelf": _SHARED_BUCKET} if retains_only_shared_bucket else {}
                )
                stale_partitions.append(
                    partition_name(run_date=run_date, **bucket_spec)
                )
        return stale_partitions + [
            name for name in empty_partitions if (table_dir / name).any_child()
        ]

    def _holds(self, partition: str, job_id: str) -> bool:
        if not (self._table.location / partition).exists():
            return False
        return (
            not self._table.read([partition]).filter(col("job_id") == job_id).isEmpty()
        )


def _get_job_partitions(job_id: str, day: date) -> list[str]:
    """Return the per-job and shared partitions that can contain a job's rows for a day."""
    buckets = (hashed_folder_name(job_id), _SHARED_BUCKET)
    return [partition_name(run_date=day, shelf=bucket) for bucket in buckets]
