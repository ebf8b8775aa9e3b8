"""Manage intermediate tables for corpus jobs, deleting them once they are no longer needed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from daytally.files import OwnedFolder
from daytally.scratch import materialise_lookup_table, saved, create_scratch_folder

# Row limit for broadcasting narrow tables, which avoids shuffling document text in joins.
BROADCAST_ROWS = 1_000_000

# A batch includes the row that exceeds this limit, so leave headroom below a 4 MiB buffer.
ARROW_BATCH_BYTES = 4_000_000

_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches the session sends to Python, keeping any lower limit.

    Each running task holds several copies of its batch, all off-heap. Spark reads the limit at
    execution time, so it must remain set after the call that builds the query plan.
    """
    limit = spark.conf.get(_BATCH_LIMIT_KEY).strip().lower()
    number, unit = re.match(r"(\d+)([kmg]?)", limit).groups()
    if int(number) * 1024 ** ("", "k", "m", "g").index(unit) > ARROW_BATCH_BYTES:
        spark.conf.set(_BATCH_LIMIT_KEY, ARROW_BATCH_BYTES)


@contextmanager
def batch_limit_restored(spark: SparkSession) -> Iterator[None]:
    """Restore the Arrow batch limit on exit, undoing :func:`limit_arrow_batches`."""
    previous_limit = spark.conf.get(_BATCH_LIMIT_KEY)
    try:
        yield
    finally:
        # With concurrent callers, only a thread that saw the original limit restores it.
        if previous_limit != str(ARROW_BATCH_BYTES):
            spark.conf.set(_BATCH_LIMIT_KEY, previous_limit)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each query finishes."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        # With concurrent callers, only the thread that changed the setting restores it.
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


class Workspace:
    """Intermediate tables kept in the cluster's shared storage so they survive executor loss.

    When used as a context manager, tables created by :meth:`save` are deleted on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def save(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back to truncate its lineage."""
        folder = create_scratch_folder(self._spark, label)
        path = (folder / "rows").path
        with shuffles_released(self._spark):
            df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._folders[table] = folder
        return table

    def hand_over(self, df: DataFrame, label: str) -> DataFrame:
        """Like :meth:`save`, but the table outlives the workspace for the job's result to read."""
        with shuffles_released(self._spark):
            return saved(df, label)

    def discard(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).remove()


def broadcast_if_small(df: DataFrame, num_elements: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is within the broadcast threshold.

    Size is the total ``num_elements`` in its arrays if given, otherwise its row count.
    """
    size = df.count() if num_elements is None else num_elements
    return broadcast(df) if size <= BROADCAST_ROWS else df


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one non-null ``text`` per ``doc_id``, for jobs that reference documents by ID.

    Rows with a null ID are dropped. For duplicate IDs, the lexicographically greatest text is
    kept. Text is shuffled only for those duplicates.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    duplicate_lookup = materialise_lookup_table(
        duplicate_ids, "shared-ids", BROADCAST_ROWS
    )
    if duplicate_lookup.isEmpty():
        return texts
    deduplicated = (
        texts.join(duplicate_lookup, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return texts.join(duplicate_lookup, "doc_id", "anti").unionByName(
        saved(deduplicated, "merged-ids")
    )
