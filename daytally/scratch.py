"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from daytally.files import Location, OwnedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_created_folders: list[OwnedFolder] = []


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a scratch folder under the cluster's shared checkpoint directory."""
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        base_dir = _create_local_temp_folder()
    folder = (Location(spark, base_dir) / f"daytally-{sc.applicationId}").new_folder(
        label
    )
    _created_folders.append(folder)
    return folder


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="daytally-")


@contextmanager
def scratch_released() -> Iterator[None]:
    """On exit, delete the scratch folders that this process created during the block.

    DataFrames backed by them become unreadable, so wrap an entire job, and only one at a time.
    """
    initial_count = len(_created_folders)
    try:
        yield
    finally:
        while len(_created_folders) > initial_count:
            _created_folders.pop().remove()


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` to a scratch table and read it back to truncate lineage."""
    path = (create_scratch_folder(rows.sparkSession, label) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_lookup_table(
    rows: DataFrame, label: str, max_broadcast_rows: int
) -> DataFrame:
    """Materialise a narrow lookup table, adding a broadcast hint if it is within the row limit."""
    lookup_df = saved(rows, label)
    return (
        lookup_df.hint("broadcast")
        if lookup_df.count() <= max_broadcast_rows
        else lookup_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
