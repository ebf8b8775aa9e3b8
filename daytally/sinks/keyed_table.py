"""A table with one row per key, deduplicated by keeping the highest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from daytally.files import Location, hashed_folder_name
from daytally.operators.latest import latest_per_key
from daytally.sinks.partitions import partition_name
from daytally.sinks.table import Table

_SHARED_BUCKET = "shared"
_MERGED_PARTITION = partition_name(tier="merged", shelf=_SHARED_BUCKET)
_RECENT_PARTITION = partition_name(tier="recent")


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Batches are appended, and reads select each key's highest version. Duplicate, partial or
    out-of-order writes of a batch therefore converge to the same table. Compaction runs once the
    recent tier's file count exceeds both that of the merged tier and ``loose_files``.
    """

    def __init__(
        self,
        location: Location,
        columns: str,
        key: Sequence[str],
        version: Sequence[str],
        loose_files: int = 64,
    ):
        self._history = Table(
            location, f"{columns}, tier string, shelf string", ("tier", "shelf")
        )
        self._key = key
        self._version = version
        self._loose_files = loose_files

    def read(self) -> DataFrame:
        return self._latest(self._history.read())

    def upsert(self, df: DataFrame) -> None:
        self._history.append(_add_partition_columns(df, "recent"))
        table_dir = self._history.location
        recent_file_count, merged_file_count = (
            (table_dir / tier).file_count()
            for tier in (_RECENT_PARTITION, _MERGED_PARTITION)
        )
        if recent_file_count > max(self._loose_files, merged_file_count):
            self.compact()

    def put(self, key: str, row_df: DataFrame) -> None:
        """Write a key's latest row to its own partition. Other keys may be put concurrently."""
        self._history.overwrite(
            _add_partition_columns(row_df, "recent", hashed_folder_name(key))
        )

    def compact(self) -> None:
        """Merge the appended batches and per-key partitions, dropping superseded rows."""
        if (self._history.location / _RECENT_PARTITION).any_child():
            self._history.rewrite(
                [_MERGED_PARTITION, _RECENT_PARTITION],
                lambda df: _add_partition_columns(self._latest(df), "merged"),
            )

    def _latest(self, history_df: DataFrame) -> DataFrame:
        return latest_per_key(
            history_df.drop("tier", "shelf"), self._key, self._version
        )


def _add_partition_columns(
    df: DataFrame, tier: str, bucket: str = _SHARED_BUCKET
) -> DataFrame:
    return df.withColumns({"tier": lit(tier), "shelf": lit(bucket)})
