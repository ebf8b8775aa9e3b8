"""A partitioned Parquet table that supports replace and upsert."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daytally.files import Location
from daytally.parallel import run_in_parallel
from daytally.scratch import cached
from daytally.sinks.partitions import (
    create_empty_df,
    overwrite_partitions,
    partition_name,
    partition_name_column,
    write_empty_partition_tree,
)


def having(**values: object) -> Column:
    """Build a null-safe predicate that matches rows with all of the given column values."""
    return reduce(and_, (col(name).eqNullSafe(value) for name, value in values.items()))


@dataclass(frozen=True)
class Table:
    """A table whose writes modify only the affected partitions.

    It supports one writer at a time, though different partitions may be overwritten concurrently.

    A change that retains some of a partition's rows is first staged in full under ``_changes``.
    If the job is interrupted during the partition swap, readers use the staged data and the next
    writer completes the commit, so no stored rows are lost.

    :meth:`read` and :meth:`rewrite` also accept partition prefixes, which specify only the leading
    partition columns and match all partitions below them.
    """

    location: Location
    columns: str
    partition_by: tuple[str, ...]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the other folders."""
        df = self._scan(self.location, partitions)
        for staging_dir, staged_partitions in self._unfinished_changes():
            df = df.filter(~self._within(staged_partitions)).union(
                self._scan(staging_dir / "rows")
            )
            if partitions is not None:
                df = df.filter(self._within(partitions))
        return df

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._conform(df).write.parquet(
            self.location.path, "append", list(self.partition_by)
        )

    def overwrite(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        self.recover()
        overwrite_partitions(
            self._conform(df), self.location, self.partition_by, partitions
        )

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows in ``partitions`` with the result of applying ``transform`` to them."""
        self.recover()
        if not partitions:
            return
        df = self._conform(transform(self.read(partitions)))
        staging_dir = (self.location / "_changes").new_folder("change")
        try:
            self.packed(df).write.parquet((staging_dir / "rows").path)
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / "pending").create(json.dumps(sorted(partitions)))
        self._apply(staging_dir, partitions)
        staging_dir.remove()

    def replace_where(self, df: DataFrame, **values: object) -> None:
        """Replace the rows matching ``values``, which must identify a single partition."""
        self.recover()
        partition = partition_name(
            **{column: values[column] for column in self.partition_by}
        )
        if (
            len(values) == len(self.partition_by)
            or not (self.location / partition).exists()
        ):
            self.overwrite(df, [partition])
            return
        df = self._conform(df)
        self.rewrite(
            [partition],
            lambda existing_df: existing_df.filter(~having(**values)).union(df),
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows that match on ``key_columns``."""
        self.recover()
        df = self._conform(df)
        if not self.partitions():
            self.overwrite(self.packed(df))
            return
        join_conditions = [
            col(f"stored.{name}").eqNullSafe(col(f"new.{name}")) for name in key_columns
        ]

        def merge(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.alias("stored")
                .join(df.alias("new"), join_conditions, "left_anti")
                .union(df)
            )

        with cached(df):
            self.rewrite(self.partitions_of(df), merge)

    def recover(self) -> None:
        """Finish committing any staged change left by an interrupted writer."""
        for staging_dir, partitions in self._unfinished_changes():
            self._apply(staging_dir, partitions)

    def partitions(self) -> list[str]:
        """List the table's partition names, including those in pending changes."""
        existing = self.location.matching(
            "/".join(f"{column}=*" for column in self.partition_by)
        )
        pending = (
            name
            for _, staged_partitions in self._unfinished_changes()
            for name in staged_partitions
        )
        return sorted({*existing, *(name for name in pending if not self._below(name))})

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the partitions present in ``df``, collecting only one short string for each."""
        partitions_df = df.select(*self.partition_by).distinct()
        return [
            row[0]
            for row in partitions_df.select(
                partition_name_column(self.partition_by)
            ).collect()
        ]

    def packed(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write few files per partition. Spark splits large partitions."""
        return df.hint("rebalance", *self.partition_by)

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names).to(self._schema)

    def _within(self, partitions: Collection[str]) -> Column:
        prefixes = (
            self.partition_by[: depth + 1] for depth in range(len(self.partition_by))
        )
        return reduce(
            or_,
            (
                partition_name_column(prefix).isin(list(partitions))
                for prefix in prefixes
            ),
        )

    def _below(self, name: str) -> tuple[str, ...]:
        """Return the partition columns a prefix leaves unspecified; empty for a leaf partition."""
        return self.partition_by[name.count("/") + 1 :]

    def _scan(
        self, folder: Location, partitions: Collection[str] | None = None
    ) -> DataFrame:
        locations = (
            [folder] if partitions is None else [folder / name for name in partitions]
        )
        paths = [location.path for location in locations if location.exists()]
        if not paths:
            return create_empty_df(folder.spark, self._schema)
        reader = folder.spark.read.schema(self.columns).option("basePath", folder.path)
        return reader.parquet(*paths).select(*self._schema.names)

    def _unfinished_changes(self) -> list[tuple[Location, list[str]]]:
        folder = self.location / "_changes"
        return [
            (folder / name, json.loads((folder / name / "pending").read_text()))
            for name in folder.children()
            if (folder / name / "pending").exists()
        ]

    def _apply(self, staging_dir: Location, partitions: Collection[str]) -> None:
        def clear_prefix(prefix: str) -> None:
            write_empty_partition_tree(
                self.location / prefix, self._schema, self._below(prefix)
            )

        run_in_parallel(
            self.location.spark, clear_prefix, filter(self._below, partitions)
        )
        leaf_partitions = [name for name in partitions if not self._below(name)]
        overwrite_partitions(
            self._scan(staging_dir / "rows"),
            self.location,
            self.partition_by,
            leaf_partitions,
        )
        (staging_dir / "pending").rename(staging_dir / "applied")
