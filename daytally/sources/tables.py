"""Load typed tables by name from the catalog, a folder of Parquet tables or a JDBC database."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType

from daytally.files import Location, validate_path_segment

# Fetch rows in batches, and read timestamps as NTZ so that the JVM time zone is not applied.
_JDBC_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


class TableSource(Protocol):
    """A source that looks up tables by name. ``SparkSession`` implements this via its catalog."""

    def table(self, name: str, /) -> DataFrame: ...


class TableFolder(TableSource, Protocol):
    """A source that can also list its tables."""

    def names(self) -> list[str]: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that holds each table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.path}/{validate_path_segment(name)}.parquet"
        )

    def names(self) -> list[str]:
        entries = Location(self.spark, str(self.path)).children()
        return [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]


@dataclass(frozen=True)
class Database:
    """A JDBC database. The URL and ``options``, such as credentials, are never persisted or shown.

    Each table is read in ``connections`` parallel range partitions. The partition column comes
    from ``split_columns`` and defaults to the first integer column. Rows where it is null are
    included.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    split_columns: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        unpartitioned_df = self._reader().load(dbtable=validate_path_segment(name))
        integer_columns = (
            f.name
            for f in unpartitioned_df.schema
            if isinstance(f.dataType, IntegralType)
        )
        partition_column = self.split_columns.get(name) or next(integer_columns, None)
        if partition_column is None:
            return unpartitioned_df
        quoted = self._quoted(partition_column)
        bounds_query = (
            f"SELECT min({quoted}) AS low_key, max({quoted}) AS high_key FROM {name}"
        )
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        if lower_bound is None:
            return unpartitioned_df
        return self._reader().load(
            dbtable=name,
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _reader(self) -> DataFrameReader:
        options = {**_JDBC_DEFAULTS, **self.options, "url": self.url}
        return self.spark.read.format("jdbc").options(**options)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)


def register_tables(source: TableSource, names: Iterable[str]) -> None:
    """Register tables as temporary views so that SQL statements can reference them."""
    for name in names:
        source.table(name).createOrReplaceTempView(name)


def register_referenced_tables(folder: TableFolder, statement: str) -> None:
    """Register only the tables named in ``statement``, to avoid listing files for the rest."""
    register_tables(folder, find_referenced_names(folder.names(), statement))


def find_referenced_names(names: Iterable[str], text: str) -> list[str]:
    """Return the ``names`` that appear as whole words in ``text``, ignoring case."""
    words = set(re.findall(r"\w+", text.lower()))
    return [name for name in names if name.lower() in words]
