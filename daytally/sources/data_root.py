"""The data root: the landing folder for extracted database tables, which jobs read from.

Tables are stored as either text exports or typed snapshots. Both yield the same records, so
a summary job can run on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daytally.files import Location, validate_path_segment
from daytally.functions.delimited import EscapeMode, encode_record
from daytally.operators.rejoin import rejoin_records
from daytally.sinks.partitions import (
    overwrite_partitions,
    partition_name,
    write_empty_partition,
)
from daytally.sources.layouts import Layout
from daytally.sources.lines import read_line_table, read_text
from daytally.sources.records import get_valid_records, validate_rows, parse_lines


@dataclass(frozen=True)
class Exports:
    """Delimited exports in a data root.

    A table's export path comes from ``file_names`` if listed, or else is the first that exists of
    ``export_of=<table>/`` (written by this class), ``<table>.csv`` and the line table
    ``<export>.parquet``. With ``rejoin``, multiline records are reassembled instead of being
    rejected line by line.
    """

    spark: SparkSession
    path: str
    escapes: EscapeMode = EscapeMode.DECODE
    rejoin: bool = False
    file_names: Mapping[str, str] = field(default_factory=dict)

    def source_name(self, layout: Layout) -> str:
        return layout.export

    def lines(self, layout: Layout, numbered: bool = False) -> DataFrame:
        """Read the export's raw lines. Set ``numbered`` if their order matters."""
        path = self._find(layout)
        if path.endswith(".parquet"):
            return read_line_table(self.spark, path)
        return read_text(self.spark, path, numbered)

    def records(self, layout: Layout, numbered: bool = False) -> DataFrame:
        """Parse the export and return all records, both valid and invalid."""
        lines_df = self.lines(layout, numbered or self.rejoin)
        if self.rejoin:
            lines_df = rejoin_records(lines_df)
        return parse_lines(lines_df, layout, EscapeMode(self.escapes))

    def good_records(self, layout: Layout, numbered: bool = False) -> DataFrame:
        return get_valid_records(self.records(layout, numbered))

    def write(self, table: str, df: DataFrame) -> str:
        """Overwrite a table's export and return its path. Only a complete write is committed."""
        lines_df = df.select(encode_record(df.schema).alias("value"))
        partition = partition_name(export_of=table)
        export_df = lines_df.withColumn("export_of", lit(table))
        overwrite_partitions(
            export_df, self._root, ["export_of"], [partition], file_format="text"
        )
        if not (self._root / partition).exists():
            write_empty_partition(self._root / partition, lines_df.schema, "text")
        return (self._root / partition).path

    @property
    def _root(self) -> Location:
        return Location(self.spark, str(self.path))

    def _find(self, layout: Layout) -> str:
        table = layout.table
        candidates = [
            partition_name(export_of=table),
            f"{table}.csv",
            f"{layout.export}.parquet",
        ]
        if table in self.file_names:
            candidates = [self.file_names[table]]
        for name in candidates:
            if (self._root / name).exists():
                return (self._root / name).path
        raise FileNotFoundError(f"{self.path} holds none of {', '.join(candidates)}")


@dataclass(frozen=True)
class Snapshots:
    """Typed Parquet snapshots of tables in a data root, under ``snapshots/<table>``.

    Writes alternate between two slots per table, and a snapshot gets its version number only once
    it is complete. The current snapshot is never modified, so it stays readable during the next
    write and after an interruption, even on storage without atomic directory renames.
    """

    spark: SparkSession
    path: str

    def source_name(self, layout: Layout) -> str:
        return layout.table

    def names(self) -> list[str]:
        return [name for name in self._root.children() if self._slots(name)[-1][0]]

    def table(self, name: str) -> DataFrame:
        version, active_slot = self._slots(name)[-1]
        if not version:
            raise FileNotFoundError(f"{self.path} holds no snapshot of {name}")
        return self.spark.read.parquet(active_slot.path)

    def records(self, layout: Layout, numbered: bool = False) -> DataFrame:
        """Validate the snapshot and return all records, both valid and invalid."""
        if numbered:
            raise ValueError(
                "the rows of a snapshot have no order; this job needs an export"
            )
        return validate_rows(self.table(layout.table), layout)

    def write(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the table's current snapshot and return its path."""
        (_, inactive_slot), (version, _) = self._slots(table)
        df.write.mode("overwrite").parquet(inactive_slot.path)
        (inactive_slot / "_serial").create(str(version + 1))
        return inactive_slot.path

    @property
    def _root(self) -> Location:
        return Location(self.spark, str(self.path)) / "snapshots"

    def _slots(self, table: str) -> list[tuple[int, Location]]:
        """Return both slots as ``(version, path)``, active slot last. Version 0 means unused."""
        slots = []
        for name in ("a", "b"):
            slot = self._root / validate_path_segment(table) / name
            marker = slot / "_serial"
            slots.append((int(marker.read_text()) if marker.exists() else 0, slot))
        return sorted(slots, key=lambda versioned_slot: versioned_slot[0])


DataRoot = Exports | Snapshots
