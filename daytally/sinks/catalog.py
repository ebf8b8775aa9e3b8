"""The definitions of a warehouse's own tables and views, kept as small files beside their data."""

import json
import re
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame

from daytally.files import Location


@dataclass(frozen=True)
class CatalogEntry:
    """``clauses`` are what follows the name in a ``CREATE`` statement. A view has no folder."""

    clauses: str
    folder: str | None = None


class Catalog:
    """Each change of a name adds a numbered file, which appears whole, and the last one holds.

    So a change that fails leaves the earlier definition in force. A name takes one writer at a
    time. :mod:`daytally.jobs.requests` makes the definitions known to SQL.
    """

    def __init__(self, location: Location):
        self.location = location

    def names(self) -> list[str]:
        """Every name that has been defined, though it may have been dropped since."""
        return (self.location / "_definitions").children()

    def get(self, name: str) -> CatalogEntry | None:
        history, serial = self._history(name)
        fields = serial and json.loads((history / str(serial)).read_text())
        return CatalogEntry(**fields) if fields else None

    def put(self, name: str, definition: CatalogEntry | None) -> None:
        """Define a name anew, or with None drop it. A dropped table's files stay where they are."""
        history, serial = self._history(name)
        (history / str(serial + 1)).create(
            json.dumps(definition and asdict(definition))
        )

    def replace_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a slot that no table is using, then make them the table ``name``."""
        in_use = {known.folder for other in self.names() if (known := self.get(other))}
        slots = (
            self.location / "loads" / normalise_catalog_name(name) / str(slot)
            for slot in count()
        )
        spare = next(slot for slot in slots if slot.uri() not in in_use)
        rows.write.parquet(spare.path, "overwrite")
        schema = rows.schema.toNullable()
        self.put(name, CatalogEntry(f"({schema.toDDL()}) USING parquet", spare.uri()))
        return rows.sparkSession.read.schema(schema).parquet(spare.path)

    def _history(self, name: str) -> tuple[Location, int]:
        history = self.location / "_definitions" / normalise_catalog_name(name)
        return history, max(
            (int(file) for file in history.children() if file.isdigit()), default=0
        )


def normalise_catalog_name(name: str) -> str:
    """SQL ignores the case of a name, and allows only letters, digits and underscores in it."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} cannot be the name of a table or view")
    return name.lower()
