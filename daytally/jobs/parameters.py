"""Parse a request's string parameters into typed job arguments."""

import json
from collections.abc import Callable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from daytally.functions.delimited import EscapeMode
from daytally.sinks.warehouse import Warehouse
from daytally.sources.data_root import DataRoot, Exports, Snapshots
from daytally.sources.layouts import Field, Layout
from daytally.sources.tables import Database, ParquetFolder, TableSource


class RequestError(ValueError):
    """A request names an unknown job, or has a missing, malformed or unknown parameter."""


class Parameters:
    """Parses parameters and tracks which were read, so misspelt ones are rejected, not ignored."""

    def __init__(
        self, spark: SparkSession, raw_params: Mapping[str, str], now: datetime
    ):
        self.spark = spark
        self.now = now
        self._texts = raw_params
        self._unread = set(raw_params)

    def required(self, name: str, converter: Callable[[str], Any] = str) -> Any:
        if name not in self._texts:
            raise RequestError(f"parameter {name} is missing")
        self._unread.discard(name)
        try:
            return converter(self._texts[name])
        except ValueError as error:
            raise RequestError(f"parameter {name}: {error}") from error

    def optional(self, **converters: Callable[[str], Any]) -> dict[str, Any]:
        """Parse the named parameters, omitting absent ones so that the job's defaults apply."""
        provided = (name for name in converters if name in self._texts)
        return {name: self.required(name, converters[name]) for name in provided}

    def refuse_unread(self) -> None:
        if self._unread:
            raise RequestError(f"unknown parameters: {', '.join(sorted(self._unread))}")

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.required("warehouse"))

    def exports(self) -> Exports:
        options = self.optional(escapes=EscapeMode, rejoin=boolean, file_names=pairs)
        return Exports(self.spark, self.required("data_root"), **options)

    def snapshots(self) -> Snapshots:
        return Snapshots(self.spark, self.required("data_root"))

    def data_root(self) -> DataRoot:
        """Return the data root's snapshots if ``typed=true``, otherwise its exports."""
        return (
            self.snapshots()
            if self.optional(typed=boolean).get("typed")
            else self.exports()
        )

    def source(self) -> TableSource:
        """Resolve ``source``: ``catalog``, ``warehouse``, a folder of Parquet tables or a JDBC URL.

        Database credentials are read from ``login_file``, a JSON object of JDBC options, to keep
        them out of the process list and scheduler logs.
        """
        source = self.required("source")
        if source.startswith("jdbc:"):
            credentials = self.optional(
                login_file=lambda path: json.loads(Path(path).read_text())
            )
            options = credentials.get("login_file", {})
            return Database(
                self.spark, source, options, **self.optional(connections=count)
            )
        if source == "warehouse":
            return self.warehouse()
        return self.spark if source == "catalog" else ParquetFolder(self.spark, source)

    def layout(self) -> Layout:
        """Build the layout of ``table`` from ``fields``, e.g. ``id:0:bigint,note:5:string?``."""
        table = self.required("table")
        fields = self.required(
            "fields", lambda text: tuple(map(_parse_field_spec, names(text)))
        )
        return Layout(table, table, fields)


def boolean(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text == "true"


def count(text: str) -> int:
    if int(text) < 0:
        raise ValueError(f"{text} is negative")
    return int(text)


def names(text: str) -> list[str]:
    """Parse a comma-separated list such as ``a,b``."""
    return text.split(",")


def pairs(text: str) -> dict[str, str]:
    """Parse key-value pairs such as ``a:1,b:2``."""
    return dict(pair.split(":", 1) for pair in names(text))


def _parse_field_spec(text: str) -> Field:
    name, position, data_type = text.removesuffix("?").split(":")
    return Field(name, int(position), data_type, required=not text.endswith("?"))
