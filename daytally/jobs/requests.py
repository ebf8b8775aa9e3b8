"""Isolated SQL requests that share only a warehouse, so each can run in a separate process.

Each request gets its own session and an empty database. Before the statement runs, the tables
and views it references are registered there from the warehouse catalog. Afterwards, anything it
created, altered or dropped is synced back to the catalog. No metastore is required.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from daytally.files import Location
from daytally.functions.sql_helpers import PREAMBLE
from daytally.jobs.sql import run_sql
from daytally.sinks.catalog import CatalogEntry, normalise_catalog_name
from daytally.sinks.run_log import format_error
from daytally.sinks.warehouse import Warehouse
from daytally.sources.data_root import Snapshots
from daytally.sources.tables import (
    ParquetFolder,
    TableFolder,
    find_referenced_names,
    register_tables,
)

_CREATE_VIEW = re.compile(
    rf"{PREAMBLE}CREATE\s+(?P<replace>OR\s+REPLACE\s+)?VIEW\s+(?P<if_new>IF\s+NOT\s+EXISTS\s+)?"
    r"(?P<name>[\w`.]+)(?P<clauses>.*)",
    re.IGNORECASE | re.DOTALL,
)
_ALTER_VIEW = re.compile(rf"{PREAMBLE}ALTER\s+VIEW\b", re.IGNORECASE)


def list_table_folders(spark: SparkSession, data_root: str | None) -> list[TableFolder]:
    """Return the Parquet and snapshot folders of ``data_root``, or an empty list if it is unset."""
    return (
        [ParquetFolder(spark, data_root), Snapshots(spark, data_root)]
        if data_root
        else []
    )


class StatementContext:
    """Execution context for one statement. Its session inherits the warehouse session's config.

    Names resolve first to catalog tables and views, then to data root tables, and finally to the
    tables that the jobs maintain. If the session has a metastore, its tables remain accessible
    and ``CREATE TABLE`` is delegated to it.
    """

    def __init__(self, warehouse: Warehouse, data_root: str | None = None):
        self.spark = warehouse.spark.newSession()
        defaults = self.spark.conf.getAll
        for key, value in warehouse.spark.conf.getAll.items():
            if (
                key not in defaults
                or defaults[key] != value
                and self.spark.conf.isModifiable(key)
            ):
                self.spark.conf.set(key, value)
        self.warehouse = Warehouse(self.spark, warehouse.location.path)
        self._folders = [self.warehouse, *list_table_folders(self.spark, data_root)]
        self._catalog = self.warehouse.catalog
        self._has_metastore = defaults.get("spark.sql.catalogImplementation") == "hive"
        self._entered: dict[str, CatalogEntry | None] = {}

    def run(
        self,
        statement: str,
        today: date | None = None,
        args: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """The rows of ``statement``; see :func:`daytally.jobs.sql.run_sql`."""
        with self.running(statement, today, args) as sql_text:
            return run_sql(self.spark, sql_text, today, args)

    @contextmanager
    def running(
        self,
        statement: str,
        today: date | None = None,
        args: Mapping[str, object] | None = None,
    ) -> Iterator[str]:
        """Yield the SQL to run in ``self.spark``, then sync catalog changes. Single use only."""
        if _ALTER_VIEW.match(statement):
            raise ValueError("a lasting view is changed by CREATE OR REPLACE VIEW")
        if not self._has_metastore:
            self._use_new_database()
        self._enter_mentioned(
            " ".join([statement, *map(str, (args or {}).values())]), today
        )
        if view_match := _CREATE_VIEW.match(statement):
            yield self._keep_view(view_match, today)
            return
        tables_before = self._tables()
        yield statement
        tables_after = self._tables()
        for name, definition in tables_after.items():
            if definition != tables_before.get(name):
                self._catalog.put(name, definition)
        for name, definition in self._entered.items():
            if definition and not self.spark.catalog.tableExists(name):
                self._catalog.put(name, None)

    def _use_new_database(self) -> None:
        """Switch to a per-request database whose folder is created only if it gets new tables."""
        name = f"request_{uuid.uuid4().hex}"
        folder = self._catalog.location
        self.spark.sql(f"CREATE DATABASE {name} LOCATION ?", [unquote(folder.uri())])
        self.spark.sql(
            f"ALTER DATABASE {name} SET LOCATION ?", [unquote((folder / name).uri())]
        )
        self.spark.catalog.setCurrentDatabase(name)

    def _enter_mentioned(self, sql_text: str, today: date | None) -> None:
        for name in find_referenced_names(self._catalog.names(), sql_text):
            if name not in self._entered:
                self._entered[name] = self._catalog.get(name)
                if self._entered[name]:
                    self._enter(name, self._entered[name], today)
        for folder in self._folders:
            names = find_referenced_names(folder.names(), sql_text)
            register_tables(
                folder, (n for n in names if not self._entered.get(n.lower()))
            )

    def _enter(self, name: str, definition: CatalogEntry, today: date | None) -> None:
        if definition.folder is None:
            self._enter_mentioned(definition.clauses, today)
            self._enter_view(name, definition, today)
        elif self._has_metastore:
            self.spark.read.parquet(unquote(definition.folder)).createOrReplaceTempView(
                name
            )
        else:
            ddl = f"CREATE TABLE `{name}` {definition.clauses} LOCATION :folder"
            self.spark.sql(ddl, {"folder": unquote(definition.folder)})
            if "\nPARTITIONED BY" in definition.clauses:
                self.spark.catalog.recoverPartitions(name)

    def _enter_view(
        self, name: str, definition: CatalogEntry, today: date | None
    ) -> None:
        """Register a view. One with missing tables fails on read but can be replaced or dropped."""
        try:
            run_sql(self.spark, _temp_view_ddl(name, definition), today)
        except AnalysisException as error:
            error_expr = raise_error(f"view {name} is broken: {format_error(error)}")
            self.spark.range(1).filter(
                error_expr.cast("boolean")
            ).createOrReplaceTempView(name)

    def _keep_view(self, view_match: re.Match, today: date | None) -> str:
        """Persist a view as SQL text, so it reflects reloads and each later request's ``today``.

        Spark's permanent views cannot reference the SQL helpers or the data root's tables.
        """
        name = normalise_catalog_name(view_match["name"].strip("`"))
        existing = self._entered.get(name)
        definition = CatalogEntry(view_match["clauses"])
        if existing and view_match["if_new"]:
            return _temp_view_ddl(name, definition)
        if existing and (existing.folder or not view_match["replace"]):
            raise ValueError(f"{name} exists already")
        run_sql(self.spark, _temp_view_ddl(name, definition), today)
        self._catalog.put(name, definition)
        return _temp_view_ddl(name, definition)

    def _tables(self) -> dict[str, CatalogEntry]:
        """Return the definition of each table in the request's database."""
        tables = [] if self._has_metastore else self.spark.sql("SHOW TABLES").collect()
        return {
            t.tableName: self._definition(t.tableName)
            for t in tables
            if not t.isTemporary
        }

    def _definition(self, table: str) -> CatalogEntry:
        (ddl,) = self.spark.sql(f"SHOW CREATE TABLE `{table}`").first()
        (metadata,) = self.spark.sql(f"DESCRIBE EXTENDED `{table}` AS JSON").first()
        clauses = re.sub(r"\ACREATE TABLE \S+|\nLOCATION '.*'", "", ddl)
        return CatalogEntry(
            clauses, Location(self.spark, json.loads(metadata)["location"]).uri()
        )


def _temp_view_ddl(view: str, definition: CatalogEntry) -> str:
    return f"CREATE OR REPLACE TEMPORARY VIEW `{view}` {definition.clauses}"
