"""Load exports into typed tables and validate them before downstream jobs run."""

import time
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daytally.functions.dates import summary_date
from daytally.jobs.intake import LAYOUT_RULE, JobInputs, Mode, quarantine
from daytally.operators.export_audit import check_strict_mode
from daytally.sinks.warehouse import Warehouse
from daytally.sources.data_root import Exports
from daytally.sources.layouts import ORDER_ITEMS, SUMMARY_INPUTS, Layout
from daytally.sources.records import get_rejected_records


def load_catalog_table(
    root: Exports,
    warehouse: Warehouse,
    layout: Layout,
    name: str,
    mode: Mode = Mode.QUARANTINE,
) -> DataFrame:
    """Load the export's valid records into the warehouse catalog as table ``name``.

    An existing table is replaced only after the write completes. The table can be queried by
    name immediately in the caller's session, and by every later request on this warehouse.
    """
    with JobInputs(root, warehouse, mode) as inputs:
        valid_df = inputs.read(layout, numbered=True)
        inputs.quarantine()
        warehouse.catalog.replace_table(name, valid_df).createOrReplaceTempView(name)
    return root.spark.table(name)


def upsert_order_items(
    root: Exports,
    warehouse: Warehouse,
    loads: int = 1,
    mode: Mode = Mode.QUARANTINE,
    export_no: int | None = None,
) -> DataFrame:
    """Upsert valid records into the order item table, keeping the latest record for each id.

    The export is split by line number into ``loads`` batches, each committed separately. Line
    numbers restart in every export, so across exports the higher ``export_no`` takes precedence.
    It defaults to the current time; pass it explicitly when applying exports out of order.
    """
    if loads < 1:
        raise ValueError(f"loads must be at least 1, but is {loads}")
    export_no = time.time_ns() if export_no is None else export_no
    table = warehouse.current_order_items
    with JobInputs(root, warehouse, mode) as inputs:
        items_df = inputs.read(ORDER_ITEMS, numbered=True).withColumn(
            "export_no", lit(export_no)
        )
        inputs.quarantine()
        first_line, last_line = items_df.agg(F.min("line_no"), F.max("line_no")).first()
        if first_line is not None:
            batch_size = (last_line - first_line) // loads + 1
            for start in range(first_line, last_line + 1, batch_size):
                end = min(start + batch_size - 1, last_line)
                table.upsert(items_df.filter(col("line_no").between(start, end)))
    return table.read().drop("export_no")


def quarantine_exports(
    root: Exports, warehouse: Warehouse, layouts: Sequence[Layout] = SUMMARY_INPUTS
) -> DataFrame:
    """Quarantine all malformed records in the exports, replacing those found previously."""
    rejects = {
        (layout.export, LAYOUT_RULE): get_rejected_records(
            root.records(layout, numbered=True)
        )
        for layout in layouts
    }
    quarantine(warehouse, rejects)
    source_filter = col("source").isin([layout.export for layout in layouts])
    return (
        warehouse.rejects.read()
        .filter(source_filter & (col("rule") == LAYOUT_RULE))
        .drop("rule")
    )


def check_exports(
    root: Exports,
    sum_for: date | str | None = None,
    layouts: Sequence[Layout] = SUMMARY_INPUTS,
) -> DataFrame:
    """Report which exports would fail a strict-mode daily summary, without writing or raising."""
    day = summary_date(root.spark, sum_for)
    reports = (
        check_strict_mode(root.records(layout, numbered=True), layout, day)
        for layout in layouts
    )
    return reduce(DataFrame.union, reports)
