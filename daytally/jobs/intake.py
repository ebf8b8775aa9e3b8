"""Read a job's inputs once and handle bad records according to the configured mode."""

from contextlib import ExitStack
from datetime import date
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from daytally.functions.dates import date_literal
from daytally.operators.export_audit import is_fatal
from daytally.scratch import cached
from daytally.sinks.partitions import partition_name
from daytally.sinks.warehouse import Warehouse
from daytally.sources.data_root import DataRoot, Exports
from daytally.sources.layouts import Layout
from daytally.sources.records import (
    get_valid_records,
    is_invalid,
    get_rejected_records,
    prune_for_cache,
)

# Quarantine rule name for records that fail layout validation.
LAYOUT_RULE = "layout"


class Mode(StrEnum):
    """How a job handles bad records."""

    QUARANTINE = "quarantine"
    """Exclude bad records and write them to the rejects table with a reason."""
    STRICT = "strict"
    """Fail before anything is written."""
    DROP = "drop"
    """Silently drop bad records. This is the cheapest mode."""


class BadInputError(ValueError):
    """Raised when a job finds bad records in strict mode."""


def quarantine(warehouse: Warehouse, rejects: dict[tuple[str, str], DataFrame]) -> None:
    """Overwrite each ``(source, rule)`` rejects partition, even if now empty, in a single write."""
    labelled_dfs = [
        df.withColumns({"source": lit(source), "rule": lit(rule)})
        for (source, rule), df in rejects.items()
    ]
    warehouse.rejects.overwrite(
        warehouse.rejects.packed(reduce(DataFrame.unionByName, labelled_dfs)),
        [partition_name(source=source, rule=rule) for source, rule in rejects],
    )


class JobInputs(ExitStack):
    """Context manager that reads and validates the inputs of one job run.

    Parsing is the expensive step, and both the metrics and the rejects depend on it. The selected
    records and the bad records are therefore cached from a single scan, as a few typed columns.
    """

    def __init__(self, root: DataRoot, warehouse: Warehouse, mode: Mode):
        super().__init__()
        self._root = root
        self._warehouse = warehouse
        self._mode = Mode(mode)
        self._rejects: dict[tuple[str, str], DataFrame] = {}

    def read(
        self,
        layout: Layout,
        day: date | None = None,
        numbered: bool = False,
        keep_text: Column | None = None,
    ) -> DataFrame:
        """Return valid records, optionally filtered to ``day``. Rejects are tracked for all dates.

        Records matching ``keep_text`` keep their raw text in ``value`` for later rejection.
        """
        needs_line_numbers = self._mode != Mode.DROP and isinstance(self._root, Exports)
        records = self._root.records(layout, numbered or needs_line_numbers)
        if day is not None:
            records = records.filter(
                is_invalid() | (col("created_on") == date_literal(day))
            )
        records = prune_for_cache(records, keep_text)
        if self._mode != Mode.DROP:
            records = self.enter_context(cached(records))
        self._fail_if_strict(layout, records.filter(is_fatal(layout, day)))
        self._rejects[self._root.source_name(layout), LAYOUT_RULE] = (
            get_rejected_records(records)
        )
        return (
            get_valid_records(records)
            if keep_text is None
            else records.filter(~is_invalid())
        )

    def reject(self, layout: Layout, rule: str, rejected_df: DataFrame) -> None:
        """Reject records that pass layout validation but violate a job-specific rule."""
        self._fail_if_strict(layout, rejected_df)
        self._rejects[self._root.source_name(layout), rule] = rejected_df

    def quarantine(self) -> None:
        """Write the rejected records. Call this after all inputs have been validated."""
        if self._mode != Mode.DROP:
            quarantine(self._warehouse, self._rejects)

    def _fail_if_strict(self, layout: Layout, fatal_df: DataFrame) -> None:
        if self._mode != Mode.STRICT:
            return
        reason_counts = sorted(fatal_df.groupBy("reason").count().collect())
        if reason_counts:
            details = ", ".join(
                f"{count} with {reason}" for reason, count in reason_counts
            )
            raise BadInputError(
                f"{self._root.source_name(layout)} has bad records: {details}"
            )
