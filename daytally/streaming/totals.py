"""Accumulate running totals across micro-batches and upsert them into a warehouse table."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, struct, when

from daytally.functions.numbers import sum_or_zero
from daytally.sinks.partitions import partition_name
from daytally.sinks.table import Table
from daytally.sinks.warehouse import Warehouse
from daytally.streaming.runner import store_batch, get_stream_state_folder

_FOREIGN_ROWS_MESSAGE = (
    "{} holds figures that did not come from this stream, which would replace them by its own "
    "partial ones; deliver the whole history to the stream and start it with take_over"
)


class ForeignRowsError(RuntimeError):
    """Raised when a stream is started on a table that another job has populated."""


class RunningTotals:
    """Running totals of ``metrics``, grouped by the columns in the DDL string ``group_schema``.

    Micro-batches alternate between two state partitions (slots), so a batch replayed after a
    restart begins from the same totals. Groups are days or hours, so each slot stays small
    regardless of input volume.

    The totals cover only data that this stream has processed. Unless ``take_over`` is set, the
    stream therefore refuses to start on a table populated by another job, and fails rather than
    overwrite a row that was modified externally.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        key: Sequence[str],
        group_schema: str,
        metrics: Sequence[str],
        take_over: bool = False,
    ):
        self._table: Table = getattr(warehouse, table_name)
        self._key = key
        self._figures = metrics
        self._take_over = take_over
        self._refusal = _FOREIGN_ROWS_MESSAGE.format(table_name)
        state_schema = ", ".join(
            [group_schema, *(f"{name} bigint" for name in metrics), "slot int"]
        )
        self._slots = Table(
            get_stream_state_folder(warehouse, table_name) / "totals",
            state_schema,
            ("slot",),
        )
        requires_empty_table = not take_over and not self._slots.partitions()
        if (
            requires_empty_table
            and self._table.partitions()
            and not self._table.read().isEmpty()
        ):
            raise ForeignRowsError(self._refusal)

    def add(
        self,
        increments: DataFrame,
        batch_id: int,
        to_table_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Add a micro-batch's ``increments`` to the totals and upsert the changed rows.

        ``to_table_rows`` converts totals to target table rows. Metrics missing from ``increments``
        count as 0.
        """
        previous_totals = self._after(batch_id - 1)
        group_columns = previous_totals.drop(*self._figures).columns
        combined = previous_totals.unionByName(increments, allowMissingColumns=True)
        new_totals = combined.groupBy(group_columns).agg(
            *(sum_or_zero(name).alias(name) for name in self._figures)
        )
        store_batch(self._slots, new_totals, slot=batch_id % 2)
        changes = self._changes(
            to_table_rows(previous_totals), to_table_rows(self._after(batch_id))
        )
        self._table.upsert(changes, self._key)

    def _after(self, batch_id: int) -> DataFrame:
        return self._slots.read([partition_name(slot=batch_id % 2)]).drop("slot")

    def _changes(self, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        versions = {"old": old_rows, "new": new_rows, "stored": self._table.read()}
        values = struct(*versions["stored"].drop(*self._key).columns).alias("values")
        tagged_dfs = (
            df.select(*self._key, lit(name).alias("version"), values)
            for name, df in versions.items()
        )
        old, new, stored = (
            F.max(when(col("version") == name, col("values"))) for name in versions
        )
        can_overwrite = (
            lit(self._take_over) | stored.isNull() | (stored == old) | (stored == new)
        )
        upsert_values = when(can_overwrite, new).otherwise(raise_error(self._refusal))
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy(*self._key)
            .agg(when(~new.eqNullSafe(old), upsert_values).alias("written"))
            .filter(col("written").isNotNull())
            .select(*self._key, "written.*")
        )
