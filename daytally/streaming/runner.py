"""Helpers for starting and awaiting streaming queries and writing their micro-batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from daytally.files import Location
from daytally.parallel import run_in_parallel
from daytally.sinks.table import Table
from daytally.sinks.warehouse import Warehouse

# State grows with orders and payments, so use RocksDB to keep it on executor disks, not the heap.
# Checkpoint only each batch's changes, and disable row count tracking to avoid a lookup per key.
# Values already set on the session take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_stream_state_folder(warehouse: Warehouse, stream_name: str) -> Location:
    """Return the folder that holds a streaming query's checkpoint and any additional state."""
    return warehouse.location / "_streams" / stream_name


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, such as "1 minute".

    If ``every`` is None, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _use_state_store_settings(stream_df.sparkSession):
        return writer.start(
            checkpointLocation=(
                get_stream_state_folder(warehouse, stream_name) / "checkpoint"
            ).path
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def write_in_parallel(warehouse: Warehouse, *writes: Callable[[], None]) -> None:
    """Run a micro-batch's writes to different tables concurrently."""
    run_in_parallel(warehouse.spark, call, writes)


def store_batch(table: Table, df: DataFrame, **partition: object) -> None:
    """Write a micro-batch to its own partition, overwriting it so that retries are idempotent."""
    partition_columns = {column: lit(value) for column, value in partition.items()}
    table.replace_where(df.withColumns(partition_columns), **partition)


def quarantine_batch(
    warehouse: Warehouse,
    stream_name: str,
    batch_id: int,
    rejects_by_source: Mapping[str, DataFrame],
) -> None:
    """Write a micro-batch's rejected records to the quarantine table, tagged by source."""
    tagged_dfs = (
        df.withColumn("source", lit(name)) for name, df in rejects_by_source.items()
    )
    rejects = reduce(DataFrame.unionByName, tagged_dfs).hint("rebalance")
    store_batch(warehouse.stream_rejects, rejects, stream=stream_name, batch=batch_id)


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that the session has not already set.

    A query copies the session config when it starts, so they can be unset afterwards.
    """
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
