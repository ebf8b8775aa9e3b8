"""Streaming ingestion of export lines into a typed table and run records into the status table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daytally.operators.job_log import get_latest_status
from daytally.scratch import cached
from daytally.sinks.warehouse import Warehouse
from daytally.sources.layouts import ORDER_ITEMS
from daytally.sources.lines import number_batch_lines
from daytally.sources.records import (
    get_valid_records,
    add_source_location,
    parse_lines,
    get_rejected_records,
    prune_for_cache,
)
from daytally.streaming.runner import quarantine_batch, start, store_batch

# Read schema for incoming run records.
RUN_SCHEMA = (
    "run_id bigint, job_id string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "error_text string"
)


def start_order_item_ingest(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Write each incoming line exactly once, to either the typed table or the quarantine table.

    In both tables, lines read from text include their ``file`` and 1-based ``line_no`` within it.
    """
    stream_name = "order_item_ingest"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            records = add_source_location(number_batch_lines(batch_df))
            store_batch(
                warehouse.ingested_order_items,
                get_valid_records(records),
                batch=batch_id,
            )
            quarantine_batch(
                warehouse,
                stream_name,
                batch_id,
                {ORDER_ITEMS.export: get_rejected_records(records)},
            )

    return [
        start(
            prune_for_cache(parse_lines(lines, ORDER_ITEMS)),
            warehouse,
            stream_name,
            write_batch,
            every,
        )
    ]


def start_job_status(
    runs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert job statuses from run records that may be late, duplicated or out of order.

    The table itself keeps the latest run of each job, so the query is stateless.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.job_status.upsert(get_latest_status(batch_df))

    return [start(runs, warehouse, "job_status", write_batch, every)]
