"""The tables that the jobs maintain, stored under a single root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from daytally.files import Location
from daytally.scratch import create_scratch_folder
from daytally.sinks.catalog import Catalog
from daytally.sinks.keyed_table import KeyedTable
from daytally.sinks.partitions import partition_name
from daytally.sinks.result_store import ResultStore
from daytally.sinks.run_log import RunLog
from daytally.sinks.table import Table

DAY_KEY = ("year_month", "day")

# Grouping columns that identify a row within one day of each summary table.
SUMMARY_GROUPS = {
    "deal_summary": (),
    "reference_summary": ("type",),
    "user_summary": ("channel",),
}

_DAY_SCHEMA = "year_month int, day int"
_REJECT_SCHEMA = "line_no bigint, value string, reason string, file string"
_ORDER_ITEM_SCHEMA = (
    "id bigint, line_no bigint, order_id bigint, fee bigint, quantity int, status int, "
    "created_on date"
)


class Warehouse:
    """Exposes each table as an attribute, backed by a folder of the same name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = root = Location(spark, str(path))

        self.deal_summary = Table(
            root / "deal_summary",
            f"{_DAY_SCHEMA}, gmv bigint, gross_order bigint, gross_item bigint, deal bigint, "
            "per_order bigint, deal_order bigint, deal_item bigint",
            partition_by=("year_month",),
        )
        self.reference_summary = Table(
            root / "reference_summary",
            f"{_DAY_SCHEMA}, type int, total bigint, registered bigint, activated bigint",
            partition_by=("year_month",),
        )
        self.user_summary = Table(
            root / "user_summary",
            f"{_DAY_SCHEMA}, channel int, total bigint, net_increase bigint",
            partition_by=("year_month",),
        )
        self.buyer_sketches = Table(
            root / "buyer_sketches",
            f"{_DAY_SCHEMA}, category string, item_rows bigint, sketch binary",
            partition_by=("year_month",),
        )
        self.current_order_items = KeyedTable(
            root / "current_order_items",
            f"{_ORDER_ITEM_SCHEMA}, export_no bigint",
            key=["id"],
            version=["export_no", "line_no"],
        )
        self.rejects = Table(
            root / "rejects",
            f"source string, rule string, {_REJECT_SCHEMA}",
            partition_by=("source", "rule"),
        )

        self.catalog = Catalog(root / "catalog")
        self.job_runs = RunLog(root / "job_runs")
        self.job_results = ResultStore(root / "job_results")
        self.job_status = KeyedTable(
            root / "job_status",
            "job_id string, run_id bigint, last_time_cost bigint, last_exec_stat int, "
            "finished_at timestamp_ntz",
            key=["job_id"],
            version=["finished_at", "run_id"],
        )

        self.ingested_order_items = Table(
            root / "ingested_order_items",
            f"{_ORDER_ITEM_SCHEMA}, file string, batch bigint",
            partition_by=("batch",),
        )
        self.stream_rejects = Table(
            root / "stream_rejects",
            f"stream string, batch bigint, source string, {_REJECT_SCHEMA}",
            partition_by=("stream", "batch"),
        )
        self.payment_totals = Table(
            root / "payment_totals",
            "hour_start timestamp_ntz, gateway string, payments bigint, taken bigint, "
            "refunded bigint, year_month int",
            partition_by=("year_month",),
        )
        self.payment_matches = Table(
            root / "payment_matches",
            "pay_id bigint, order_id bigint, buyer_id bigint, amount bigint, "
            "delay_seconds bigint, batch bigint",
            partition_by=("batch",),
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def names(self) -> list[str]:
        """List the tables that have been written to."""
        return [name for name in self.location.children() if self._is_table(name)]

    def table(self, name: str) -> DataFrame:
        """Read a table by name, filtering out expired results that have not been purged yet."""
        if not self._is_table(name):
            raise ValueError(f"the warehouse has no table {name!r}")
        table = getattr(self, name)
        return table.live() if isinstance(table, ResultStore) else table.read()

    def read_month(self, table_name: str, year_month: int) -> DataFrame:
        """Read one monthly partition of a summary table, with rows numbered latest day first."""
        if table_name not in SUMMARY_GROUPS:
            raise ValueError(f"{table_name!r} is none of {', '.join(SUMMARY_GROUPS)}")
        month_window = Window.partitionBy("year_month").orderBy(
            desc("day"), *SUMMARY_GROUPS[table_name]
        )
        month_df = getattr(self, table_name).read(
            [partition_name(year_month=year_month)]
        )
        position = row_number().over(month_window).alias("position")
        return month_df.select(position, "*").sortWithinPartitions("position")

    def _is_table(self, name: str) -> bool:
        return isinstance(
            getattr(self, name, None), (Table, KeyedTable, ResultStore, RunLog)
        )
