"""Copy tables to a data root, and read, validate and repair text exports."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size

from daytally.functions.delimited import (
    EscapeMode,
    is_complete_record,
    split_fields,
    cast_field,
)
from daytally.jobs import loading, transfer
from daytally.operators import export_audit
from daytally.operators.rejoin import rejoin_records
from daytally.parallel import run_in_parallel
from daytally.plans import SALE_DAY
from daytally.scratch import saved, create_scratch_folder
from daytally.sinks.warehouse import Warehouse
from daytally.sources import layouts
from daytally.sources.data_root import Exports, Snapshots
from daytally.sources.lines import read_text
from daytally.sources.tables import ParquetFolder

SOURCE_TABLES = (
    "order_pays",
    "order_items",
    "register_refs",
    "shop_users",
    "user_profiles",
)

# Each table has its own range of line numbers, so that all of them can be rejoined together.
_LINE_NUMBERS_PER_TABLE = 2**63 // len(SOURCE_TABLES)
# Broadcasting this many fragment line numbers takes a few megabytes. Above that, rejoin per table.
_LINES_TO_REJOIN_TOGETHER = 100_000


def table_export_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Export the source tables as text, and read every ``record`` back from the written files.

    Only fragments of multiline records are materialised and rejoined; other lines pass through.
    """
    target = Exports(spark, create_scratch_folder(spark, "data_root").path)
    paths_by_table = transfer.copy_tables(
        ParquetFolder(spark, data_root), SOURCE_TABLES, target
    )

    def read_export(table: str) -> DataFrame:
        schema = ParquetFolder(spark, data_root).table(table).schema
        return read_text(spark, paths_by_table[table], numbered=True).select(
            lit(table).alias("source"),
            (
                col("line_no") + SOURCE_TABLES.index(table) * _LINE_NUMBERS_PER_TABLE
            ).alias("line_no"),
            "line",
            is_complete_record(col("line"), schema).alias("whole"),
        )

    lines = reduce(DataFrame.union, run_in_parallel(spark, read_export, paths_by_table))
    fragments = saved(lines.filter("NOT whole").drop("whole"), "cut_lines")
    batches = [fragments]
    if fragments.count() > _LINES_TO_REJOIN_TOGETHER:
        batches = [fragments.filter(col("source") == table) for table in paths_by_table]
    rejoined = reduce(DataFrame.union, run_in_parallel(spark, rejoin_records, batches))
    columns = ["source", col("line").alias("record")]
    return lines.filter("whole").select(columns).union(rejoined.select(columns))


def table_snapshot_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Snapshot the source tables, and profile every column of the copies."""
    target = Snapshots(spark, create_scratch_folder(spark, "data_root").path)
    transfer.copy_tables(ParquetFolder(spark, data_root), SOURCE_TABLES, target)
    return transfer.profile_columns(target, SOURCE_TABLES)


def export_load_order_items(spark: SparkSession, data_root: str) -> DataFrame:
    """Load the order item export into the catalog table ``exported_order_items``."""
    layout = layouts.ORDER_ITEMS.plus(
        layouts.ITEM_BUYER,
        layouts.ITEM_SHOP,
        layouts.ITEM_PRODUCT_NAME,
        layouts.ITEM_BUYER_NOTE,
    )
    exports = Exports(spark, data_root)
    warehouse = Warehouse.in_scratch(spark)
    return loading.load_catalog_table(
        exports, warehouse, layout, "exported_order_items"
    )


def export_keyed_upsert(
    spark: SparkSession, data_root: str, loads: int = 2
) -> DataFrame:
    """Upsert the export into the keyed order item table in ``loads`` batches and return the table."""
    return loading.upsert_order_items(
        Exports(spark, data_root), Warehouse.in_scratch(spark), loads
    )


def export_fields_unescaped(spark: SparkSession, data_root: str) -> DataFrame:
    """Split every profile line into unescaped fields."""
    lines = Exports(spark, data_root).lines(layouts.PROFILES, numbered=True)
    return export_audit.split_line_fields(lines)


def export_fields_commas_dropped(spark: SparkSession, data_root: str) -> DataFrame:
    """Split every user line into fields, dropping escaped commas."""
    lines = Exports(spark, data_root).lines(layouts.USERS, numbered=True)
    return export_audit.split_line_fields(lines, EscapeMode.DROP)


def export_plain_split_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Measure the error in each day's sales when the export is parsed without handling escapes."""
    return export_audit.audit_naive_split(
        Exports(spark, data_root).lines(layouts.ORDER_ITEMS)
    )


def export_late_lines(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarise each day's late-arriving items, which were exported after the day had closed."""
    items = Exports(spark, data_root).good_records(layouts.ORDER_ITEMS, numbered=True)
    projected_items = items.select("line_no", "created_on", "fee", "status")
    return export_audit.summarise_late_arrivals(saved(projected_items, "items"))


def export_resent_changes(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarise the status changes of re-sent order items and the amounts affected."""
    items = Exports(spark, data_root).good_records(layouts.ORDER_ITEMS, numbered=True)
    return export_audit.summarise_resent_items(items)


def export_rejects(spark: SparkSession, data_root: str) -> DataFrame:
    """Quarantine the malformed lines of the four exports and return them with their reasons."""
    rejects = loading.quarantine_exports(
        Exports(spark, data_root), Warehouse.in_scratch(spark)
    )
    return rejects.drop("file")


def export_strict_check(
    spark: SparkSession, data_root: str, sum_for: date = SALE_DAY
) -> DataFrame:
    """Check whether each export passes validation for a strict summary of ``sum_for``."""
    return loading.check_exports(Exports(spark, data_root), sum_for)


def export_rejoin_records(spark: SparkSession, data_root: str) -> DataFrame:
    """Read the profile export's records, rejoining those split by newlines in ``bio``."""
    records = rejoin_records(
        Exports(spark, data_root).lines(layouts.PROFILES, numbered=True)
    )
    return records.withColumn("fields", split_fields(col("line"))).select(
        col("line_no").alias("first_line_no"),
        "line_count",
        size("fields").alias("field_count"),
        cast_field(get("fields", 1), "bigint").alias("user_id"),
        cast_field(get("fields", 14), "int").alias("channel"),
        get("fields", 12).alias("bio"),
    )
