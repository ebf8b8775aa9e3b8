"""Run the SQL statements in :mod:`daytally.reports` against the catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally import reports
from daytally.functions.dates import day_key_values
from daytally.jobs.requests import StatementContext
from daytally.jobs.sql import run_sql
from daytally.plans import DAY_AFTER_SALE, SALE_DAY, SALE_MONTH_END, SALE_MONTH_START
from daytally.sinks.warehouse import Warehouse
from daytally.sources.tables import ParquetFolder, register_referenced_tables


def sql_rows_as_json(spark: SparkSession, data_root: str) -> DataFrame:
    """Serialise each order item's text fields and price as a JSON document."""
    return _run_report(spark, data_root, "items_as_json")


def sql_day_offset(
    spark: SparkSession, data_root: str, today: date = DAY_AFTER_SALE
) -> DataFrame:
    """Summarise orders for each of the 30 days before ``today``."""
    return _run_report(spark, data_root, "last_thirty_days", today)


def sql_month_offset(
    spark: SparkSession, data_root: str, today: date = SALE_MONTH_END
) -> DataFrame:
    """Summarise paid sales for the month of ``today`` and the previous six months."""
    return _run_report(spark, data_root, "last_seven_months", today)


def sql_table_statements(
    spark: SparkSession, data_root: str, day: date = SALE_DAY
) -> DataFrame:
    """Create a catalog table of monthly shop totals as of ``day``, then refresh and read it."""
    warehouse = Warehouse.in_scratch(spark)

    def run_statement(report: str, **args: object) -> DataFrame:
        statement = reports.statement(report)
        return StatementContext(warehouse, data_root).run(
            statement, args={"name": "shop_months", **args}
        )

    run_statement("shop_months_create", before=day)
    run_statement("shop_months_refresh", year_month=day_key_values(day)["year_month"])
    return run_statement("shop_months_read")


def sql_computed_offsets(
    spark: SparkSession, data_root: str, today: date = DAY_AFTER_SALE
) -> DataFrame:
    """Group orders by their age in weeks and months as of ``today``."""
    return _run_report(spark, data_root, "orders_by_age", today)


def sql_repeated_orders(spark: SparkSession, data_root: str) -> DataFrame:
    """Find orders resubmitted under a new id, and flag possible duplicate payments."""
    return _run_report(spark, data_root, "repeated_orders")


def sql_concurrent_job_runs(spark: SparkSession, data_root: str) -> DataFrame:
    """Count the other runs in progress when each run started."""
    return _run_report(spark, data_root, "concurrent_job_runs")


def sql_job_run_health(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarise runs, failures, stops and run time per job and day."""
    return _run_report(spark, data_root, "job_run_health")


def sql_shop_revenue(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarise paid sales for the shops that sell higher-priced items."""
    return _run_report(spark, data_root, "shop_revenue")


def sql_province_revenue(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute monthly paid revenue from active users by province."""
    return _run_report(spark, data_root, "province_revenue")


def sql_user_order_totals(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute lifetime order totals for every user."""
    return _run_report(spark, data_root, "user_order_totals")


def sql_payment_reconciliation(spark: SparkSession, data_root: str) -> DataFrame:
    """Reconcile paid orders against the payments received."""
    return _run_report(spark, data_root, "payment_reconciliation")


def sql_order_fee_reconciliation(spark: SparkSession, data_root: str) -> DataFrame:
    """Find orders whose fee differs from their item total, or that are in only one of the tables."""
    return _run_report(spark, data_root, "order_fee_reconciliation")


def sql_table_integrity(spark: SparkSession, data_root: str) -> DataFrame:
    """Count each table's orphaned rows, which reference a missing order or user."""
    return _run_report(spark, data_root, "table_integrity")


def sql_lapsed_buyers(
    spark: SparkSession, data_root: str, since: date = SALE_MONTH_START
) -> DataFrame:
    """Find active users who have paid before but have not ordered ``since`` the given date."""
    return _run_report(spark, data_root, "lapsed_buyers", since=since)


def sql_referral_first_week(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarise each invited user's purchases within seven days of the invitation."""
    return _run_report(spark, data_root, "referral_first_week")


def sql_campaign_payback(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare each invitation campaign's rewards with the revenue from the users it acquired."""
    return _run_report(spark, data_root, "campaign_payback")


def sql_orders_above_shop_average(spark: SparkSession, data_root: str) -> DataFrame:
    """Find orders that are larger than their shop's average."""
    return _run_report(spark, data_root, "orders_above_shop_average")


def sql_product_pairs(spark: SparkSession, data_root: str) -> DataFrame:
    """Find pairs of products that are paid for together in at least two orders."""
    return _run_report(spark, data_root, "product_pairs")


def sql_buyer_month_overlap(
    spark: SparkSession, data_root: str, first_day: date = SALE_MONTH_START
) -> DataFrame:
    """Report retained, churned and acquired buyers for the month that begins on ``first_day``."""
    return _run_report(spark, data_root, "buyer_month_overlap", first_day=first_day)


def sql_revenue_rollup(spark: SparkSession, data_root: str) -> DataFrame:
    """Roll up paid revenue by month, category and deal type, with subtotals."""
    return _run_report(spark, data_root, "revenue_rollup")


def sql_reference_cube(spark: SparkSession, data_root: str) -> DataFrame:
    """Aggregate invitation outcomes by every combination of type, campaign and device."""
    return _run_report(spark, data_root, "reference_cube")


def sql_order_breakdowns(spark: SparkSession, data_root: str) -> DataFrame:
    """Aggregate order outcomes per shop, per payment type and per device."""
    return _run_report(spark, data_root, "order_breakdowns")


def sql_top_products_per_shop(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each shop's three best-selling products."""
    return _run_report(spark, data_root, "top_products_per_shop")


def sql_shop_running_revenue(spark: SparkSession, data_root: str) -> DataFrame:
    """List each shop's paid items with running and trailing totals."""
    return _run_report(spark, data_root, "shop_running_revenue")


def sql_mail_domain_signups(spark: SparkSession, data_root: str) -> DataFrame:
    """Count weekly sign-ups per email domain."""
    return _run_report(spark, data_root, "mail_domain_signups")


def sql_order_extra_tags(spark: SparkSession, data_root: str) -> DataFrame:
    """Aggregate orders and fees per traffic source and order tag."""
    return _run_report(spark, data_root, "order_extra_tags")


def sql_payment_delay_percentiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute exact payment delay percentiles per gateway."""
    return _run_report(spark, data_root, "payment_delay_percentiles")


def _run_report(
    spark: SparkSession,
    data_root: str,
    report: str,
    today: date | None = None,
    **args: object
) -> DataFrame:
    statement = reports.statement(report)
    register_referenced_tables(ParquetFolder(spark, data_root), statement)
    return run_sql(spark, statement, today, args)
