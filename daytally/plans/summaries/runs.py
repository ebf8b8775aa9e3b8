"""The three daily summaries over a data root's exports, and related breakdowns of their metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.functions.dates import day_key_values
from daytally.jobs import summaries
from daytally.jobs.dispatch import run_job
from daytally.jobs.intake import JobInputs, Mode
from daytally.jobs.nightly import read_daily_metrics
from daytally.operators import deals, job_log, overview, summary_audit, users
from daytally.operators.latest import earliest_per_key
from daytally.operators.users import ProfileJoinKey
from daytally.plans import SALE_DAY, SALE_MONTH_END
from daytally.scratch import saved, create_scratch_folder
from daytally.sinks.warehouse import DAY_KEY, Warehouse
from daytally.sources.data_root import Exports
from daytally.sources.layouts import (
    INVITATIONS,
    ITEM_BUYER,
    ITEM_SHOP,
    ORDER_ITEMS,
    PROFILES,
    USERS,
)
from daytally.sources.tables import ParquetFolder


def deal_summary_job(
    spark: SparkSession, data_root: str, sum_for: date = SALE_DAY
) -> DataFrame:
    """Return one day's gross and paid sales, as stored in the deal summary table."""
    return summaries.summarise_deals(
        *_create_exports_and_warehouse(spark, data_root), sum_for
    )


def reference_summary_job(
    spark: SparkSession, data_root: str, sum_for: date = SALE_DAY
) -> DataFrame:
    """Return one day's invitation counts by type, as stored in the reference summary table."""
    return summaries.summarise_references(
        *_create_exports_and_warehouse(spark, data_root), sum_for
    )


def user_summary_job(
    spark: SparkSession, data_root: str, sum_for: date = SALE_DAY
) -> DataFrame:
    """Return one day's stored user summary, joining users and profiles on their ``id`` columns."""
    return summaries.summarise_users(
        *_create_exports_and_warehouse(spark, data_root),
        sum_for,
        match=ProfileJoinKey.PROFILE_ID
    )


def user_summary_by_user_id(
    spark: SparkSession, data_root: str, sum_for: date = SALE_DAY
) -> DataFrame:
    """Return one day's stored user summary, joining profiles to users on ``user_id``."""
    return summaries.summarise_users(
        *_create_exports_and_warehouse(spark, data_root),
        sum_for,
        match=ProfileJoinKey.USER_ID
    )


def nightly_summary_run(
    spark: SparkSession, data_root: str, sum_for: date = SALE_DAY
) -> DataFrame:
    """Run the nightly job with ``data_root`` as the source database and return its metrics."""
    warehouse = Warehouse.in_scratch(spark)
    parameters = {
        "source": str(data_root),
        "data_root": create_scratch_folder(spark, "data_root").path,
        "warehouse": warehouse.location.path,
        "sum_for": sum_for.isoformat(),
    }
    run_job(spark, "nightly", parameters)
    return read_daily_metrics(warehouse, sum_for)


def deal_summary_backfill(spark: SparkSession, data_root: str) -> DataFrame:
    """Backfill the deal summary table for every day in the export's history."""
    return summaries.backfill_deals(*_create_exports_and_warehouse(spark, data_root))


def reference_summary_backfill(spark: SparkSession, data_root: str) -> DataFrame:
    """Backfill the reference summary table for every day and type."""
    return summaries.backfill_references(
        *_create_exports_and_warehouse(spark, data_root)
    )


def user_summary_backfill(spark: SparkSession, data_root: str) -> DataFrame:
    """Backfill the user summary table for every day and channel."""
    return summaries.backfill_users(*_create_exports_and_warehouse(spark, data_root))


def deal_summary_requested_days(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the deal summary for every day requested in the run log."""
    runs_df = ParquetFolder(spark, data_root).table("job_runs")
    return summaries.process_deal_requests(
        runs_df, *_create_exports_and_warehouse(spark, data_root)
    )


def deal_summary_late_restate(spark: SparkSession, data_root: str) -> DataFrame:
    """Store deal summaries from each item's earliest version, then restate from its latest."""
    exports, warehouse = _create_exports_and_warehouse(spark, data_root)
    with JobInputs(exports, warehouse, Mode.QUARANTINE) as inputs:
        items_df = inputs.read(ORDER_ITEMS, numbered=True)
        inputs.quarantine()
        earliest_items_df = earliest_per_key(items_df, ["id"], ["line_no"])
        warehouse.deal_summary.upsert(
            deals.summarise_by_day(earliest_items_df), DAY_KEY
        )
        return summaries.restate_deals_from_items(items_df, warehouse)


def reference_summary_month_read(
    spark: SparkSession, data_root: str, month: date = SALE_DAY
) -> DataFrame:
    """Backfill the reference summary table and return one month, latest day first."""
    exports, warehouse = _create_exports_and_warehouse(spark, data_root)
    summaries.backfill_references(exports, warehouse)
    return warehouse.read_month(
        "reference_summary", day_key_values(month)["year_month"]
    )


def deal_summary_monthly(spark: SparkSession, data_root: str) -> DataFrame:
    """Return monthly deal summaries with the month-over-month change."""
    return deals.summarise_by_month(Exports(spark, data_root).good_records(ORDER_ITEMS))


def deal_summary_by_shop(spark: SparkSession, data_root: str) -> DataFrame:
    """Return daily deal summaries by shop."""
    items_df = Exports(spark, data_root).good_records(ORDER_ITEMS.plus(ITEM_SHOP))
    return deals.summarise_by_day(items_df, "shop_id")


def deal_summary_by_channel(spark: SparkSession, data_root: str) -> DataFrame:
    """Return daily deal summaries by the buyer's sign-up channel."""
    exports = Exports(spark, data_root)
    items_df = saved(exports.good_records(ORDER_ITEMS.plus(ITEM_BUYER)), "items")
    return deals.summarise_by_channel(
        items_df, exports.good_records(PROFILES, numbered=True)
    )


def deal_summary_trailing_week(spark: SparkSession, data_root: str) -> DataFrame:
    """Return paid fee, orders and buyers over a trailing seven-day window for each day."""
    return deals.compute_rolling_metrics(
        Exports(spark, data_root).good_records(ORDER_ITEMS.plus(ITEM_BUYER))
    )


def active_user_channels(spark: SparkSession, data_root: str) -> DataFrame:
    """Join active users to their profiles and channels, including unknown channel codes."""
    exports = Exports(spark, data_root)
    users_df = saved(exports.good_records(USERS, numbered=True), "users")
    profiles_df = saved(exports.good_records(PROFILES, numbered=True), "profiles")
    return users.join_user_channels(users_df, profiles_df)


def daily_overview(spark: SparkSession, data_root: str) -> DataFrame:
    """Combine the deal, invitation and user growth metrics for each day."""
    read = Exports(spark, data_root).good_records
    signups_df = users.count_signups(
        read(USERS), users.count_profiles_by_channel(read(PROFILES))
    )
    return overview.build_daily_overview(
        read(ORDER_ITEMS), read(INVITATIONS), signups_df
    )


def deal_summary_bridge(spark: SparkSession, data_root: str) -> DataFrame:
    """Break down daily GMV into unpaid, cancelled, timed-out, returned and retained sales."""
    return summary_audit.reconcile_gmv_to_deal(
        Exports(spark, data_root).good_records(ORDER_ITEMS)
    )


def deal_summary_anomalies(
    spark: SparkSession, data_root: str, as_of: date = SALE_MONTH_END
) -> DataFrame:
    """Classify each day up to ``as_of`` as missing, duplicated, a spike, a drop or normal."""
    return summary_audit.detect_daily_anomalies(
        Exports(spark, data_root).good_records(ORDER_ITEMS), as_of
    )


def user_summary_match_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare user totals when profiles are joined on user id versus profile id."""
    read = Exports(spark, data_root).good_records
    return summary_audit.compare_profile_join_keys(read(USERS), read(PROFILES))


def summary_run_gaps(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the days for which a summary job has no successful run in the run log."""
    return job_log.find_summary_gaps(ParquetFolder(spark, data_root).table("job_runs"))


def _create_exports_and_warehouse(
    spark: SparkSession, data_root: str
) -> tuple[Exports, Warehouse]:
    return Exports(spark, data_root), Warehouse.in_scratch(spark)
