"""Deal, reference and user summary jobs, for a single day or as a full backfill.

Each job overwrites only the days it computed, so reruns are idempotent, even after an
interruption. ``sum_for`` is a date or a ``yyyy-MM-dd`` string and defaults to yesterday.
Each job returns the rows it wrote, read back from the table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from daytally.functions.codes import channel_from_code
from daytally.functions.dates import day_key_values, day_key_columns, summary_date
from daytally.jobs.intake import JobInputs, Mode, quarantine
from daytally.operators import deals, invitations, users
from daytally.operators.job_log import DEAL_SUMMARY_PATH, get_summary_requests
from daytally.operators.latest import latest_per_key
from daytally.operators.users import ProfileJoinKey
from daytally.scratch import saved
from daytally.sinks.table import Table, having
from daytally.sinks.warehouse import DAY_KEY, Warehouse
from daytally.sources.data_root import DataRoot, Exports
from daytally.sources.layouts import INVITATIONS, ORDER_ITEMS, PROFILES, USERS
from daytally.sources.records import BAD_DATE


def summarise_deals(
    root: DataRoot,
    warehouse: Warehouse,
    sum_for: date | str | None = None,
    mode: Mode = Mode.QUARANTINE,
) -> DataFrame:
    """Write one day's gross and paid sales metrics."""
    day = summary_date(root.spark, sum_for)
    with JobInputs(root, warehouse, mode) as inputs:
        items_df = inputs.read(ORDER_ITEMS, day)
        inputs.quarantine()
        return _write_day(warehouse.deal_summary, deals.for_day(items_df, day), day)


def summarise_references(
    root: DataRoot,
    warehouse: Warehouse,
    sum_for: date | str | None = None,
    mode: Mode = Mode.QUARANTINE,
) -> DataFrame:
    """Write one day's invitation, registration and activation counts per type."""
    day = summary_date(root.spark, sum_for)
    with JobInputs(root, warehouse, mode) as inputs:
        invitations_df = inputs.read(INVITATIONS, day)
        inputs.quarantine()
        return _write_day(
            warehouse.reference_summary, invitations.for_day(invitations_df, day), day
        )


def summarise_users(
    root: DataRoot,
    warehouse: Warehouse,
    sum_for: date | str | None = None,
    mode: Mode = Mode.QUARANTINE,
    match: ProfileJoinKey = ProfileJoinKey.USER_ID,
) -> DataFrame:
    """Write each channel's active user count as of one day, and how many are new that day."""
    day = summary_date(root.spark, sum_for)
    with JobInputs(root, warehouse, mode) as inputs:
        signups_df = _read_signups(inputs, match)
        inputs.quarantine()
        return _write_day(warehouse.user_summary, users.for_day(signups_df, day), day)


def backfill_deals(
    root: DataRoot, warehouse: Warehouse, mode: Mode = Mode.QUARANTINE
) -> DataFrame:
    """Backfill the deal summary for all days in a single scan."""
    with JobInputs(root, warehouse, mode) as inputs:
        items_df = inputs.read(ORDER_ITEMS)
        inputs.quarantine()
        return _write_days(warehouse.deal_summary, deals.summarise_all_days(items_df))


def backfill_references(
    root: DataRoot, warehouse: Warehouse, mode: Mode = Mode.QUARANTINE
) -> DataFrame:
    """Backfill the reference summary for all days in a single scan."""
    with JobInputs(root, warehouse, mode) as inputs:
        invitations_df = inputs.read(INVITATIONS)
        inputs.quarantine()
        return _write_days(
            warehouse.reference_summary, invitations.for_every_day(invitations_df)
        )


def backfill_users(
    root: DataRoot,
    warehouse: Warehouse,
    mode: Mode = Mode.QUARANTINE,
    match: ProfileJoinKey = ProfileJoinKey.USER_ID,
) -> DataFrame:
    """Backfill the user summary for all days in a single scan of each input."""
    with JobInputs(root, warehouse, mode) as inputs:
        signups_df = _read_signups(inputs, match)
        inputs.quarantine()
        return _write_days(warehouse.user_summary, users.for_every_day(signups_df))


def process_deal_requests(
    runs_df: DataFrame,
    root: DataRoot,
    warehouse: Warehouse,
    mode: Mode = Mode.QUARANTINE,
) -> DataFrame:
    """Upsert the deal summary for every day requested in the run log, in a single scan.

    Requests with a malformed date go to the rejects table, with their run id as ``line_no``.
    Returns the daily summaries with the number of ``requests`` for each.
    """
    requests_df = get_summary_requests(runs_df, DEAL_SUMMARY_PATH)
    rejected_df = (
        requests_df.filter(col("day").isNull())
        .select("run_id", "sum_for", lit(BAD_DATE), lit(None).cast("string"))
        .toDF("line_no", "value", "reason", "file")
    )
    requested_days_df = (
        requests_df.filter(col("day").isNotNull())
        .groupBy(col("day").alias("created_on"))
        .agg(count("*").alias("requests"))
    )
    with JobInputs(root, warehouse, mode) as inputs:
        items_df = inputs.read(ORDER_ITEMS)
        inputs.quarantine()
        summary_df = saved(deals.summarise_days(items_df, requested_days_df), "served")
    quarantine(warehouse, {("job_runs", "summary_date"): rejected_df})
    warehouse.deal_summary.upsert(summary_df, DAY_KEY)
    return summary_df


def restate_deals(
    root: Exports, warehouse: Warehouse, mode: Mode = Mode.QUARANTINE
) -> DataFrame:
    """Restate the stored deal summaries from an export that contains re-sent order items.

    Items are deduplicated by id, keeping the last line. Only days whose metrics changed are
    written. A day whose items all moved to other days is zeroed, and a day absent from the export
    is left unchanged. Returns all stored days with a ``restated`` flag.
    """
    with JobInputs(root, warehouse, mode) as inputs:
        items_df = inputs.read(ORDER_ITEMS, numbered=True)
        inputs.quarantine()
        return restate_deals_from_items(items_df, warehouse)


def restate_deals_from_items(items_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Like :func:`restate_deals`, but for order items already loaded with line numbers."""
    table = warehouse.deal_summary
    latest_df = latest_per_key(items_df, ["id"], ["line_no"])
    existing_df = table.read().join(
        items_df.select(*day_key_columns("created_on")).distinct(), list(DAY_KEY)
    )
    summary_df = saved(deals.restate_summaries(existing_df, latest_df), "restated")
    table.upsert(summary_df.filter("restated"), DAY_KEY)
    flagged_df = table.read().join(
        summary_df.select(*DAY_KEY, "restated"), list(DAY_KEY), "left"
    )
    return flagged_df.fillna(False, ["restated"])


def _read_signups(inputs: JobInputs, match: ProfileJoinKey) -> DataFrame:
    users_df = inputs.read(USERS)
    profiles_df = inputs.read(PROFILES, keep_text=channel_from_code().isNull())
    unknown_channels_df = users.find_unknown_channels(users_df, profiles_df, match)
    inputs.reject(PROFILES, users.UNKNOWN_CHANNEL, unknown_channels_df)
    return users.count_signups(
        users_df, users.count_profiles_by_channel(profiles_df, match)
    )


def _write_day(table: Table, df: DataFrame, day: date) -> DataFrame:
    day_key = day_key_values(day)
    table.replace_where(df, **day_key)
    return table.read().filter(having(**day_key))


def _write_days(table: Table, df: DataFrame) -> DataFrame:
    table.upsert(df, DAY_KEY)
    return table.read()
