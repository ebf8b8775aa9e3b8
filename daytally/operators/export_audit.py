"""Data quality reports for exports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    when,
)

from daytally.functions.codes import is_paid
from daytally.functions.dates import date_literal
from daytally.functions.delimited import EscapeMode, split_fields
from daytally.functions.numbers import sum_or_zero
from daytally.operators.deals import add_item_amounts
from daytally.sources.layouts import INVITATIONS, ORDER_ITEMS, Field, Layout
from daytally.sources.records import is_invalid, parse_lines


def split_line_fields(
    lines: DataFrame, escape_mode: EscapeMode = EscapeMode.DECODE
) -> DataFrame:
    """Split every line, valid or not, into a ``fields`` array with its ``field_count``."""
    fields = lines.select(
        "line_no", split_fields(col("line"), escape_mode).alias("fields")
    )
    return fields.select("line_no", size("fields").alias("field_count"), "fields")


def is_fatal(layout: Layout, day: date | None) -> Column:
    """Return whether a record fails a strict-mode summary of ``day`` (all days if None).

    Every invalid record is fatal, except an invitation with a valid date on a different day.
    """
    if layout.table != INVITATIONS.table or day is None:
        return is_invalid()
    created_on = col("created_on")
    return is_invalid() & (created_on.isNull() | (created_on == date_literal(day)))


def check_strict_mode(
    records: DataFrame, layout: Layout, day: date | None
) -> DataFrame:
    """Return one row reporting whether ``records`` pass strict validation, with failure details."""
    fatal = is_fatal(layout, day)
    counts = records.agg(
        lit(layout.export).alias("source"),
        count("*").alias("line_count"),
        count_if(fatal).alias("fatal_lines"),
        F.min(when(fatal, col("line_no"))).alias("first_fatal"),
    )
    return counts.withColumn("passed", col("fatal_lines") == 0)


def audit_naive_split(item_lines: DataFrame) -> DataFrame:
    """Report the daily count and fees of valid item lines that a naive comma split misparses."""
    positions = [field.position for field in ORDER_ITEMS.fields]
    text_fields = [
        Field(f"text_{position}", position, "string", False) for position in positions
    ]
    records = parse_lines(item_lines, ORDER_ITEMS.plus(*text_fields)).filter(
        ~is_invalid()
    )
    records = records.withColumn("plain", split_fields(col("value"), EscapeMode.IGNORE))
    naive_values = array(*(get("plain", position) for position in positions))
    is_misparsed = naive_values != array(*(field.name for field in text_fields))
    return (
        records.select(
            "created_on", when(is_misparsed, col("fee")).alias("misread_fee")
        )
        .groupBy("created_on")
        .agg(
            count("*").alias("line_count"),
            count("misread_fee").alias("misread_lines"),
            sum_or_zero("misread_fee").alias("misread_fee"),
        )
    )


def summarise_late_arrivals(items: DataFrame, run_length: int = 3) -> DataFrame:
    """Report the daily count and fees of item lines that arrived after their day's cutoff.

    An end-of-day summary would miss these lines. The cutoff is the first run of ``run_length``
    consecutively numbered lines that all belong to later days, so an isolated misdated line does
    not trigger it. Cutoffs are computed from one row per day, without sorting the lines.
    """
    line_no = col("line_no")
    run_starts = (
        items.select(
            explode(sequence(line_no - (run_length - 1), line_no)).alias("first"),
            "created_on",
        )
        .groupBy("first")
        .agg(F.min("created_on").alias("created_on"), count("*").alias("lines"))
        .filter(col("lines") == run_length)
    )
    day_starts = (
        run_starts.unionByName(items.select("created_on"), allowMissingColumns=True)
        .groupBy("created_on")
        .agg(F.min("first").alias("opened_at"))
    )
    later_days_window = Window.orderBy(desc("created_on")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = day_starts.select(
        "created_on", F.min("opened_at").over(later_days_window).alias("closed_at")
    )
    is_late = line_no > col("closed_at")
    fee = col("fee")
    # There is only one cutoff per calendar date, so the table is always small enough to broadcast.
    return (
        items.join(broadcast(cutoffs), "created_on")
        .groupBy("created_on")
        .agg(
            count("*").alias("line_count"),
            count_if(is_late).alias("late_lines"),
            sum_or_zero(when(is_late, fee)).alias("late_gmv"),
            sum_or_zero(when(is_late & is_paid(), fee)).alias("late_deal"),
        )
    )


def summarise_resent_items(items: DataFrame) -> DataFrame:
    """Count resent items by first and last status, with the net change in ``gmv`` and ``deal``."""

    def net_change(col_name: str) -> Column:
        return (max_by(col_name, "line_no") - min_by(col_name, "line_no")).alias(
            col_name
        )

    item_changes = (
        add_item_amounts(items)
        .groupBy("id")
        .agg(
            count("*").alias("lines"),
            min_by("status", "line_no").alias("first_status"),
            max_by("status", "line_no").alias("last_status"),
            net_change("gmv"),
            net_change("deal"),
        )
    )
    return (
        item_changes.filter(col("lines") > 1)
        .groupBy("first_status", "last_status")
        .agg(
            count("*").alias("item_count"),
            F.sum("gmv").alias("gmv_change"),
            F.sum("deal").alias("deal_change"),
        )
    )
