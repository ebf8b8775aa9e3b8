"""Test that each audit and report detects its target condition, using hand-written rows."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from daytally import reports
from daytally.jobs.sql import run_sql
from daytally.operators import export_audit, job_log, summary_audit
from tests.comparing import assert_same_rows

ITEMS_SCHEMA = "line_no bigint, id bigint, created_on date, fee bigint, status int"
RUNS_SCHEMA = (
    "run_id bigint, job_path string, job_id string, sum_for string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, error_text string"
)
ORDERS_SCHEMA = "id long, buyer_id long, shop_id long, fee long, status int, created_at timestamp_ntz"
DAYS = [date(2015, 2, 1) + timedelta(days) for days in range(59)]


def march_timestamp(day: int, seconds: float = 0) -> datetime:
    return datetime(2015, 3, day) + timedelta(seconds=seconds)


def run(
    run_id: int, day: int, path: str = "/sql", job_id: str | None = None, error=None
) -> tuple:
    return (
        run_id,
        path,
        job_id,
        None,
        march_timestamp(day, run_id),
        march_timestamp(day, run_id + 5),
        error,
    )


@pytest.fixture
def report(spark, frame):
    """Run a predefined report on tables passed as ``name=(schema, rows)``."""

    def run_report(name: str, **tables):
        for table, schema_and_rows in tables.items():
            frame(*schema_and_rows).createOrReplaceTempView(table)
        return run_sql(spark, reports.statement(name))

    return run_report


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (lambda lines: lines, {}),
        (lambda lines: lines * 2, dict.fromkeys(DAYS, "doubled")),
        (lambda lines: lines + lines[-40:], {DAYS[-1]: "doubled"}),
        (
            lambda lines: lines[:-310],
            {DAYS[-8]: "drop"} | dict.fromkeys(DAYS[-7:], "missing"),
        ),
        (
            lambda lines: lines + [(0, ~n, DAYS[-1], 1, 1) for n in range(40)],
            {DAYS[-1]: "spike"},
        ),
    ],
    ids=["sound", "doubled", "last day doubled", "cut off", "twice the business"],
)
def test_detects_daily_anomalies_in_export(frame, change, expected):
    lines = [(n, n, DAYS[n // 40], 100, 1) for n in range(40 * len(DAYS))]
    daily_df = summary_audit.detect_daily_anomalies(
        frame(ITEMS_SCHEMA, change(lines)), as_of=DAYS[-1]
    )
    assert (
        dict(
            daily_df.filter("verdict != 'usual'").select("sum_for", "verdict").collect()
        )
        == expected
    )


def test_single_future_dated_line_does_not_mark_others_late(frame):
    first_day = date(2015, 3, 1)
    second_day = date(2015, 3, 2)
    future_day = date(2051, 3, 1)
    dates = [
        first_day,
        future_day,
        first_day,
        first_day,
        second_day,
        second_day,
        second_day,
        first_day,
        second_day,
    ]
    items = frame(ITEMS_SCHEMA, [(n, n, day, 10 * n, 0) for n, day in enumerate(dates)])
    expected = [
        (first_day, 4, 1, 70, 0),
        (second_day, 4, 0, 0, 0),
        (future_day, 1, 0, 0, 0),
    ]
    assert_same_rows(export_audit.summarise_late_arrivals(items), expected)


def test_finds_gaps_for_stopped_and_never_run_jobs(frame):
    deal_path, reference_path, user_path = job_log.SUMMARY_PATHS
    log = [
        run(1, 11, deal_path),
        run(2, 13),
        *(run(day, day, reference_path) for day in (11, 12, 13)),
    ]
    gaps = job_log.find_summary_gaps(frame(RUNS_SCHEMA, log)).selectExpr(
        "job_path", "day(sum_for)"
    )
    assert_same_rows(
        gaps,
        [
            (deal_path, 11),
            (deal_path, 12),
            (user_path, 10),
            (user_path, 11),
            (user_path, 12),
        ],
    )


def test_result_diff_detects_empty_report_and_recovery(frame):
    log = [
        run(day, day, job_id="a", error="Lost" if day == 3 else None)
        for day in (1, 2, 3, 4)
    ]
    result_rows = [
        (1, "x", "{}"),
        (1, "y", "{}"),
        (3, "z", "{}"),
        (4, "x", "{}"),
        (4, "x", "{}"),
    ]
    results = frame("run_id bigint, rowid string, result string", result_rows)
    assert_same_rows(
        job_log.diff_results_between_dates(frame(RUNS_SCHEMA, log), results),
        [
            ("a", "2015-03-02", "2015-03-01", 0, 0, 2),
            ("a", "2015-03-04", "2015-03-02", 0, 1, 0),
        ],
    )


def test_counts_json_with_nested_duplicate_keys(frame, report):
    result = '{"label":"a","n":1,"fee":{"x":1,"x":2}}'
    results = frame("run_id bigint, rowid string, result string", [(1, "x", result)])
    assert_same_rows(job_log.aggregate_by_label(results), [(1, "a", 1, 1, 0)])
    orders = "fee bigint, extra_json string", [
        (5, '{"source":"s1","tags":["a",{"x":1,"x":2}]}')
    ]
    assert_same_rows(
        report("order_extra_tags", shop_orders=orders), [("s1", "a", 1, 5)]
    )


def test_job_health_groups_same_day_runs_by_job_id(report):
    log = [run(1, 5, job_id="a"), run(2, 5, job_id="b", error="Lost"), run(3, 5)]
    health = report("job_run_health", job_runs=(RUNS_SCHEMA, log)).select(
        "job_id", "runs", "failed_runs"
    )
    assert_same_rows(health, [("a", 1, 0), ("b", 1, 1), (None, 1, 0)])


def test_payback_sums_all_accepted_rewards_but_does_not_attribute_self_referrals(
    report,
):
    schema = (
        "id bigint, inviter_id bigint, invitee_id bigint, campaign string, reward int, status int, "
        "created_at timestamp_ntz"
    )
    invitations = [
        (1, 7, 7, "own", 1, 2, march_timestamp(1)),
        (2, 8, 7, "spring", 10, 2, march_timestamp(2)),
        (3, 8, None, "spring", 100, 1, march_timestamp(2)),
        (4, 8, 9, "spring", 1000, 1, None),
        (5, 8, 6, "spring", 5, 0, march_timestamp(2)),
    ]
    orders = [
        (1, 7, 1, 30, 1, march_timestamp(1)),
        (2, 7, 1, 400, 1, march_timestamp(2)),
    ]
    payback = report(
        "campaign_payback",
        register_refs=(schema, invitations),
        shop_orders=(ORDERS_SCHEMA, orders),
    )
    assert_same_rows(payback, [("own", 0, 0, 1, 0), ("spring", 2, 1, 1110, 400)])


def test_order_burst_spans_midnight_and_ends_when_gap_exceeds_sixty_seconds(report):
    order_events = [
        (9, 0, -90),
        (3, 1, -30),
        (4, None, -30),
        (5, 2, 30),
        (6, 1, 90.000001),
        (7, 1, 91),
    ]
    orders = [
        (order_id, 1, 1, None, status, march_timestamp(2, offset))
        for order_id, status, offset in order_events
    ]
    unrelated_orders = [
        (10, 1, 2, 5, 1, march_timestamp(2)),
        (11, None, 1, 5, 1, march_timestamp(2)),
    ]
    repeated_df = report(
        "repeated_orders", shop_orders=(ORDERS_SCHEMA, orders + unrelated_orders)
    )
    expected = [(3, 9, False), (4, 9, False), (5, 9, True), (7, 6, True)]
    assert_same_rows(repeated_df.select("id", "first_id", "paid_again"), expected)


def test_product_pair_counts_are_exact_across_small_and_large_orders(report):
    baskets = [
        range(600),
        range(500, 800),
        range(550, 900),
        [1, 2, 2],
        [1, 599, 700],
        [2, 1],
    ]
    items = [
        (order_id, product_id, 1)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    schema = "order_id long, product_id long, status int"
    pairs = report("product_pairs", order_items=(schema, items))
    assert_same_rows(
        pairs, [(*pair, n_orders) for pair, n_orders in counts.items() if n_orders > 1]
    )
