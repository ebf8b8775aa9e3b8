"""Tests for the summary jobs on small text exports. The malformed lines are synthetic test data."""

from datetime import datetime

import pytest

from daytally.functions import dates
from daytally.jobs import summaries
from daytally.jobs.intake import BadInputError, Mode
from daytally.operators import deals
from daytally.operators.users import ProfileJoinKey
from daytally.sinks import table as table_module
from daytally.sources.data_root import Exports
from daytally.sources.layouts import ORDER_ITEMS
from tests.comparing import assert_same_rows, get_physical_plan
from tests.faults import stopping_at
from tests.marketplace import (
    invitation_line,
    item_line,
    profile_line,
    user_line,
    write_lines,
)

ITEM_LINES = (
    item_line(1, order=1, fee=1001, status=1, day=10, quantity=2),
    item_line(2, order=1, fee=500, status=0, day=10),
    item_line(3, order=2, fee=2**53, status=-1, day=10),
    item_line(4, order=3, fee=70, status=-6, day=10),
    item_line(5, order=3, fee=9, status=-7, day=12),
)
EXPECTED_MARCH_10 = (201503, 10, 2**53 + 1571, 3, 5, 2**53 + 1001, 2**52 + 500, 2, 3)
EXPECTED_MARCH_11 = (201503, 11, 0, 0, 0, 0, None, 0, 0)
EXPECTED_MARCH_12 = (201503, 12, 9, 1, 1, 0, None, 0, 0)

USER_LINES = (user_line(1, 1, day=9), user_line(2, 1, day=10), user_line(3, 1, day=11))
USER_LINES += (user_line(4, status=0, day=10),)
PROFILE_LINES = (profile_line(2, user=1, channel=1), profile_line(7, user=2, channel=2))
PROFILE_LINES += (
    profile_line(8, user=2, channel=1),
    profile_line(9, user=3, channel=4),
)


@pytest.fixture
def exports(spark, tmp_path):
    def write_exports(**lines_by_table) -> Exports:
        for table, lines in lines_by_table.items():
            write_lines(tmp_path / "root" / f"{table}.csv", *lines)
        return Exports(spark, tmp_path / "root")

    return write_exports


def rejects(warehouse):
    return warehouse.rejects.read().select("source", "value", "reason")


def test_daily_upserts_are_exact_and_match_backfill(exports, warehouse):
    root = exports(order_items=ITEM_LINES)
    for day, expected in (
        (10, EXPECTED_MARCH_10),
        (11, EXPECTED_MARCH_11),
        (12, EXPECTED_MARCH_12),
        (10, EXPECTED_MARCH_10),
    ):
        assert_same_rows(
            summaries.summarise_deals(root, warehouse, f"2015-03-{day}"), [expected]
        )
    assert_same_rows(
        warehouse.deal_summary.read(),
        [EXPECTED_MARCH_10, EXPECTED_MARCH_11, EXPECTED_MARCH_12],
    )
    assert_same_rows(
        summaries.backfill_deals(root, warehouse),
        [EXPECTED_MARCH_10, EXPECTED_MARCH_11, EXPECTED_MARCH_12],
    )

    month_df = warehouse.read_month("deal_summary", 201503)
    assert [(row.position, row.day) for row in month_df.collect()] == [
        (1, 12),
        (2, 11),
        (3, 10),
    ]


def test_date_defaults_to_yesterday_and_must_be_zero_padded(
    exports, warehouse, monkeypatch
):
    monkeypatch.setattr(dates, "session_now", lambda _: datetime(2015, 3, 11, 2))
    root = exports(order_items=ITEM_LINES)
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        summaries.summarise_deals(root, warehouse, "2015-3-10")
    assert_same_rows(summaries.summarise_deals(root, warehouse), [EXPECTED_MARCH_10])


def test_job_can_be_retried_after_interrupted_write(exports, warehouse):
    root = exports(order_items=ITEM_LINES)
    summaries.summarise_deals(root, warehouse, "2015-03-12")
    with stopping_at(table_module, "overwrite_partitions", after_it=True):
        summaries.summarise_deals(root, warehouse, "2015-03-10", Mode.DROP)
    summaries.summarise_deals(root, warehouse, "2015-03-10")
    assert_same_rows(
        warehouse.deal_summary.read(), [EXPECTED_MARCH_10, EXPECTED_MARCH_12]
    )


def test_bad_record_modes_raise_drop_or_quarantine_until_input_is_fixed(
    exports, warehouse
):
    malformed_line = item_line(6, order=4, fee="1.5", status=1, day=1)
    root = exports(order_items=[*ITEM_LINES, malformed_line])

    with pytest.raises(BadInputError, match="1 with bad_number"):
        summaries.summarise_deals(root, warehouse, "2015-03-10", Mode.STRICT)
    assert not warehouse.location.exists()

    assert_same_rows(
        summaries.summarise_deals(root, warehouse, "2015-03-10", Mode.DROP),
        [EXPECTED_MARCH_10],
    )
    assert warehouse.names() == ["deal_summary"]

    assert_same_rows(
        summaries.summarise_deals(root, warehouse, "2015-03-10"), [EXPECTED_MARCH_10]
    )
    assert_same_rows(
        rejects(warehouse), [("order_item_lines", malformed_line, "bad_number")]
    )

    summaries.summarise_deals(
        exports(order_items=ITEM_LINES), warehouse, "2015-03-10", Mode.STRICT
    )
    assert_same_rows(rejects(warehouse), [])


def test_reference_summary_stores_all_types_and_removes_stale_ones(exports, warehouse):
    type_1_lines = [invitation_line(1, status, day=10) for status in (0, 1, 2, 2)]
    root = exports(register_refs=[*type_1_lines, invitation_line(77, -1, day=10)])
    stored_df = summaries.summarise_references(root, warehouse, "2015-03-10")
    assert_same_rows(stored_df, [(201503, 10, 1, 4, 1, 2), (201503, 10, 77, 1, 0, 0)])

    root = exports(register_refs=type_1_lines)
    stored_df = summaries.summarise_references(root, warehouse, "2015-03-10")
    assert_same_rows(stored_df, [(201503, 10, 1, 4, 1, 2)])


def test_malformed_invitation_fails_strict_mode_only_for_its_date(exports, warehouse):
    root = exports(register_refs=[invitation_line("x", 1, day=9)])
    with pytest.raises(BadInputError):
        summaries.summarise_references(root, warehouse, "2015-03-09", Mode.STRICT)
    assert_same_rows(
        summaries.summarise_references(root, warehouse, "2015-03-10", Mode.STRICT), []
    )


@pytest.mark.parametrize(
    ("match", "expected"),
    [
        (ProfileJoinKey.USER_ID, [(0, 3, 2), (1, 0, 0)]),
        (ProfileJoinKey.PROFILE_ID, [(0, 1, 1)]),
    ],
)
def test_users_are_counted_once_per_matching_profile(
    exports, warehouse, match, expected
):
    root = exports(shop_users=USER_LINES, user_profiles=PROFILE_LINES)
    stored_df = summaries.summarise_users(root, warehouse, "2015-03-10", match=match)
    assert_same_rows(stored_df.select("channel", "total", "net_increase"), expected)


def test_unknown_channel_is_rejected_only_for_active_users(exports, warehouse):
    active_user_profile = profile_line(5, user=1, channel=9)
    inactive_user_profile = profile_line(6, user=4, channel=9)
    root = exports(
        shop_users=USER_LINES,
        user_profiles=[*PROFILE_LINES, active_user_profile, inactive_user_profile],
    )

    with pytest.raises(BadInputError, match="1 with unknown_channel"):
        summaries.summarise_users(root, warehouse, "2015-03-10", Mode.STRICT)
    assert not warehouse.location.exists()

    summaries.summarise_users(root, warehouse, "2015-03-10")
    assert_same_rows(
        rejects(warehouse),
        [("user_profile_lines", active_user_profile, "unknown_channel")],
    )


def test_requested_days_are_stored_and_malformed_requests_reported(
    exports, warehouse, frame
):
    job_path = "/job/dealsummary"
    started_at = datetime(2015, 3, 11, 2)
    requests = [
        (1, None),
        (1, None),
        (2, "2015-03-10"),
        (3, "2015-03-11"),
        (4, "2015-3-12"),
    ]
    runs_df = frame(
        "run_id bigint, sum_for string, job_path string, started_at timestamp_ntz",
        [(*request, job_path, started_at) for request in requests],
    )
    processed_df = summaries.process_deal_requests(
        runs_df, exports(order_items=ITEM_LINES), warehouse
    )
    assert_same_rows(processed_df.select("day", "requests"), [(10, 2), (11, 1)])
    assert_same_rows(
        warehouse.deal_summary.read(), [EXPECTED_MARCH_10, EXPECTED_MARCH_11]
    )
    assert_same_rows(rejects(warehouse), [("job_runs", "2015-3-12", "bad_date")])


def test_updated_item_restates_old_and_new_days_once(exports, warehouse):
    summaries.backfill_deals(exports(order_items=ITEM_LINES), warehouse)
    root = exports(
        order_items=[*ITEM_LINES, item_line(5, order=3, fee=9, status=1, day=13)]
    )

    restated_df = summaries.restate_deals(root, warehouse).filter("restated")
    assert_same_rows(restated_df.select("day", "gmv", "deal"), [(12, 0, 0), (13, 9, 9)])
    files_before = set(warehouse.deal_summary.read().inputFiles())
    assert_same_rows(summaries.restate_deals(root, warehouse).filter("restated"), [])
    assert set(warehouse.deal_summary.read().inputFiles()) == files_before


def test_restatement_preserves_days_outside_export(exports, warehouse):
    summaries.backfill_deals(exports(order_items=ITEM_LINES), warehouse)
    root = exports(order_items=[item_line(6, order=4, fee=5, status=1, day=11)])
    restated_march_11 = (201503, 11, 5, 1, 1, 5, 5, 1, 1)
    expected = [
        (*EXPECTED_MARCH_10, False),
        (*restated_march_11, True),
        (*EXPECTED_MARCH_12, False),
    ]
    assert_same_rows(summaries.restate_deals(root, warehouse), expected)


def test_rejects_include_source_file_and_line_number(spark, warehouse, tmp_path):
    export_dir = tmp_path / "order_items.csv"
    write_lines(export_dir / "a", *ITEM_LINES, "cut")
    write_lines(export_dir / "b", ITEM_LINES[0], "off")
    summaries.summarise_deals(Exports(spark, tmp_path), warehouse, "2015-03-10")
    expected = [(f"file:{export_dir}/a", 6, "cut"), (f"file:{export_dir}/b", 2, "off")]
    assert_same_rows(
        warehouse.rejects.read().select("file", "line_no", "value"), expected
    )


def test_order_counts_use_single_scan_without_expand(exports):
    plan = get_physical_plan(
        deals.summarise_all_days(
            exports(order_items=ITEM_LINES).good_records(ORDER_ITEMS)
        )
    )
    assert plan.count(") Scan text") == 1
    assert "Expand" not in plan
