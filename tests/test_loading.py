"""Tests for loading exports into tables. The corrupt lines are synthetic."""

import pytest

from daytally.jobs import loading
from daytally.sources.data_root import Exports
from daytally.sources.layouts import ORDER_ITEMS, USERS, Field, Layout
from tests.comparing import assert_same_rows
from tests.marketplace import item_line, user_line, write_lines


def test_load_with_custom_layout_overwrites_catalog_table(spark, warehouse, tmp_path):
    layout = Layout(
        "gifts", "gifts", (Field("id", 0, "int"), Field("card", 2, "string", False))
    )
    exports = Exports(spark, tmp_path)
    write_lines(tmp_path / "gifts.csv", "1,x,stale")
    loading.load_catalog_table(exports, warehouse, layout, "loaded_gifts")
    write_lines(tmp_path / "gifts.csv", "one,x,y", "2,x,love\\, Kim", "3")
    loading.load_catalog_table(exports, warehouse, layout, "loaded_gifts")

    assert_same_rows(spark.table("loaded_gifts"), [(2, 2, "love, Kim"), (3, 3, None)])
    expected_reject = (
        "gifts",
        "layout",
        1,
        "one,x,y",
        "bad_number",
        f"file:{tmp_path}/gifts.csv",
    )
    assert_same_rows(warehouse.rejects.read(), [expected_reject])


def test_upsert_keeps_last_line_per_item_regardless_of_batch_count(
    spark, warehouse, tmp_path
):
    fees = [(1, 10), (2, 20), (1, 11), (3, 30), (1, "x")]
    write_lines(
        tmp_path / "order_items.csv", *(item_line(i, 1, fee, 1, 10) for i, fee in fees)
    )
    for num_batches in (3, 1):
        items = loading.upsert_order_items(
            Exports(spark, tmp_path), warehouse, num_batches
        )
        assert_same_rows(
            items.select("id", "line_no", "fee"), [(1, 3, 11), (2, 2, 20), (3, 4, 30)]
        )


def test_upsert_prefers_later_export_despite_lower_line_numbers(
    spark, warehouse, tmp_path
):
    exports = Exports(spark, tmp_path)
    export_path = tmp_path / "order_items.csv"
    write_lines(export_path, item_line(1, 1, 10, 1, 10), item_line(2, 1, 20, 1, 10))
    loading.upsert_order_items(exports, warehouse)
    write_lines(export_path, item_line(2, 1, 21, 1, 10))
    items = loading.upsert_order_items(exports, warehouse)
    assert_same_rows(items.select("id", "fee"), [(1, 10), (2, 21)])


def test_upsert_rejects_zero_loads(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="loads"):
        loading.upsert_order_items(Exports(spark, tmp_path), warehouse, loads=0)


def test_revalidating_export_replaces_only_its_own_rejects(spark, warehouse, tmp_path):
    exports = Exports(spark, tmp_path)
    write_lines(tmp_path / "order_items.csv", "cut off")
    write_lines(tmp_path / "shop_users.csv", "cut off")
    loading.quarantine_exports(exports, warehouse, [ORDER_ITEMS, USERS])
    write_lines(tmp_path / "shop_users.csv", user_line(1, 1, day=10))
    assert_same_rows(loading.quarantine_exports(exports, warehouse, [USERS]), [])
    assert [row.source for row in warehouse.rejects.read().collect()] == [
        "order_item_lines"
    ]
