from datetime import date, datetime, timedelta

import pytest

from daytally.jobs.housekeeping import purge_results
from daytally.jobs.sql import store_results
from daytally.parallel import run_in_parallel
from daytally.sinks import table as table_module
from daytally.sinks.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.faults import stopping_at

NOW = datetime(2015, 4, 1)
MONDAY = date(2015, 3, 30)
TUESDAY = date(2015, 3, 31)


@pytest.fixture
def store(warehouse):
    return warehouse.job_results


@pytest.fixture
def results(frame):
    """Return a factory that builds job results from ``(job_id, day, rowid, ttl_seconds)`` tuples."""

    def build_results(*rows):
        return frame(
            "run_id bigint, rowid string, job_id string, datetime string, result string, "
            "written_at timestamp_ntz, expires_at timestamp_ntz",
            [
                (
                    1,
                    rowid,
                    job_id,
                    str(day),
                    "{}",
                    NOW,
                    NOW + timedelta(seconds=ttl_seconds),
                )
                for job_id, day, rowid, ttl_seconds in rows
            ],
        )

    return build_results


def collect_sorted_rowids(df) -> list[str]:
    return sorted(row.rowid for row in df.collect())


def test_job_ids_are_preserved_verbatim(store, results):
    job_ids = ["2", "02", "a", "A", "../a=b/", ""]
    for job_id in job_ids:
        store.replace(job_id, MONDAY, results((job_id, MONDAY, f"of {job_id}", 1)))
    expected = [(job_id, f"of {job_id}") for job_id in job_ids]
    assert_same_rows(store.read().select("job_id", "rowid"), expected)
    assert collect_sorted_rowids(store.read_job("02", MONDAY)) == ["of 02"]


def test_job_run_replaces_bulk_loaded_rows(store, results):
    store.load(
        results(
            ("a", MONDAY, "old", 1), ("b", MONDAY, "job", 1), ("a", TUESDAY, "day", 1)
        )
    )
    store.replace("a", MONDAY, results(("a", MONDAY, "new", 1)))
    assert collect_sorted_rowids(store.read()) == ["day", "job", "new"]
    store.load(results(("b", TUESDAY, "only", 1)))
    assert collect_sorted_rowids(store.read()) == ["only"]


def test_row_is_live_strictly_before_expiry(store, results):
    store.load(
        results(
            ("a", MONDAY, "past", -1), ("a", MONDAY, "now", 0), ("a", MONDAY, "on", 1)
        )
    )
    assert collect_sorted_rowids(store.live(NOW)) == ["on"]


def test_warehouse_table_excludes_expired_rows(warehouse, store, results):
    long_ttl = 10**10
    store.load(
        results(("a", MONDAY, "long gone", 1), ("a", MONDAY, "lasting", long_ttl))
    )
    assert collect_sorted_rowids(warehouse.table("job_results")) == ["lasting"]


def test_purge_deletes_expired_rows_from_files(spark, store, results, tmp_path):
    store.load(
        results(
            ("a", MONDAY, "x", -1), ("a", TUESDAY, "y", 0), ("a", TUESDAY, "live", 9)
        )
    )
    store.replace("b", MONDAY, results(("b", MONDAY, "z", 0)))
    store.replace("b", TUESDAY, results(("b", TUESDAY, "z", 0)))
    expiry = NOW + timedelta(seconds=9)

    assert_same_rows(
        store.purge(NOW),
        [
            ("a", "2015-03-30", 1, 0, None),
            ("a", "2015-03-31", 1, 1, expiry),
            ("b", "2015-03-30", 1, 0, None),
            ("b", "2015-03-31", 1, 0, None),
        ],
    )
    files = [str(path) for path in tmp_path.rglob("*.parquet")]
    assert collect_sorted_rowids(spark.read.schema("rowid string").parquet(*files)) == [
        "live"
    ]
    assert_same_rows(store.purge(NOW), [("a", "2015-03-31", 0, 1, expiry)])


def test_interrupted_purge_preserves_live_rows(store, results):
    store.load(results(("a", MONDAY, "expired", 0), ("a", MONDAY, "live", 1)))
    store.replace(
        "b", TUESDAY, results(("b", TUESDAY, "expired", 0), ("b", TUESDAY, "own", 1))
    )
    with stopping_at(table_module, "overwrite_partitions"):
        store.purge(NOW)
    assert collect_sorted_rowids(store.live(NOW)) == ["live", "own"]
    assert collect_sorted_rowids(store.read_job("b", TUESDAY)) == ["own"]
    store.purge(NOW)
    assert collect_sorted_rowids(store.read()) == ["live", "own"]


def test_purge_compacts_partitions_with_constant_spark_job_count(spark, tmp_path):
    def count_purge_spark_jobs(num_partitions: int) -> int:
        root = tmp_path / str(num_partitions)
        sc = spark.sparkContext
        warehouse = Warehouse(spark, root)

        def run_job(job_id: int) -> None:
            started_at = NOW - timedelta(days=1 + job_id % 2)
            ttl = 10**6 if job_id == 0 else 1
            store_results(warehouse, "SELECT 1", str(job_id), ttl, started_at)

        run_in_parallel(spark, run_job, range(num_partitions))
        store_results(warehouse, "SELECT 1 WHERE false", "0", now=NOW)
        sc.setLocalProperty("spark.jobGroup.id", str(root))
        purge_results(warehouse, NOW)
        sc.setLocalProperty("spark.jobGroup.id", None)

        assert [row.job_id for row in warehouse.job_results.read().collect()] == ["0"]
        assert warehouse.job_status.read().count() == num_partitions
        assert [folder.name for folder in root.rglob("shelf=*")] == ["shelf=shared"] * 2
        return len(sc.statusTracker().getJobIdsForGroup(str(root)))

    assert count_purge_spark_jobs(16) == count_purge_spark_jobs(4)
