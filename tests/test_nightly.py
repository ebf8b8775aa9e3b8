import pytest

from daytally.jobs.intake import BadInputError, Mode
from daytally.jobs.nightly import run_night
from daytally.operators import users
from daytally.plans.definitions import load_sql_definition
from daytally.plans.summaries.runs import nightly_summary_run
from daytally.sources.data_root import Snapshots
from daytally.sources.tables import ParquetFolder
from tests.comparing import assert_matches_sql
from tests.faults import stopping_at

TABLES = ["order_items", "register_refs", "shop_users", "user_profiles"]


class SpySource:
    """Source that records table reads and raises ``ConnectionError`` for tables in ``down``."""

    def __init__(self, folder: ParquetFolder):
        self._folder = folder
        self.down: set[str] = set()
        self.read: list[str] = []

    def table(self, name: str):
        if name in self.down:
            raise ConnectionError(name)
        self.read.append(name)
        return self._folder.table(name)


@pytest.fixture
def source(spark, awkward_tables):
    return SpySource(ParquetFolder(spark, awkward_tables))


def test_nightly_run_snapshots_each_table_once_across_retries(
    spark, source, warehouse, awkward_tables, tmp_path
):
    run_args = (source, Snapshots(spark, tmp_path / "root"), warehouse, "2015-03-10")
    source.down = {"shop_users"}
    with pytest.raises(ConnectionError):
        run_night(*run_args)
    assert warehouse.names() == []

    source.down = set()
    with stopping_at(users, "for_day"):
        run_night(*run_args)

    assert_matches_sql(
        run_night(*run_args), load_sql_definition(nightly_summary_run), awkward_tables
    )
    assert sorted(source.read) == TABLES


def test_nightly_run_takes_new_snapshots_after_strict_mode_failure(
    spark, source, warehouse, tmp_path
):
    for _ in range(2):
        with pytest.raises(BadInputError):
            run_night(
                source, Snapshots(spark, tmp_path), warehouse, "2015-03-10", Mode.STRICT
            )
    assert warehouse.names() == []
    assert sorted(source.read) == sorted(TABLES * 2)
