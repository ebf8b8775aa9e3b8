import threading
from types import SimpleNamespace

import pytest

from daytally.parallel import run_in_parallel
from daytally.scratch import (
    materialise_lookup_table,
    saved,
    create_scratch_folder,
    scratch_released,
)
from tests.comparing import get_physical_plan


def test_saved_writes_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = saved(spark.range(10), "numbers").inputFiles()
    assert files and all(f"{checkpoint_dir}/" in path for path in files)


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=sc), "numbers")


def test_scratch_cleanup_removes_only_folders_created_in_context(spark):
    outer_folder = create_scratch_folder(spark, "before")
    with scratch_released():
        inner_folder = create_scratch_folder(spark, "during")
    assert (outer_folder.exists(), inner_folder.exists()) == (True, False)


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, settings, limit, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = spark.range(100).join(
        materialise_lookup_table(spark.range(10), "numbers", limit), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == broadcast


def test_parallel_actions_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(3, timeout=30)
    completed = []

    def compute_reciprocal(number: int) -> float:
        barrier.wait()
        completed.append(number)
        return 1 / number

    assert run_in_parallel(spark, compute_reciprocal, [4, 2, 1]) == [0.25, 0.5, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, compute_reciprocal, [0, 1, 2])
    assert len(completed) == 6
