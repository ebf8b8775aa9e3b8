"""Fault injection helpers that make a job fail partway through."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def failing_midway(rows: DataFrame) -> DataFrame:
    """Append a failing partition to ``rows`` so that a write starts but never commits."""
    single_row_df = rows.sparkSession.range(1, numPartitions=1)
    error = raise_error(concat(lit(INJECTED_FAILURE_MESSAGE), col("id").cast("string")))
    return rows.union(
        single_row_df.select(*(error.cast(field.dataType) for field in rows.schema))
    )


@contextmanager
def stopping_at(owner: object, name: str, after_it: bool = False) -> Iterator[None]:
    """Patch ``owner.name`` to raise an error, and assert that the block fails with it.

    If ``after_it`` is set, the original callable runs before the error is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after_it:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield
