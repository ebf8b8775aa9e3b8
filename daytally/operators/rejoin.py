"""Reassemble export records split across lines by newlines embedded in text fields."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from daytally.functions.delimited import ends_in_escape
from daytally.scratch import saved

# Broadcast threshold. Each fragment row holds two numbers, so this is a few tens of megabytes.
_PIECES_TO_BROADCAST = 1_000_000


def rejoin_records(lines: DataFrame, block_size: int = 65536) -> DataFrame:
    """Return one row per record: its first ``line_no``, ``line_count`` and full text as ``line``.

    A line ending in an unpaired backslash continues on the line with the next number, if there
    is one. Any additional columns are taken from the record's first line.

    Single-line records, the vast majority, are not shuffled. If there are few fragments, they are
    selected by broadcasting their line numbers. Otherwise each task merges adjacent fragments
    locally, and only the unresolved lines at batch boundaries are shuffled.
    """
    extra_cols = [name for name in lines.columns if name not in ("line_no", "line")]
    lines = lines.select("line_no", lit(1).alias("line_count"), "line", *extra_cols)
    fragments = saved(_find_fragments(lines, block_size), "pieces")
    if fragments.count() <= _PIECES_TO_BROADCAST:
        return _reassemble_records(lines, broadcast(fragments))
    merged = _merge_adjacent_fragments(lines)
    boundary_lines = saved(merged.filter("loose").drop("loose"), "edges")
    return (
        merged.filter("NOT loose")
        .drop("loose")
        .union(_reassemble_records(boundary_lines, fragments))
    )


def _find_fragments(lines: DataFrame, block_size: int) -> DataFrame:
    """Map the ``line_no`` of each multiline record fragment to its record's ``first_line_no``."""
    line_no = col("line_no")
    first_line_no = col("first_line_no")
    continued_lines = _group_consecutive_lines(
        lines.filter(ends_in_escape(col("line"))).select("line_no"), block_size
    )
    line_numbers = when(
        line_no == first_line_no, array(line_no, line_no + 1)
    ).otherwise(array(line_no + 1))
    return continued_lines.select(explode(line_numbers).alias("line_no"), first_line_no)


def _reassemble_records(lines: DataFrame, fragments: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct(*lines.columns)))
    first_line_cols = (sorted_lines[0][name] for name in lines.columns[3:])
    reassembled = (
        lines.join(fragments, "line_no")
        .groupBy("first_line_no")
        .agg(
            count("*").cast("int"),
            array_join(sorted_lines["line"], "\n"),
            *first_line_cols,
        )
    )
    return lines.join(fragments, "line_no", "left_anti").union(reassembled)


def _merge_adjacent_fragments(lines: DataFrame) -> DataFrame:
    """Merge records known to start and end within one batch; flag other lines as ``loose``."""

    def merge_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_continued = batch["loose"].to_numpy(zero_copy_only=False)
            is_adjacent = np.append(False, np.diff(batch["line_no"].to_numpy()) == 1)
            offsets = np.append(
                np.flatnonzero(~(is_adjacent & np.roll(is_continued, 1))), len(batch)
            )
            sizes = np.diff(offsets)
            is_complete = is_adjacent[offsets[:-1]] & ~is_continued[offsets[1:] - 1]
            merged_text = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), "\n"
            )
            records = dict(zip(batch.column_names, batch.take(offsets[:-1]).columns))
            records.update(
                line_count=sizes.astype(np.int32), line=merged_text, loose=~is_complete
            )
            yield pa.record_batch(records).filter(is_complete)
            unmerged = dict(
                zip(batch.column_names, batch.columns),
                loose=np.repeat(~is_complete, sizes),
            )
            yield pa.record_batch(unmerged).filter(unmerged["loose"])

    flagged = lines.withColumn("loose", ends_in_escape(col("line")))
    return flagged.mapInArrow(merge_within_batches, flagged.schema.toNullable())


def _group_consecutive_lines(numbers: DataFrame, block_size: int) -> DataFrame:
    """Label each ``line_no`` with the ``first_line_no`` of its consecutive run (gaps and islands).

    Runs are first detected within blocks of line numbers. Only runs that reach the end of their
    block, at most one row per block, enter the global window that propagates run starts.
    """
    line_no = col("line_no")
    prev_line_no = col("previous")
    block_window = Window.partitionBy("block").orderBy("line_no")
    # Both uses of ``block_runs`` apply the same null filter, so they share one scan and shuffle.
    block_runs = (
        numbers.withColumn("block", line_no - pmod(line_no, lit(block_size)))
        .filter(col("block").isNotNull())
        .withColumn("previous", lag(line_no).over(block_window))
        .withColumn(
            "start",
            F.max(when(~prev_line_no.eqNullSafe(line_no - 1), line_no)).over(
                block_window
            ),
        )
    )
    global_window = Window.orderBy("line_no")
    global_start = when(~prev_line_no.eqNullSafe(col("start") - 1), col("start"))
    propagated_starts = (
        block_runs.filter(line_no - col("block") == block_size - 1)
        .withColumn("previous", lag(line_no).over(global_window))
        .withColumn("carried", F.max(global_start).over(global_window))
        .select((line_no + 1).alias("block"), "carried")
    )
    inherited_start = when(col("start") == col("block"), col("carried"))
    return block_runs.join(propagated_starts, "block", "left").select(
        "line_no", coalesce(inherited_start, "start").alias("first_line_no")
    )
