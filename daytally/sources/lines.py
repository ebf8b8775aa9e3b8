"""Batch and streaming readers that load an export as ``(line_no, line)`` rows.

An export is either plain text or a line table: Parquet files that already have these columns.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from daytally.scratch import materialise_lookup_table

LINE_SCHEMA = "line_no bigint, line string"

# Columns that identify a line's input split until line numbers are assigned.
SPLIT_KEY = ["file", "split"]

# About 50 MB of paths and offsets, enough to cover 30 TB of text.
_MAX_BROADCAST_SPLITS = 250_000


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read newline-delimited text files, treating carriage returns as data.

    Numbering costs an extra pass over the data, so ``line_no`` is null unless ``numbered`` is set.
    Setting it also adds the ``origin`` column.
    """
    lines = _add_split_metadata(spark.read.text(path, lineSep="\n"))
    if not numbered:
        return lines.drop(*SPLIT_KEY)
    lines = _pin_input_splits(lines)
    return _assign_line_numbers(
        lines,
        materialise_lookup_table(
            _compute_split_offsets(lines), "splits", _MAX_BROADCAST_SPLITS
        ),
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows from the Parquet files under ``path``, including subfolders."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream unnumbered lines from the text exports under ``path``, including subfolders."""
    return _add_split_metadata(
        _create_stream_reader(spark, files_per_batch).text(path, lineSep="\n")
    )


def number_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Number a micro-batch of lines or parsed records if it came from :func:`stream_text`."""
    if not set(SPLIT_KEY) <= set(batch_df.columns):
        return batch_df
    # Safe to broadcast: a micro-batch has a bounded number of files, and therefore of splits.
    return _assign_line_numbers(batch_df, broadcast(_compute_split_offsets(batch_df)))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a recursive file stream reader with effectively no file age limit.

    Moved files keep their modification time, and by default Spark skips files that are more than
    a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def _add_split_metadata(text_df: DataFrame) -> DataFrame:
    """Tag each line with its source ``file`` and the start offset of its input ``split``."""
    return text_df.select(
        lit(None).cast("bigint").alias("line_no"),
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
    )


def _pin_input_splits(lines: DataFrame) -> DataFrame:
    """Pin the input splits by planning the scan once. Data stays in the JVM and is not copied.

    Otherwise a second scan could choose different split boundaries if the cluster has resized.
    """
    spark, jdf = lines.sparkSession, lines._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert a task's consecutive row IDs to line numbers."""
    line_count = col("size")
    last_row_id = col("last")
    split_stats = (
        lines.withColumn("serial", monotonically_increasing_id())
        .groupBy(*SPLIT_KEY)
        .agg(count("*").alias("size"), F.max("serial").alias("last"))
    )
    count_with_gap = line_count + (col("split") == 0).cast("int")
    return split_stats.select(
        *SPLIT_KEY,
        (
            F.sum(count_with_gap).over(Window.orderBy(*SPLIT_KEY)) - 1 - last_row_id
        ).alias("overall"),
        (
            F.sum(line_count).over(Window.partitionBy("file").orderBy("split"))
            - last_row_id
        ).alias("in_file"),
    )


def _assign_line_numbers(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Number lines from 1, ordered by file name and position, skipping one number between files.

    ``origin`` holds the file path and the line number within that file.
    """
    row_id = col("serial")
    joined = lines.withColumn("serial", monotonically_increasing_id()).join(
        offsets, SPLIT_KEY
    )
    origin = struct("file", (row_id + col("in_file")).alias("line_no"))
    numbered = joined.withColumns(
        {"line_no": row_id + col("overall"), "origin": origin}
    )
    return numbered.drop("serial", *offsets.columns)
