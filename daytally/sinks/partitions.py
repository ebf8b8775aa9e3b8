"""Overwrite selected partitions of a folder, leaving the rest unchanged."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from daytally.files import Location, validate_path_segment
from daytally.parallel import run_in_parallel


def partition_name(**values: object) -> str:
    """Return a partition's path relative to its table, such as ``year_month=201503``."""
    return "/".join(
        f"{column}={validate_path_segment(value)}" for column, value in values.items()
    )


def partition_name_column(columns: Sequence[str]) -> Column:
    """Build :func:`partition_name` as a column expression. Filtering on it prunes partitions."""
    segments = (
        concat(lit(f"{column}="), col(column).cast("string")) for column in columns
    )
    return concat_ws("/", *segments)


def overwrite_partitions(
    df: DataFrame,
    folder: Location,
    partition_by: Sequence[str],
    partitions: Collection[str] = (),
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions present in ``df``, and all those listed in ``partitions``.

    Spark writes to a hidden staging folder and commits the partitions once every task has
    succeeded, so a failed write changes nothing. Dynamic overwrite skips partitions that receive
    no rows, so any of ``partitions`` that still contains an old file is truncated afterwards.
    """
    old_files = {name: (folder / name).any_child() for name in partitions}
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(folder.path, file_format, "overwrite")
    skipped_partitions = [
        folder / name
        for name, old_file in old_files.items()
        if old_file and old_file.exists()
    ]
    if skipped_partitions:
        schema = df.drop(*partition_by).schema
        run_in_parallel(
            folder.spark,
            lambda partition: write_empty_partition(partition, schema, file_format),
            skipped_partitions,
        )


def write_empty_partition_tree(
    parent_dir: Location, schema: StructType, partition_by: Sequence[str]
) -> None:
    """Clear all partitions under a parent folder, such as a date's, in a single Spark job."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    writer = create_empty_df(parent_dir.spark, schema).write.options(**options)
    writer.parquet(parent_dir.path, "overwrite", list(partition_by))


def write_empty_partition(
    partition: Location, schema: StructType, file_format: str = "parquet"
) -> None:
    """Overwrite a partition with an empty DataFrame."""
    create_empty_df(partition.spark, schema).write.save(
        partition.path, file_format, "overwrite"
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that, unlike one built from a list, needs no Python workers."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)
