"""Copy database tables to the data root and profile their columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.types import StringType, StructField

from daytally.functions.numbers import sum_or_zero
from daytally.parallel import run_in_parallel
from daytally.sources.data_root import DataRoot
from daytally.sources.tables import TableSource


def copy_tables(
    source: TableSource, tables: Sequence[str], root: DataRoot
) -> dict[str, str]:
    """Copy each table in full in the format of ``root`` (text or typed) and return the paths."""
    names = list(dict.fromkeys(tables))
    paths = run_in_parallel(
        root.spark, lambda name: root.write(name, source.table(name)), names
    )
    return dict(zip(names, paths))


def profile_columns(source: TableSource, tables: Sequence[str]) -> DataFrame:
    """Return each column's row count, null count and text length, to reconcile copy and source."""
    return reduce(
        DataFrame.union, (_profile_table(name, source.table(name)) for name in tables)
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    def build_stats(position: int, field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        length = (
            sum_or_zero(F.length(df[position]))
            if is_string
            else lit(None).cast("bigint")
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(df[position].isNull()).alias("null_count"),
            length.alias("text_length"),
        )

    stats = array(
        *(build_stats(position, field) for position, field in enumerate(df.schema))
    )
    profile_df = df.agg(stats.alias("columns"))
    return profile_df.select(lit(name).alias("source"), inline("columns"))
