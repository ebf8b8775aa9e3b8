"""Exact integer arithmetic for monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers without casting to double, truncating toward zero; null if divisor is 0."""
    return when(divisor != 0, call_function("div", dividend, divisor))
