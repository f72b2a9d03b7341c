"""Prevents expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating its expression.

    Predicate pushdown inlines projected expressions into filters, which would parse a line or a date once per
    reference. Filters on a generator's output are not pushed down, and exploding a one-element array keeps every row.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
