"""Ratios, means and other aggregate expressions used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.columns import ColumnOrName, as_column


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded ratio of `part` to `total`, or null if `total` is 0."""
    return F.try_divide(part, total)


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. The result is exact over the full bigint range."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def ceil_div(count: ColumnOrName, divisor: int) -> Column:
    """Divide a non-negative count by `divisor`, rounding up."""
    return int_div(as_column(count) + (divisor - 1), divisor)


def truncated_mean(value: ColumnOrName) -> Column:
    """Return the mean of a group's non-null values, truncated toward zero, or null if there are none."""
    return int_div(F.sum(value), F.nullif(F.count(value), F.lit(0)))


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Sum `value` over the rows in a group that match `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return a group's value with the highest `count`, which may be null. Ties go to the lowest value, nulls last."""
    return F.min(
        F.struct(-as_column(count), F.isnull(value), as_column(value).alias("value"))
    )["value"]
