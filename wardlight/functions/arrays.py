"""Null-safe array helpers. Accessing a missing element returns null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.columns import ColumnOrName


def non_null_values(values: ColumnOrName) -> Column:
    """Remove null elements from an array, preserving order."""
    return F.array_compact(values)


def nth_item(values: ColumnOrName, index: Column | int) -> Column:
    """Return the element at a zero-based index, or null if out of bounds, even in ANSI mode."""
    return F.get(values, index)


def items_after(values: ColumnOrName, index: Column) -> Column:
    """Return the elements after a zero-based index."""
    return F.slice(values, index + 2, F.array_size(values))


def item_count(values: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return nth_item(F.transform(F.array(value), func), 0)


def run_length_encode(values: ColumnOrName) -> Column:
    """Run-length encode a sorted array without nulls as (`item`, `times`) structs, in linear time."""
    run_ends = F.transform(
        values,
        lambda item, index: F.when(
            ~item.eqNullSafe(F.get(values, index + 1)), index + 1
        ),
    )

    def encode_runs(ends: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            start = F.coalesce(F.get(ends, run_index - 1), F.lit(0))
            return F.struct(
                F.get(values, end - 1).alias("item"), (end - start).alias("times")
            )

        return F.transform(ends, encode_run)

    return evaluate_once(non_null_values(run_ends), encode_runs)
