"""Dyadic interval decomposition for rewriting date range joins as equi-joins.

The calendar is split into aligned blocks of 1, 2, 4, ... days, indexed like a binary heap. A date belongs
to one block of each size, and a range of n days decomposes into at most 2 * log2(n) + 1 disjoint blocks.
A date inside a range shares exactly one block ID with it, and a date outside shares none.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.columns import ColumnOrName

# 2 ** 22 days cover the years 1 to 9999.
_LEVELS = 22
_DAYS_BEFORE_1970 = 719_162


def _leaf_block(day: ColumnOrName) -> Column:
    return F.unix_date(day) + (_DAYS_BEFORE_1970 + 2**_LEVELS)


def _ancestor(block: Column, level: Column) -> Column:
    return F.call_function("shiftright", block, level)


def enclosing_blocks(day: ColumnOrName) -> Column:
    """Return the IDs of the blocks that contain `day`, one per level."""
    levels = F.sequence(F.lit(0), F.lit(_LEVELS - 1))
    return F.transform(levels, lambda level: _ancestor(_leaf_block(day), level))


def tiling_blocks(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the IDs of the disjoint blocks covering `start` to `end` inclusive. Empty if the range is invalid."""
    lower_exclusive = _leaf_block(start) - 1
    upper_exclusive = _leaf_block(end) + 1

    def get_blocks_at_level(level: Column) -> Column:
        left = _ancestor(lower_exclusive, level)
        right = _ancestor(upper_exclusive, level)
        has_gap = right - left > 1
        return F.array(
            F.when(has_gap & (left.bitwiseAND(1) == 0), left + 1),
            F.when(has_gap & (right.bitwiseAND(1) == 1), right - 1),
        )

    max_level = F.ceil(
        F.log2(F.greatest(upper_exclusive - lower_exclusive, F.lit(1)))
    ).cast("int")
    return F.array_compact(
        F.flatten(F.transform(F.sequence(F.lit(0), max_level), get_blocks_at_level))
    )
