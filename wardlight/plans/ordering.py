"""Sorting, row numbering and adjacent-row pairing that stay parallel regardless of group size."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import int_div
from wardlight.plans.scratch import materialize

_ROWS_PER_WINDOW = 10_000


def ascending(keys: Sequence[str]) -> list[Column]:
    """Return the library's standard sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(key) for key in keys]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def sort_with_partition_tiebreak(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort `df`, breaking ties by source partition ID so that a skewed sort key can span partitions."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def number_rows(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order.

    Each sorted partition is numbered independently. Only per-partition statistics are collected, to compute offsets.
    """
    id_columns = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        sort_with_partition_tiebreak(df, order).withColumns(id_columns), "numbering"
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition, first_serial, count in sorted(partition_stats):
        offsets[partition] = next_row_number - first_serial
        next_row_number += count
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_partition")
    )
    return sorted_df.withColumn(output_col, F.col("_serial") + offset).drop(*id_columns)


def consecutive_pairs(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Return each pair of adjacent rows in the global order, as the structs `earlier` and `later`.

    The sorted rows are split into buckets that overlap by one row, which bounds the window partition size.
    """
    numbered = number_rows(df, order, "_number")
    buckets = F.sequence(
        *(int_div(F.col("_number") + offset, _ROWS_PER_WINDOW) for offset in (0, 1))
    )
    bucketed = numbered.select(
        F.struct(*df.columns).alias("later"),
        "_number",
        F.explode(buckets).alias("_stretch"),
    )
    previous_row = F.lag("later").over(
        Window.partitionBy("_stretch").orderBy("_number")
    )
    return bucketed.select(previous_row.alias("earlier"), "later").filter(
        F.col("earlier").isNotNull()
    )
