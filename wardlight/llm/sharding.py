"""Shuffle a corpus into balanced shards in two passes: hash into buckets that fit in memory, then shuffle each one."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.numbers import int_div
from wardlight.llm.arrays import offsets
from wardlight.llm.corpus import map_cogroups, settle
from wardlight.plans.joins import salted_lookup_join, get_shuffle_partitions

# Estimated memory per row, excluding its text.
_ROW_OVERHEAD_BYTES = 100


def _estimate_row_bytes(text: Column) -> Column:
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + _ROW_OVERHEAD_BYTES
    )


def _compute_draw_sizes(keyed: DataFrame) -> DataFrame:
    sizes = keyed.groupBy("draw").agg(
        F.count("*").alias("rows"),
        F.sum(_estimate_row_bytes(F.col("row.text"))).alias("bytes"),
    )
    return settle(sizes, "draws")


def _assign_shuffle_keys(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each `row` with a seeded hash as its shuffle key (`draw`), and the row and byte counts per key.

    Rows with enough duplicates to overflow a bucket are salted individually. The salted keys are materialized so
    that they stay stable across task retries.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    key_sizes = _compute_draw_sizes(keyed)
    hot_keys = key_sizes.filter(
        (F.col("rows") > 1) & (F.col("bytes") > bucket_bytes // 4)
    ).select("draw")
    if hot_keys.isEmpty():
        return keyed, key_sizes
    hot_keys = settle(hot_keys, "floods")
    hot_rows, other_rows = (
        salted_lookup_join(keyed, hot_keys, ["draw"], ["draw"], how)
        for how in ("left_semi", "left_anti")
    )
    salted = hot_rows.withColumn(
        "draw", F.xxhash64("draw", F.monotonically_increasing_id())
    )
    keyed = other_rows.union(settle(salted, "redrawn"))
    return keyed, _compute_draw_sizes(keyed)


def _compute_bucket_offsets(bucket_sizes: DataFrame, num_buckets: int) -> DataFrame:
    """Compute each bucket's `start` offset as the exclusive prefix sum of `rows`, ordered by `bucket`.

    The sum runs within bands of buckets and then across bands, so each window holds about sqrt(`num_buckets`) rows.
    """
    banded = bucket_sizes.withColumn(
        "band", int_div(F.col("bucket"), math.isqrt(num_buckets))
    )
    offset_in_band = F.sum("rows").over(
        Window.partitionBy("band").orderBy("bucket")
    ) - F.col("rows")
    band_offset = F.sum("rows").over(Window.orderBy("band")) - F.col("rows")
    bands = (
        banded.groupBy("band")
        .agg(F.sum("rows").alias("rows"))
        .select("band", band_offset.alias("before"))
    )
    return banded.join(bands, "band").select(
        "bucket", (F.col("before") + offset_in_band).alias("start")
    )


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot` within it, in a seeded, uniformly random order.

    Shard row counts differ by at most one, so some shards are empty if there are fewer rows than shards. The order
    depends only on IDs, texts and parameters, not on input partitioning. Rows with the same ID and text each get
    their own slot, but their relative order is unspecified.

    Each task holds one bucket of about `bucket_bytes` at a time, and rows are shuffled between tasks only once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed, key_sizes = _assign_shuffle_keys(
        docs.drop("shard", "slot"), seed, bucket_bytes
    )
    total_rows, total_bytes = (
        total or 0 for total in key_sizes.agg(F.sum("rows"), F.sum("bytes")).first()
    )
    num_buckets = total_bytes // bucket_bytes + 1
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")
    bucket_starts = _compute_bucket_offsets(
        key_sizes.groupBy(bucket).agg(F.sum("rows").alias("rows")), num_buckets
    )
    shard_starts = offsets(
        total_rows // num_shards + (np.arange(num_shards) < total_rows % num_shards)
    )

    def shuffle(rows: pa.Table, bucket_start: pa.Table) -> pa.Table:
        bucket_id = rows["bucket"][0].as_py()
        order = np.argsort(rows["draw"].to_numpy())
        # NumPy's in-place shuffle is Fisher-Yates.
        np.random.default_rng([seed % (1 << 64), bucket_id]).shuffle(order)
        positions = bucket_start["start"][0].as_py() + np.arange(len(rows))
        shard = np.searchsorted(shard_starts, positions, "right").astype(np.int32) - 1
        return pa.table(
            {
                "row": rows["row"].take(order),
                "shard": shard,
                "slot": positions - shard_starts[shard],
            }
        )

    schema = (
        StructType([keyed.schema["row"]]).add("shard", "integer").add("slot", "long")
    )
    shuffled = map_cogroups(
        keyed.select("*", bucket),
        bucket_starts,
        ["bucket"],
        get_shuffle_partitions(docs),
        shuffle,
        schema,
    )
    return shuffled.select("row.*", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new Parquet directory partitioned by `shard`, and read it back.

    Each file contains complete runs of slots in ascending order.
    """
    shuffled = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)
