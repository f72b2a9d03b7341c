"""Skew-resistant joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.plans.scratch import materialize

_ROWS_PER_CHUNK = 1024
_BLOOM_FILTER_WORDS = 1 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution broadcasts the table if it is small at runtime, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle. A plain equi-join to an
    aggregate reuses the aggregate's partitioning, which prevents splitting; a null-safe join does not.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a `_salt` column hashed from `spread_by`, so partitioning is deterministic across task retries."""
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(4 * get_shuffle_partitions(df)))
    )


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size (exact if materialized) is within the broadcast threshold."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size))
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted `lookup_join`, for when both sides grow with the data and `df` may be skewed.

    A small enough table is broadcast. Otherwise `df` is salted by its `spread_by` columns, and each key's
    table rows (there may be several) are replicated only for the salts that occur with that key.
    """
    if _is_broadcastable(table):
        return lookup_join(df, F.broadcast(table), keys, how)
    salted = _with_salt(df, spread_by)
    replicated = lookup_join(salted.select(*keys, "_salt").distinct(), table, keys)
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches in a materialized `table`.

    Only the possible matches need an exact join. Each key sets four bits of one 64-bit word in the Bloom filter.
    A saturated filter produces more false positives, but never false negatives.
    """
    key_hash = F.xxhash64(*keys)
    word = F.pmod(
        F.shiftright(key_hash, 24),
        F.lit(min(table.count() // 4 + 1, _BLOOM_FILTER_WORDS)),
    )
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    # Safe to broadcast: the number of words is capped.
    bloom = F.broadcast(
        materialize(
            table.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
            "sieve",
        )
    )
    might_contain = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def partitioned_cross_join(df: DataFrame, table: DataFrame) -> DataFrame:
    """Cross join `df` with a materialized `table`, without broadcasting or replicating data on disk.

    Each task reads one partition from each side, so `df` should come directly from a scan or a shuffle.
    """
    return df.crossJoin(table.hint("shuffle_replicate_nl"))


def pack_into_chunks(table: DataFrame, chunk_size: int = _ROWS_PER_CHUNK) -> DataFrame:
    """Pack a materialized `table` into `sheet` arrays of up to `chunk_size` rows, and materialize the result."""
    row_id = F.monotonically_increasing_id()
    chunked = table.select(
        F.struct("*").alias("row"),
        F.call_function("div", row_id, F.lit(chunk_size)).alias("number"),
    )
    return materialize(
        chunked.groupBy("number")
        .agg(F.collect_list("row").alias("sheet"))
        .drop("number"),
        "sheets",
    )


def fan_out(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join `df` to a materialized `table` in which each input row has many matches.

    Spark sizes tasks by input, but here the output is far larger, so `df` is distributed by `spread_by` over a
    fixed number of partitions. A table too large to broadcast is replicated to the partitions that need its keys.
    Without `keys`, every task reads the whole table, in chunks to avoid copying a wide row for each match.
    """
    num_partitions = get_shuffle_partitions(df)
    if not keys:
        # Repartition by a hash: after grouping by the same columns, Spark would skip the shuffle and coalesce partitions.
        joined = partitioned_cross_join(
            df.repartition(num_partitions, F.xxhash64(*spread_by)),
            pack_into_chunks(table),
        )
        return joined.select(*df.columns, F.inline("sheet"))
    if _is_broadcastable(table):
        return lookup_join(
            df.repartition(num_partitions, *spread_by), F.broadcast(table), keys
        )
    salted = _with_salt(df, spread_by)
    key_salts = salted.select(*keys, F.col("_salt").alias("_slot")).distinct()
    hashable_columns = [name for name, dtype in table.dtypes if "map<" not in dtype]
    replicated = salted_lookup_join(
        table, key_salts, keys, hashable_columns
    ).withColumnRenamed("_slot", "_salt")
    # A struct join key is null-safe, and lets the join reuse this partitioning instead of shuffling again.
    left, right = (
        side.withColumn("_place", F.struct(*keys, "_salt"))
        .drop("_salt")
        .repartition(num_partitions, "_place")
        for side in (salted, replicated)
    )
    return left.join(right.drop(*keys).hint("merge"), "_place").drop("_place")


def with_group_values(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, avoiding a window that would move a whole group to one task."""
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, aggregated, keys)


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group minimum of `value_col` to every row of a potentially large, skewed DataFrame.

    A partial minimum is computed per group and salt, so the window only processes those few rows.
    """
    if _is_broadcastable(df):
        return with_group_values(df, keys, **{output_col: F.min(value_col)})
    salted = _with_salt(df, [value_col])
    partial_minima = salted.groupBy(*keys, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    minima = partial_minima.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*keys))
    )
    return lookup_join(salted, minima, [*keys, "_salt"]).drop("_salt")


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of `df` as a lazy scalar subquery for use in any other DataFrame."""
    return df.agg(aggregate).scalar()
