"""Shared Spark helpers for the corpus operators: batched text UDFs, scratch tables and lookup joins."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.arrays import batch_slices
from wardlight.networks.components import connected_components
from wardlight.plans.joins import lookup_join, salted_lookup_join
from wardlight.plans.scratch import materialize
from wardlight.session import default_settings, add_library_to_worker_path

# At this chunk size, NumPy operations stay in the CPU cache and their temporary arrays stay small.
_PORTION_BYTES = 1 << 19
# Several copies of an Arrow batch are held in memory at once, outside the heap that Spark tracks.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _configure_workers(spark: SparkSession) -> None:
    """Make the library importable on Python workers and set a small Arrow batch size unless one is configured."""
    add_library_to_worker_path(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def text_batch_slices(
    texts: pa.Array, max_bytes: int = _PORTION_BYTES
) -> Iterator[slice]:
    """Split non-null texts into slices of at most `max_bytes`. An oversized text gets its own slice."""
    return batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def sanitize_text(text_column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(text_column), F.lit("")))


def text_bytes(text_column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, texts: Column
) -> Column:
    """Apply `func` as an Arrow UDF to small chunks of a non-null column. It must return one value per text."""
    _configure_workers(SparkSession.active())

    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[chunk]) for chunk in text_batch_slices(batch)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(texts)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run a library function with `mapInArrow`, then release unused memory because workers are reused across tasks."""

    def map_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _configure_workers(df.sparkSession)
    return df.mapInArrow(map_and_release_memory, schema)


def map_groups(
    df: DataFrame, keys: list[str], num_partitions: int, func: Callable, schema: str
) -> DataFrame:
    """Run `applyInArrow` on `num_partitions` partitions. By default, Spark sizes them by bytes, not compute cost."""
    _configure_workers(df.sparkSession)
    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group), schema)
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    num_partitions: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply `func` to each key's rows from both, partitioning as in `map_groups`."""
    _configure_workers(left_df.sparkSession)
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (left_df, right_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a scratch table in the shared directory and eagerly clean up its upstream shuffle files."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a compact, non-null key that distinguishes rows with the same ID but different content."""
    return F.struct(
        F.col(id_column).cast("bigint").alias("id"),
        F.xxhash64(content_column).alias("content"),
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their count as `copies`. A compact `key` column must identify each distinct row.

    Only duplicate rows are shuffled, and map-side aggregation keeps a hot key from overloading a single task.
    """
    duplicate_keys_df = settle(
        df.groupBy("key").count().filter(F.col("count") > 1).select("key"),
        "repeated_keys",
    )
    counted_df = df.withColumn("copies", F.lit(1).cast("bigint"))
    if duplicate_keys_df.isEmpty():
        return counted_df
    duplicates_df, unique_df = (
        lookup_join(counted_df, duplicate_keys_df, ["key"], how)
        for how in ("left_semi", "left_anti")
    )
    return unique_df.union(
        settle(
            duplicates_df.groupBy(*df.columns).agg(F.sum("copies").alias("copies")),
            "merged_rows",
        )
    )


def with_lookup_columns(
    df: DataFrame, key: Column, table: DataFrame, **columns: Callable[[Column], Column]
) -> DataFrame:
    """Left join `df` to a table with one row per `key` and derive `columns` from the matched row (null if unmatched).

    Both sides grow with the corpus, so this always uses a sort-merge join.
    """
    left_key, right_key, match_column = (
        unique_column_name(df, name) for name in ("own_key", "other_key", "found")
    )
    lookup_df = table.select(
        F.col("key").alias(right_key),
        F.struct(*table.drop("key").columns).alias(match_column),
    )
    joined_df = df.withColumn(left_key, key).join(
        lookup_df.hint("merge"), F.col(left_key) == F.col(right_key), "left"
    )
    return joined_df.withColumns(
        {name: derive(F.col(match_column)) for name, derive in columns.items()}
    ).drop(left_key, right_key, match_column)


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a `leader` column containing the minimum `first` value in the connected component of each `node`."""
    roots_df = lookup_join(
        nodes_df, connected_components(edges_df), ["node"], "left"
    ).withColumn("root", F.coalesce("root", "node"))
    roots_df = settle(roots_df, "roots")
    components_df = roots_df.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
    leaders_df = settle(components_df.filter(F.col("size") > 1).drop("size"), "leaders")
    joined_df = salted_lookup_join(
        roots_df, leaders_df, ["root"], spread_by=["node"], how="left"
    )
    return joined_df.withColumn("leader", F.coalesce("leader", "first")).drop("root")
