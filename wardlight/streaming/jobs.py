"""Shared utilities and base classes for starting streaming jobs and persisting running aggregates."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlight.session import default_settings, is_local
from wardlight.sources.keyed_table import KeyedTable

# State never expires, so use RocksDB to keep it on disk instead of the heap and checkpoint only the changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint. With `available_now`, stop once caught up."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = stream_df.sparkSession
    # State partitions are never coalesced at runtime, so limit them to the core count in local mode.
    shuffle_config = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    with default_settings(spark, _STATE_STORE_CONFIG | shuffle_config):
        return writer.start(checkpointLocation=checkpoint_dir)


def _get_query_id(batch_df: DataFrame) -> str:
    """Return the streaming query ID, which Spark persists in the checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def get_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across replays and unique across checkpoints."""
    return f"{_get_query_id(batch_df)}-{batch_id}"


class LineLogJob(ABC):
    """Base class for jobs that consume a line log stream and write their result to the `output` directory."""

    output_mode = "append"

    @abstractmethod
    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, lines_df: DataFrame, checkpoint_dir: str, available_now: bool = False
    ) -> StreamingQuery:
        """Start consuming `lines_df`, or resume from `checkpoint_dir`."""
        return start_stream(
            self.transform(lines_df),
            self.write_batch,
            checkpoint_dir,
            available_now,
            self.output_mode,
        )


class LiveTable(LineLogJob):
    """A job that upserts its result by key. By default, `transform` is an aggregation run in update mode.

    Spark partially aggregates each micro-batch per task before updating the state store, so hot keys
    do not cause skew.
    """

    output_mode = "update"
    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, output: str):
        self.table = KeyedTable(spark, output, self.schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id, _get_query_id(batch_df))

    def result(self) -> DataFrame:
        return self.table.read()
