"""Idempotent appends to a plain partitioned directory."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.files import SUCCESS_MARKER, HadoopFileSystem, ManagedDirectory

# Renames block on file system I/O, so batches with many files are moved in parallel.
_MOVERS, _FILES_PER_MOVER = 16, 20


def drain(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since a stream commits its state only when the batch is computed."""
    batch_df.write.save(format="noop", mode="append")


def append_missing(df: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Append the rows whose `keys` do not already exist in `folder`."""
    HadoopFileSystem(df.sparkSession, folder).make_folder(folder)
    existing_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    df.join(existing_df, list(keys), "left_anti").write.parquet(folder, mode="append")


class IdempotentAppender:
    """Append named batches to a partitioned directory exactly once.

    Each batch is written to a hidden staging directory, and its files are then moved into place. The
    staging directory is kept as a commit marker (receipt). A retry finds the marker, skips the computation
    and moves only the remaining files, so a failure at any point neither loses nor duplicates rows. Unlike
    Spark's streaming file sink, this produces a table that other jobs can also append to and compact.

    Output is Parquet by default. Pass `write` to write a batch's partitions to a directory in another format.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str],
        write: Callable[[DataFrame, str], None] | None = None,
    ):
        self._write = write or self._write_parquet
        self._spark = spark
        self._folder = folder
        self._partition_by = list(partition_by)
        self._files = HadoopFileSystem(spark, folder)
        self._receipts = f"{folder}/_appends"
        self._own_receipts: list[ManagedDirectory] = []
        self._files.make_folder(folder)

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Append `df` unless `batch_name` was already written. Return whether the batch is new."""
        staging_dir = self._staged(batch_name)
        is_new = staging_dir is None
        if is_new:
            self._own_receipts.append(
                ManagedDirectory(self._spark, self._receipts, self._label(batch_name))
            )
            staging_dir = self._own_receipts[-1].path
            self._write(df, staging_dir)
            if not self._files.exists(f"{staging_dir}/{SUCCESS_MARKER}"):
                self._files.write_text(f"{staging_dir}/{SUCCESS_MARKER}", "")
        paths = self._files.find(
            f"{staging_dir}/{'*=*/' * len(self._partition_by)}part-*"
        )
        chunks = [
            paths[start : start + _FILES_PER_MOVER]
            for start in range(0, len(paths), _FILES_PER_MOVER)
        ]
        with ThreadPoolExecutor(_MOVERS) as pool:
            list(pool.map(self._move_in, chunks))
        return is_new

    def append_next(self, df: DataFrame, batch_name: str) -> None:
        """Append a micro-batch and delete this run's older commit markers, as only the latest batch can be replayed."""
        if not self.append(df, batch_name):
            drain(df)
        while len(self._own_receipts) > 1:
            self._own_receipts.pop(0).remove()

    def read(self, schema: str) -> DataFrame:
        """Read all appended rows."""
        return (
            self._spark.read.schema(schema)
            .parquet(self._folder)
            .select(*StructType.fromDDL(schema).names)
        )

    def partitions_of(self, batch_name: str) -> list[list[str]]:
        """Return the partitions the batch was written to, each as a list of `column=value` path segments."""
        depth = len(self._partition_by)
        return [
            path.split("/")[-depth:]
            for path in self._files.find(self._staged(batch_name) + "/*=*" * depth)
        ]

    def names(self) -> list[str]:
        """Return the names of the batches that have a commit marker."""
        markers = self._files.find(f"{self._receipts}/*/{SUCCESS_MARKER}")
        return [unquote(marker.split("/")[-2].partition("@")[0]) for marker in markers]

    def _move_in(self, paths: Sequence[str]) -> None:
        for path in paths:
            self._files.move(
                path,
                "/".join(
                    [self._folder, *path.split("/")[-len(self._partition_by) - 1 :]]
                ),
            )

    def _write_parquet(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, mode="append", partitionBy=self._partition_by)

    def _staged(self, batch_name: str) -> str | None:
        markers = self._files.find(
            f"{self._receipts}/{self._label(batch_name)}*/{SUCCESS_MARKER}"
        )
        return markers[0].rpartition("/")[0] if markers else None

    @staticmethod
    def _label(batch_name: str) -> str:
        return quote(batch_name, safe="") + "@"
