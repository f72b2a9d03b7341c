"""A merge-on-read table whose upsert cost scales with the size of the change, not the size of the table."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.files import (
    SUCCESS_MARKER,
    WRITE_SUCCESS_MARKER,
    HadoopFileSystem,
    ManagedDirectory,
)
from wardlight.sources.appends import drain


class _Version(NamedTuple):
    number: int
    is_whole: bool
    writer: str
    path: str


class KeyedTable:
    """A table of versioned Parquet directories, each holding the new rows for the keys changed by one batch.

    Each key resolves to its rows in the latest version containing it. Versions are written once, so replays are
    idempotent. Every `fold_every` versions, the table is compacted into a full snapshot that readers start from.
    Snapshots are sorted by the last key column, so filters on it or on a correlated column skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        fold_every: int = 20,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = keys
        self._fold_every = fold_every
        self._files = HadoopFileSystem(spark, folder)
        self._own_folders: list[ManagedDirectory] = []

    def upsert(self, df: DataFrame, version: int, writer_id: str) -> None:
        """Upsert `df`, replacing all earlier rows for its keys. Every write must use the same `writer_id`."""
        committed_versions = self._versions()
        if committed_versions and committed_versions[-1].writer != writer_id:
            raise ValueError(
                f"{self._folder} was written under another checkpoint, which numbers its own versions"
            )
        if committed_versions and committed_versions[-1].number >= version:
            drain(df)
            return

        df = df.select(*self._columns, F.lit(version).cast("bigint").alias("version"))
        should_compact = len(committed_versions) >= self._fold_every
        if should_compact:
            df = self._latest(self._scan(committed_versions).unionByName(df)).orderBy(
                *reversed(self._keys)
            )
        version_type = (
            "whole" if should_compact or not committed_versions else "changes"
        )
        version_dir = ManagedDirectory(
            self._spark, self._folder, f"{version}-{version_type}-{writer_id}"
        )
        df.write.options(**WRITE_SUCCESS_MARKER).parquet(
            version_dir.path, mode="append"
        )

        # Retain superseded versions for one more compaction cycle so that in-flight reads can finish.
        self._own_folders.append(version_dir)
        if len(self._own_folders) > 2 * self._fold_every:
            self._own_folders.pop(0).remove()

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        `prefilter` is applied before versions are merged, so only the rows it keeps are shuffled. If it
        keeps a row, it must also keep all later rows for that key.
        """
        versions = self._versions(before)
        df = prefilter(self._scan(versions)) if prefilter else self._scan(versions)
        return (self._latest(df) if len(versions) > 1 else df).drop("version")

    def _versions(self, before: int | None = None) -> list[_Version]:
        """List the committed versions, starting from the latest full snapshot."""
        markers = self._files.find(f"{self._folder}/*/{SUCCESS_MARKER}")
        matches = (
            re.match(r".*/(\d+)-(whole|changes)-([^/]+)-\w+", marker)
            for marker in markers
        )
        versions = sorted(
            _Version(int(match[1]), match[2] == "whole", match[3], match[0])
            for match in matches
        )
        visible_versions = [
            version for version in versions if before is None or version.number < before
        ]
        snapshot_index = max(
            (
                index
                for index, version in enumerate(visible_versions)
                if version.is_whole
            ),
            default=0,
        )
        return visible_versions[snapshot_index:]

    def _scan(self, versions: list[_Version]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, version bigint")
        return reader.parquet(*(version.path for version in versions))

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(*self._keys))
        return (
            df.withColumn("is_newest", F.col("version") == latest_version)
            .filter("is_newest")
            .drop("is_newest")
        )
