"""The encounter table: Parquet files partitioned by `year`, `month` and `day`.

A table is identified either by its path, which must contain a slash, or by its catalog name. Catalog
tables in other formats support reads and appends, but not rewrites.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.files import HadoopFileSystem, ManagedDirectory
from wardlight.functions.dates import ingest_date, is_ingested_on
from wardlight.schema import DATE_COLUMNS, ENCOUNTER_SCHEMA
from wardlight.session import default_settings
from wardlight.sources.appends import IdempotentAppender

ROWS_PER_FILE = 1_000_000

# Optional column for rewrites: rows with the same date and file number are written to the same file.
FILE_NUMBER = "file_no"

# File open overhead dominates for small daily partitions, so stop AQE from coalescing them all into one task.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def ingest_days(df: DataFrame) -> set[date]:
    """Collect the distinct ingest dates in `df`. The result is small: at most one value per calendar day."""
    return {day for (day,) in df.select(ingest_date()).distinct().collect()}


class _PendingRewrite(NamedTuple):
    """Replacement rows for a set of daily partitions, staged in `journal` but possibly not fully applied."""

    journal: str
    rows: DataFrame
    days: set[date]
    rows_per_file: int


class EncounterTable:
    """Reads and writes an encounter table, creating it on the first write.

    Only one batch job may write at a time. Streams may append concurrently to partitions it does not overwrite.
    """

    def __init__(
        self, spark: SparkSession, table: str, schema: StructType = ENCOUNTER_SCHEMA
    ):
        self._spark = spark
        self._table = table
        self._schema = schema
        self._in_catalog = "/" not in table

    def create(self, location: str | None = None) -> str:
        """Create the table if it does not exist and return its path. `location` sets a catalog table's path."""
        if not self._in_catalog:
            HadoopFileSystem(self._spark, self._table).make_folder(self._table)
        elif not self._spark.catalog.tableExists(self._table):
            writer = self._no_rows().write.options(
                **({"path": location} if location else {})
            )
            writer.saveAsTable(self._table, "parquet", "ignore", list(DATE_COLUMNS))
        return self._storage[0]

    def read(self) -> DataFrame:
        """Read the current table. Partitions with an interrupted rewrite are read from its staged rows."""
        if self._in_catalog:
            self._spark.catalog.refreshTable(self._table)
            df = self._spark.table(self._table)
        else:
            df = (
                self._spark.read.schema(self._schema)
                .parquet(self._table)
                .select(*self._schema.names)
            )
        for rewrite in self._pending_rewrites():
            df = df.filter(~is_ingested_on(rewrite.days)).union(
                rewrite.rows.select(*df.columns)
            )
        return df

    def append(self, df: DataFrame, file_format: str = "parquet") -> None:
        """Append rows to their partitions. Only catalog tables support other formats, such as 'orc' or 'hive'."""
        if file_format == "parquet":
            self.finish_rewrites(touching=df)
        elif not self._in_catalog:
            raise ValueError(
                f"a table in a folder is always Parquet, not {file_format}"
            )
        writer = self._laid_out(df).write.option("maxRecordsPerFile", ROWS_PER_FILE)
        save = writer.saveAsTable if self._in_catalog else writer.save
        with default_settings(self._spark, _WRITE_SETTINGS):
            save(self._table, file_format, "append", list(DATE_COLUMNS))

    def append_once(self, df: DataFrame, load_name: str) -> bool:
        """Append rows idempotently, keyed by `load_name`, and return whether the load is new."""
        self.finish_rewrites(touching=df)
        with default_settings(
            self._spark,
            _WRITE_SETTINGS | {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_FILE)},
        ):
            is_new = self._appender.append(self._laid_out(df), load_name)
        self._register_partitions(load_name)
        return is_new

    def append_batch(self, df: DataFrame, batch_name: str) -> None:
        """Append a stream's next micro-batch without a shuffle. Replaying the latest batch adds no rows."""
        self.finish_rewrites(touching=df)
        self._appender.append_next(df.select(*self._schema.names), batch_name)
        self._register_partitions(batch_name)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite every daily partition present in `df`, which must not be derived from this table."""
        self.require_parquet()
        self.finish_rewrites()
        self._overwrite(df, ROWS_PER_FILE)

    def rewrite_days(
        self, df: DataFrame, days: Collection[date], rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Overwrite `days` with `df`, which may be derived from this table. Days with no rows in `df` are emptied.

        Rows are staged in a hidden directory before any partition changes. If the job stops partway through the
        overwrite, readers use the staged copy and the next job to write to those partitions completes the rewrite.
        """
        self.require_parquet()
        journal = ManagedDirectory(self._spark, f"{self._folder}/_rewrites", "rewrite")
        df.write.parquet(f"{journal.path}/rows")
        manifest = {
            "days": sorted(map(str, days)),
            "rows_per_file": rows_per_file,
            "schema": df.schema.jsonValue(),
        }
        self.finish_rewrites()
        journal.write_text(f"{journal.path}/draft", json.dumps(manifest))
        journal.move(f"{journal.path}/draft", f"{journal.path}/pending")
        self.finish_rewrites()
        journal.remove()

    def finish_rewrites(self, touching: DataFrame | None = None) -> None:
        """Apply all pending rewrites, or only those that share a partition with `touching` if it is given."""
        fs = HadoopFileSystem(self._spark, self._folder)
        for rewrite in self._pending_rewrites():
            if touching is None or rewrite.days & ingest_days(touching):
                self._overwrite(rewrite.rows, rewrite.rows_per_file)
                for day in rewrite.days - ingest_days(rewrite.rows):
                    partition_path = f"{self._folder}/year={day.year}/month={day.month}/day={day.day}"
                    self._no_rows().drop(*DATE_COLUMNS).write.parquet(
                        partition_path, mode="overwrite"
                    )
                fs.move(f"{rewrite.journal}/pending", f"{rewrite.journal}/finished")

    def require_parquet(self) -> str:
        """Return the table's path. Raise ValueError if it is not Parquet, as other formats cannot be rewritten."""
        table_path = self._folder
        file_format = self._storage[1]
        if file_format != "parquet":
            raise ValueError(
                f"{self._table} is stored as {file_format}; this job needs Parquet"
            )
        return table_path

    @cached_property
    def _storage(self) -> tuple[str, str]:
        """The path and file format of the existing table."""
        if not self._in_catalog:
            return self._table, "parquet"
        description = self._spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", args=[self._table]
        )
        details = {row.col_name: row.data_type for row in description.collect()}
        return details.get("Location", ""), details.get("Provider", "view").lower()

    @cached_property
    def _folder(self) -> str:
        return self.create()

    @cached_property
    def _appender(self) -> IdempotentAppender:
        table_path = self._folder
        is_parquet = self._storage[1] == "parquet"
        return IdempotentAppender(
            self._spark,
            table_path,
            DATE_COLUMNS,
            None if is_parquet else self._write_alike,
        )

    def _write_alike(self, df: DataFrame, path: str) -> None:
        """Write files in this table's format, using a temporary external table with the same definition."""
        staging_table = ".".join(
            [*self._table.split(".")[:-1], f"staged_{uuid.uuid4().hex}"]
        )
        create_sql = (
            "CREATE TABLE IDENTIFIER({twin}) LIKE IDENTIFIER({table}) LOCATION {folder}"
        )
        self._spark.sql(create_sql, twin=staging_table, table=self._table, folder=path)
        try:
            with default_settings(
                df.sparkSession, {"hive.exec.dynamic.partition.mode": "nonstrict"}
            ):
                df.select(*self._spark.table(staging_table).columns).write.insertInto(
                    staging_table
                )
        finally:
            self._spark.sql("DROP TABLE IDENTIFIER(?)", args=[staging_table])

    def _register_partitions(self, load_name: str) -> None:
        if self._in_catalog and (partitions := self._appender.partitions_of(load_name)):
            partition_clauses = " ".join(
                f"PARTITION ({', '.join(spec)})" for spec in partitions
            )
            self._spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD IF NOT EXISTS {partition_clauses}",
                args=[self._table],
            )

    def _pending_rewrites(self) -> list[_PendingRewrite]:
        table_path, file_format = self._storage
        if file_format != "parquet":
            return []
        fs = HadoopFileSystem(self._spark, table_path)
        rewrites = []
        for path in fs.find(f"{table_path}/_rewrites/*/pending"):
            journal = path.rpartition("/")[0]
            manifest = json.loads(fs.read_text(path))
            df = self._spark.read.schema(
                StructType.fromJson(manifest["schema"])
            ).parquet(f"{journal}/rows")
            rewrites.append(
                _PendingRewrite(
                    journal,
                    df,
                    set(map(date.fromisoformat, manifest["days"])),
                    manifest["rows_per_file"],
                )
            )
        return rewrites

    def _no_rows(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return self._spark.range(0).select(*null_columns)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition by date to avoid small files, while splitting large partitions across tasks."""
        if FILE_NUMBER in df.columns:
            return df.repartition(*DATE_COLUMNS, FILE_NUMBER).select(
                *self._schema.names
            )
        return df.select(*self._schema.names).hint("rebalance", *DATE_COLUMNS)

    def _overwrite(self, df: DataFrame, rows_per_file: int) -> None:
        writer = self._laid_out(df).write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
        )
        with default_settings(self._spark, _WRITE_SETTINGS):
            writer.parquet(
                self._folder, mode="overwrite", partitionBy=list(DATE_COLUMNS)
            )
        if self._in_catalog:
            self._spark.catalog.recoverPartitions(self._table)


def append_encounters(
    encounters: DataFrame, table: str, format: str = "parquet"
) -> None:
    """Append encounters partitioned by year, month and day, creating the table if it does not exist."""
    EncounterTable(encounters.sparkSession, table).append(encounters, format)


def scan_encounters(
    spark: SparkSession,
    table: str,
    columns: Sequence[str] | Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the table, optionally selecting only `columns`. Pass a mapping to also rename them."""
    encounters = EncounterTable(spark, table).read()
    if columns is None:
        return encounters
    selected_df = encounters.select(*columns)
    return (
        selected_df.toDF(*columns.values())
        if isinstance(columns, Mapping)
        else selected_df
    )
