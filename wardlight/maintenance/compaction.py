"""Compacts the small files that a running ingest leaves in each daily partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.numbers import ceil_div, int_div
from wardlight.operators.filters import filter_date_range, filter_days
from wardlight.plans.scratch import materialize
from wardlight.schema import DATE_COLUMNS
from wardlight.sources.encounter_table import (
    FILE_NUMBER,
    ROWS_PER_FILE,
    EncounterTable,
    ingest_days,
)


def data_files(encounters: DataFrame) -> DataFrame:
    """List each `file` in a table scan with its date partition and row count (`file_rows`). Reads no data columns."""
    file_name = F.col("_metadata.file_name").alias("file")
    return (
        encounters.select(*DATE_COLUMNS, file_name)
        .groupBy(*DATE_COLUMNS, "file")
        .agg(F.count("*").alias("file_rows"))
    )


def compact_encounter_table(
    spark: SparkSession,
    table: str,
    through: DateLike = date.max,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[date]:
    """Compact each daily partition into the fewest files of at most `rows_per_file` rows. Return the days rewritten.

    While an ingest is running, pass its last completed day as `through`. Each row's output file is derived from its
    row index and the row counts of the preceding files, so a large partition is split evenly and written in
    parallel without a sort. If the job is interrupted, a rerun completes it.
    """
    target = EncounterTable(spark, table)
    target.finish_rewrites()
    encounters = filter_date_range(target.read(), date.min, through)

    files = materialize(data_files(encounters), "files")
    needs_compaction = F.count("*") != ceil_div(F.sum("file_rows"), rows_per_file)
    days = ingest_days(
        files.groupBy(*DATE_COLUMNS)
        .agg(needs_compaction.alias("is_untidy"))
        .filter("is_untidy")
    )
    if days:
        rows_before = F.sum("file_rows").over(
            Window.partitionBy(*DATE_COLUMNS).orderBy("file")
        ) - F.col("file_rows")
        offsets = filter_days(files, days).withColumn("rows_before", rows_before)
        rows = filter_days(encounters, days).select(
            "*", F.col("_metadata.file_name").alias("file"), "_metadata.row_index"
        )
        file_number = int_div(
            F.col("rows_before") + F.col("row_index"), rows_per_file
        ).alias(FILE_NUMBER)
        with_file_numbers = rows.join(offsets, [*DATE_COLUMNS, "file"]).select(
            *encounters.columns, file_number
        )
        target.rewrite_days(with_file_numbers, days, rows_per_file)
    return sorted(days)
