"""Queries that round-trip a data directory's contents through each source and sink."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.arrays import item_count
from wardlight.operators.filters import filter_date_range
from wardlight.operators.lines import delivered_encounters
from wardlight.operators.services import with_services_as_text
from wardlight.plans.scratch import materialize, scratch_path
from wardlight.presets import LANDING_END, LANDING_START, REPORT_END, REPORT_START
from wardlight.reports.diseases import disease_rate_by_faculty
from wardlight.schema import DATE_COLUMNS, DOCUMENT_SCHEMA
from wardlight.sources import encounter_table, landing, records
from wardlight.sources.datasets import load, load_line_log
from wardlight.sources.working_copies import create_landing_dir


def _count_bundles(documents: DataFrame) -> DataFrame:
    return documents.select(
        "id", item_count("transactions.entry").alias("bundle_count")
    )


@contextmanager
def _temp_deliveries_table(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield the name of a new catalog table of delivered encounters, and drop its catalog entry on exit."""
    table = f"encounters_{uuid.uuid4().hex}"
    encounter_table.EncounterTable(spark, table).create(
        scratch_path(spark, "encounters")
    )
    try:
        encounter_table.append_encounters(
            delivered_encounters(load_line_log(spark, data_dir)), table
        )
        yield table
    finally:
        spark.sql("DROP TABLE IDENTIFIER(?)", args=[table])


def read_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed JSON Lines files in one batch and return the bundle count per document."""
    return _count_bundles(
        landing.read_bundles(
            spark, create_landing_dir(spark, data_dir), DOCUMENT_SCHEMA
        )
    )


def stream_bundle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into a Parquet archive and return the bundle count per archived document."""
    archive_path = scratch_path(spark, "archive")
    writer = landing.stream_bundles(
        spark, create_landing_dir(spark, data_dir)
    ).writeStream.trigger(availableNow=True)
    writer.start(
        archive_path, "parquet", checkpointLocation=scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return _count_bundles(spark.read.schema(DOCUMENT_SCHEMA).parquet(archive_path))


def append_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered encounters to a new catalog table and return its contents."""
    with _temp_deliveries_table(spark, data_dir) as table:
        return materialize(
            with_services_as_text(encounter_table.scan_encounters(spark, table)),
            "result",
        )


def scan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename columns from a catalog table of delivered encounters, filtered to a date range."""
    columns = {
        "patient_id": "patient",
        "doctor_name": "doctor",
        **{column: column for column in DATE_COLUMNS},
    }
    with _temp_deliveries_table(spark, data_dir) as table:
        selected_df = encounter_table.scan_encounters(spark, table, columns)
        return materialize(
            filter_date_range(selected_df, LANDING_START, LANDING_END), "result"
        )


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the disease rates as JSON records and read them back."""
    report = disease_rate_by_faculty(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )
    output_path = scratch_path(spark, "disease_rate_by_faculty")
    records.export_records(report, output_path, ["faculty", "diagnosis"])
    return records.read_records(spark, output_path, report.schema)
