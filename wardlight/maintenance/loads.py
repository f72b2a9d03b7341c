"""Batch loads from a landing folder. Encounters are partitioned by the arrival date of their source file."""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.arguments import DateLike, validate_date_range
from wardlight.operators.bundles import stamp_ingest_date
from wardlight.operators.lines import flatten_lines
from wardlight.plans.scratch import materialize
from wardlight.reports.diseases import disease_rate_by_faculty
from wardlight.sources.encounter_table import (
    EncounterTable,
    ingest_days,
    scan_encounters,
)
from wardlight.sources.landing import read_landed_lines
from wardlight.sources.records import export_records, read_records


def _read_landed_encounters(spark: SparkSession, landing: str) -> DataFrame:
    encounters = flatten_lines(read_landed_lines(spark, landing), ["arrival_date"])
    return stamp_ingest_date(encounters, F.col("arrival_date"))


def _default_load_name(landing: str) -> str:
    return "landing " + sha256(landing.rstrip("/").encode()).hexdigest()[:32]


def backfill_encounters(
    spark: SparkSession, landing: str, table: str, name: str | None = None
) -> bool:
    """Append a backlog of landed files to the table, preserving existing rows and skipping invalid lines.

    The load is idempotent per `name`, which is derived from the landing path by default. A rerun only completes an
    interrupted load, and returns False. For a folder that still receives files, use the ingest or `reload_days`.
    """
    return EncounterTable(spark, table).append_once(
        _read_landed_encounters(spark, landing), name or _default_load_name(landing)
    )


def reload_days(spark: SparkSession, landing: str, table: str) -> list[date]:
    """Overwrite each daily partition that has encounters in the landing folder, and return those days.

    The reload is idempotent and leaves other partitions untouched.
    """
    encounters = materialize(_read_landed_encounters(spark, landing), "landed")
    EncounterTable(spark, table).replace_days(encounters)
    return sorted(ingest_days(encounters))


def landing_to_disease_rate(
    spark: SparkSession,
    landing: str,
    table: str,
    start: DateLike,
    end: DateLike,
    output: str,
    name: str | None = None,
) -> DataFrame:
    """Run an idempotent backfill, export the table's disease rates to `output`, and return the exported records."""
    start, end = validate_date_range(start, end)
    backfill_encounters(spark, landing, table, name)
    report = disease_rate_by_faculty(scan_encounters(spark, table), start, end)
    export_records(report, output, ["faculty", "diagnosis"], replace=True)
    return read_records(spark, output, report.schema)
