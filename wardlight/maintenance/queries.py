"""Entry points that run the maintenance jobs on scratch copies of a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.dates import is_ingested_on
from wardlight.maintenance import loads, mart, merges, rebuilds, retention
from wardlight.maintenance.summaries import DailySummary, daily_totals
from wardlight.operators.services import with_services_as_text
from wardlight.plans.scratch import scratch_path
from wardlight.presets import LANDING_END, LANDING_START, REPORT_START, RETENTION_CUTOFF
from wardlight.reports.diseases import disease_rates
from wardlight.sources.datasets import load, load_line_log
from wardlight.sources.encounter_table import scan_encounters
from wardlight.sources.working_copies import create_landing_dir, create_encounter_table


def backfill_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to the encounter table and return its daily control totals."""
    table = create_encounter_table(spark, data_dir)
    loads.backfill_encounters(spark, create_landing_dir(spark, data_dir), table)
    return daily_totals(scan_encounters(spark, table))


def reload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the landed days twice to simulate a retry, and return the table's daily control totals."""
    table = create_encounter_table(spark, data_dir)
    landing_dir = create_landing_dir(spark, data_dir)
    loads.reload_days(spark, landing_dir, table)
    reloaded_days = loads.reload_days(spark, landing_dir, table)
    return daily_totals(scan_encounters(spark, table)).withColumn(
        "replaced", is_ingested_on(reloaded_days)
    )


def landing_to_disease_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw landing files into a new encounter table and publish the disease rates."""
    landing_dir = create_landing_dir(spark, data_dir)
    table = scratch_path(spark, "encounters")
    output_path = scratch_path(spark, "disease_rate_by_faculty")
    return loads.landing_to_disease_rate(
        spark, landing_dir, table, LANDING_START, LANDING_END, output_path
    )


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered visit as new, already stored or changed, and list the changed fields."""
    return merges.reconcile_landing(
        load_line_log(spark, data_dir), load(spark, data_dir, "encounters")
    )


def upsert_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the encounter table and return it with each row's merge action."""
    table = create_encounter_table(spark, data_dir)
    actions = merges.upsert_encounters(
        load_line_log(spark, data_dir), table, scratch_path(spark, "rejects")
    )
    return with_services_as_text(
        merges.with_merge_actions(scan_encounters(spark, table), actions)
    )


def drop_replayed_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encounters to a new table with exact duplicates removed, and return it."""
    encounters = load(spark, data_dir, "encounters")
    return with_services_as_text(
        rebuilds.drop_replayed_encounters(encounters, scratch_path(spark, "encounters"))
    )


def migrate_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the text-only table to a typed, partitioned table and return the result."""
    text_encounters = load(spark, data_dir, "encounter_text")
    return with_services_as_text(
        rebuilds.migrate_text_table(text_encounters, scratch_path(spark, "encounters"))
    )


def disease_rate_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease rates across stored and newly landed encounters using only the daily summary."""
    summary = DailySummary(spark, scratch_path(spark, "daily_summary"))
    summary.add_history(load(spark, data_dir, "encounters"))
    summary.add_delivery(load_line_log(spark, data_dir), "landing")
    return disease_rates(summary.counts(REPORT_START, LANDING_END))


def repair_shifted_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign shifted hospital, faculty and room values, write the encounters to a new table and return it."""
    encounters = load(spark, data_dir, "encounters")
    return with_services_as_text(
        rebuilds.repair_shifted_roles(encounters, scratch_path(spark, "encounters"))
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reporting mart's five dimension tables and encounter fact table, and return the facts."""
    facts = mart.build_star_schema(
        load(spark, data_dir, "encounters"), scratch_path(spark, "mart")
    )
    return facts.withColumn(
        "service_keys", F.array_join(F.col("service_keys").cast("array<string>"), "|")
    )


def archive_inactive_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive patients not seen since the cutoff, twice to simulate a retry, and return the union of both tables."""
    live_table = create_encounter_table(spark, data_dir)
    archive_table = scratch_path(spark, "archive")
    for _ in range(2):
        retention.archive_inactive_patients(
            spark, live_table, archive_table, RETENTION_CUTOFF
        )
    live_rows = scan_encounters(spark, live_table).withColumn(
        "stored_in", F.lit("live")
    )
    archived_rows = scan_encounters(spark, archive_table).withColumn(
        "stored_in", F.lit("archive")
    )
    return with_services_as_text(live_rows.union(archived_rows))
