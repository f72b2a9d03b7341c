"""Queries that run each streaming job to completion on a data directory's line log."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.services import with_services_as_text
from wardlight.plans.scratch import scratch_path
from wardlight.presets import RUN_DATE
from wardlight.sources.datasets import load, load_line_log
from wardlight.sources.encounter_table import EncounterTable, scan_encounters
from wardlight.sources.working_copies import create_landing_dir
from wardlight.streaming import ingest
from wardlight.streaming.alerts import DiagnosisCorrections, ReturningPatients
from wardlight.streaming.clinical import (
    DailyServiceCounts,
    LeadingDiagnoses,
    PatientRegister,
)
from wardlight.streaming.replay import simulate_deliveries, replay
from wardlight.streaming.senders import SenderSessions, SenderVolume


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files into a new encounter table and return its contents."""
    table_path = scratch_path(spark, "encounters")
    checkpoint_dir = scratch_path(spark, "checkpoint")
    landing_dir = create_landing_dir(spark, data_dir)
    ingest.start_ingest_stream(
        spark, landing_dir, table_path, checkpoint_dir, RUN_DATE, available_now=True
    ).awaitTermination()
    return with_services_as_text(scan_encounters(spark, table_path))


def stream_ingest_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest documents, deduplicating across deliveries and restarts, and return the encounter table."""
    landing_dir = scratch_path(spark, "landing")
    checkpoint_dir = scratch_path(spark, "checkpoint")
    table = EncounterTable(spark, scratch_path(spark, "encounters")).create()
    for _ in simulate_deliveries(load_line_log(spark, data_dir), landing_dir, raw=True):
        query = ingest.start_ingest_stream(
            spark,
            landing_dir,
            table,
            checkpoint_dir,
            RUN_DATE,
            available_now=True,
            drop_resends=True,
        )
        query.awaitTermination()
    return with_services_as_text(scan_encounters(spark, table))


def stream_most_common_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each faculty's most common diagnosis and its rate, updated as documents arrive."""
    job = LeadingDiagnoses(spark, scratch_path(spark, "leading_diagnoses"))
    return replay(job, load_line_log(spark, data_dir))


def stream_daily_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service counts by sent date, updated as late files arrive."""
    job = DailyServiceCounts(spark, scratch_path(spark, "daily_service_counts"))
    return replay(job, load_line_log(spark, data_dir))


def stream_patient_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live register of where each patient was last seen."""
    job = PatientRegister(spark, scratch_path(spark, "patient_register"))
    return replay(job, load_line_log(spark, data_dir))


def stream_sender_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's volume and malformed line count over six-hour sliding windows."""
    job = SenderVolume(spark, scratch_path(spark, "sender_volume"))
    return replay(job, load_line_log(spark, data_dir))


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's activity sessions."""
    job = SenderSessions(spark, scratch_path(spark, "sender_sessions"))
    return replay(job, load_line_log(spark, data_dir))


def stream_returning_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming encounters whose patient has a stored encounter in the preceding 30 days."""
    history_df = load(spark, data_dir, "encounters")
    job = ReturningPatients(
        spark, scratch_path(spark, "returning_patients"), lambda: history_df
    )
    return replay(job, load_line_log(spark, data_dir))


def stream_diagnosis_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that were redelivered with a different diagnosis within three days."""
    job = DiagnosisCorrections(spark, scratch_path(spark, "diagnosis_corrections"))
    return replay(job, load_line_log(spark, data_dir))
