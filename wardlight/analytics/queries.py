"""Built-in analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import ages, baskets, diagnoses, hospitals, patients, returns
from wardlight.presets import RUN_DATE
from wardlight.sources.datasets import load


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily encounters per hospital, including days with no encounters."""
    return hospitals.daily_census(load(spark, data_dir, "encounters"))


def hospital_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters, patients and services by room, with subtotals."""
    return hospitals.hospital_rollup(load(spark, data_dir, "encounters"))


def doctor_service_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's workload and their actual versus expected orders, adjusted for case mix."""
    return hospitals.doctor_service_intensity(load(spark, data_dir, "encounters"))


def monthly_disease_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each diagnosis's share of encounters per faculty and month."""
    return diagnoses.monthly_disease_trend(load(spark, data_dir, "encounters"))


def diagnosis_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible outbreaks: daily counts well above the trailing four-week baseline."""
    return diagnoses.diagnosis_spikes(load(spark, data_dir, "encounters"))


def secondary_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secondary diagnoses that co-occur with each primary diagnosis in the archive."""
    return diagnoses.secondary_diagnoses(load(spark, data_dir, "bundle_docs"))


def top_diagnoses_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent diagnoses per age band and gender."""
    return ages.top_diagnoses_by_age_and_gender(
        load(spark, data_dir, "encounters"), RUN_DATE
    )


def age_standardized_disease_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's observed cases with those expected from its age distribution."""
    return ages.age_standardized_disease_rate(
        load(spark, data_dir, "encounters"), RUN_DATE
    )


def age_quartiles_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact age quartiles per diagnosis."""
    return ages.age_quartiles_by_diagnosis(
        load(spark, data_dir, "encounters"), RUN_DATE
    )


def service_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of services that are ordered together, with their lift."""
    return baskets.service_pairs(load(spark, data_dir, "encounters"))


def frequent_service_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent service itemsets as candidates for standard order sets."""
    return baskets.frequent_service_sets(load(spark, data_dir, "encounters"))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary record per patient."""
    return patients.patient_summary(load(spark, data_dir, "encounters"))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's encounters into care episodes."""
    return patients.care_episodes(load(spark, data_dir, "encounters"))


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's insurance coverage periods."""
    return patients.coverage_history(load(spark, data_dir, "encounters"))


def revisit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient revisit rate per hospital and faculty."""
    return returns.revisit_rate(load(spark, data_dir, "encounters"))


def repeat_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each service is repeated for the same patient within a week."""
    return returns.repeat_services(load(spark, data_dir, "encounters"))


def faculty_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faculty-to-faculty transitions between consecutive patient visits."""
    return returns.faculty_transfers(load(spark, data_dir, "encounters"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each hospital's new-patient cohorts."""
    return returns.cohort_retention(load(spark, data_dir, "encounters"))
