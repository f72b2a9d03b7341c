"""Encounter counts for a date range: overall, by doctor and by faculty."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.operators.filters import filter_date_range, filter_reportable


def total_patients(encounters: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Return a single row with the number of encounters in the date range, which may be 0."""
    return filter_date_range(encounters, start, end).agg(
        F.count("*").alias("total_patients")
    )


def _count_patients_by(
    key: str, encounters: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    reportable_encounters = filter_reportable(
        filter_date_range(encounters, start, end), [key]
    )
    return reportable_encounters.groupBy(key).agg(F.count("*").alias("patient_count"))


def patients_by_doctor(
    encounters: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Count encounters per reportable doctor. Doctors with the same name are grouped together across hospitals."""
    return _count_patients_by("doctor_name", encounters, start, end)


def patients_by_faculty(
    encounters: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Count encounters per reportable faculty across all hospitals."""
    return _count_patients_by("faculty", encounters, start, end)
