"""Diagnosis reports by faculty.

Functions that take `counts` accept any DataFrame with `faculty`, `diagnosis` and `patient_count` columns,
so they also work on the stored summary table and on streaming counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.numbers import most_frequent, share
from wardlight.operators.filters import filter_date_range, filter_reportable
from wardlight.plans.joins import lookup_join


def count_diagnoses(encounters: DataFrame) -> DataFrame:
    """Count encounters by faculty and diagnosis, including nulls."""
    return encounters.groupBy("faculty", "diagnosis").agg(
        F.count("*").alias("patient_count")
    )


def faculty_diagnosis_counts(
    encounters: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Count encounters in the date range by faculty and diagnosis, including nulls."""
    return count_diagnoses(filter_date_range(encounters, start, end))


def faculty_totals(counts: DataFrame) -> DataFrame:
    """Sum the counts across all diagnoses into `total_patients` for each reportable faculty."""
    reportable_counts = filter_reportable(counts, ["faculty"])
    return reportable_counts.groupBy("faculty").agg(
        F.sum("patient_count").alias("total_patients")
    )


def join_faculty_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each count to its faculty's total, dropping rows without a faculty.

    Faculties and diagnoses are free text, so both sides are unbounded in size. This therefore avoids
    both a window partitioned by faculty and a forced broadcast.
    """
    return lookup_join(filter_reportable(counts, ["faculty"]), totals, ["faculty"])


def disease_rates(counts: DataFrame) -> DataFrame:
    """Add `disease_rate`, each count as a fraction of its faculty's total."""
    joined = join_faculty_totals(counts, faculty_totals(counts))
    return joined.withColumn("disease_rate", share("patient_count", "total_patients"))


def leading_diagnoses(counts: DataFrame) -> DataFrame:
    """Return each reportable faculty's most frequent diagnosis with its count, rate and the faculty total.

    Null counts as a diagnosis and can rank first. Ties are broken by diagnosis ascending, nulls last.
    """
    top_diagnoses = (
        filter_reportable(counts, ["faculty"])
        .groupBy("faculty")
        .agg(
            most_frequent("diagnosis", "patient_count").alias("diagnosis"),
            F.max("patient_count").alias("patient_count"),
            F.sum("patient_count").alias("total_patients"),
        )
    )
    return top_diagnoses.withColumn(
        "disease_rate", share("patient_count", "total_patients")
    )


def disease_rate_by_faculty(
    encounters: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Compute each diagnosis's share of its faculty's encounters. Null and '' count as separate diagnoses."""
    return disease_rates(faculty_diagnosis_counts(encounters, start, end))


def most_common_disease(
    encounters: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Return exactly one row per reportable faculty with its most frequent diagnosis and that diagnosis's count."""
    top_diagnoses = leading_diagnoses(faculty_diagnosis_counts(encounters, start, end))
    return top_diagnoses.select("faculty", "diagnosis", "patient_count")
