"""Report queries that run against a data directory using the preset date range."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans.scratch import scratch_path
from wardlight.presets import REPORT_END, REPORT_START, RUN_DATE
from wardlight.reports import (
    age_requests,
    ages,
    count_requests,
    diseases,
    publishing,
    requests,
    services,
    volumes,
)
from wardlight.sources import records
from wardlight.sources.datasets import load


def total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested encounters."""
    return volumes.total_patients(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )


def patients_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by doctor."""
    return volumes.patients_by_doctor(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )


def patients_by_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by faculty."""
    return volumes.patients_by_faculty(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )


def faculty_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by faculty and diagnosis, including nulls."""
    return diseases.faculty_diagnosis_counts(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )


def faculty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the diagnosis counts for each faculty."""
    return diseases.faculty_totals(faculty_diagnosis_counts(spark, data_dir))


def join_faculty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each diagnosis count to its faculty's total."""
    counts = faculty_diagnosis_counts(spark, data_dir)
    return diseases.join_faculty_totals(counts, diseases.faculty_totals(counts))


def disease_rate_by_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each diagnosis's share of its faculty's encounters."""
    return diseases.disease_rate_by_faculty(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the disease rates by faculty and diagnosis, as in the published report."""
    return records.sort_report(
        disease_rate_by_faculty(spark, data_dir), ["faculty", "diagnosis"]
    )


def most_common_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent diagnosis for each faculty."""
    return diseases.most_common_disease(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )


def age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by age group: children, adults and elders."""
    return ages.age_group_counts(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END, RUN_DATE
    )


def average_age_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average patient age for each diagnosis."""
    encounters = load(spark, data_dir, "encounters")
    return ages.average_age_by_diagnosis(encounters, REPORT_START, REPORT_END, RUN_DATE)


def service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by service."""
    return services.service_counts(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )


def service_counts_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by service directly from a table with only string columns."""
    return services.service_counts_from_text(
        load(spark, data_dir, "encounter_text"), REPORT_START, REPORT_END
    )


def services_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service orders by room."""
    return services.services_by_room(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )


def service_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's orders for female, male and other patients."""
    encounters = load(spark, data_dir, "encounters")
    return services.service_by_gender(
        encounters, REPORT_START, REPORT_END, services.GENDERS
    )


def service_by_every_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each service's order counts for every gender in the data, then read them back."""
    report = services.service_by_every_gender(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )
    output = scratch_path(spark, "service_by_gender")
    records.export_crosstab(report, output, ["service"])
    return records.read_crosstab(
        spark, output, report.drop("totals").schema, "gender", "total"
    )


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ten reports as sorted JSON records, then read them back in long format."""
    output = scratch_path(spark, "reports")
    encounters = load(spark, data_dir, "encounters")
    schemas = publishing.export_reports(
        encounters, REPORT_START, REPORT_END, output, RUN_DATE
    )
    return publishing.read_published_reports(spark, output, schemas)


def export_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports' underlying encounters, globally sorted, then read them back numbered in file order."""
    output = scratch_path(spark, "encounters")
    schema = publishing.export_encounters(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END, output
    )
    return records.read_numbered_records(spark, [output], schema).drop("export")


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report request and return the failure reason, if any."""
    report_requests = load(spark, data_dir, "report_requests")
    return requests.validate_report_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for the total encounter count."""
    report_requests = load(spark, data_dir, "report_requests")
    return requests.answer_total_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_age_group_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for age group counts, using ages as of the request date."""
    report_requests = load(spark, data_dir, "report_requests")
    return age_requests.answer_age_group_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_faculty_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for encounter counts by faculty."""
    report_requests = load(spark, data_dir, "report_requests")
    return count_requests.answer_faculty_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for service counts."""
    report_requests = load(spark, data_dir, "report_requests")
    return count_requests.answer_service_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_common_disease_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for each faculty's most common disease."""
    report_requests = load(spark, data_dir, "report_requests")
    return count_requests.answer_common_disease_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_disease_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for disease rates by faculty."""
    report_requests = load(spark, data_dir, "report_requests")
    return count_requests.answer_disease_rate_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_doctor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for encounter counts by doctor."""
    report_requests = load(spark, data_dir, "report_requests")
    return count_requests.answer_doctor_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_room_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for service counts by room."""
    report_requests = load(spark, data_dir, "report_requests")
    return count_requests.answer_room_requests(
        report_requests, load(spark, data_dir, "encounters")
    )


def answer_gender_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a flat crosstab for each service-by-gender request, then read the counts back."""
    report_requests = load(spark, data_dir, "report_requests")
    output = scratch_path(spark, "gender_answers")
    results = count_requests.answer_gender_requests(
        report_requests, load(spark, data_dir, "encounters")
    )
    records.export_crosstab(results, output, ["request_id", "service"], bulk=True)
    return records.read_crosstab(
        spark, output, results.drop("totals").schema, "gender", "total"
    )


def answer_average_age_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for average age by diagnosis, using ages as of the request date."""
    report_requests = load(spark, data_dir, "report_requests")
    return age_requests.answer_average_age_requests(
        report_requests, load(spark, data_dir, "encounters")
    )
