"""Per-patient summaries, care episodes and insurance coverage history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.dates import ingest_date
from wardlight.functions.numbers import most_frequent
from wardlight.functions.services import service_count
from wardlight.functions.text import null_if_empty
from wardlight.operators.filters import filter_reportable


def _dated_value(col_name: str) -> Column:
    """Build an (ingest_date, value) struct for non-empty values, so `min` picks the earliest and `max` the latest."""
    return F.when(
        F.col(col_name) != "", F.struct("ingest_date", F.col(col_name).alias("value"))
    )


def patient_summary(encounters: DataFrame) -> DataFrame:
    """Return each patient's lifetime utilization, top diagnosis, and latest known name, address and subscriber ID."""
    reportable = filter_reportable(encounters, ["patient_id"]).select(
        "*", ingest_date()
    )
    attribute_cols = ["patient_name", "address", "subscriber_id"]
    per_hospital = reportable.groupBy("patient_id", "hospital_name").agg(
        F.count("*").alias("encounter_count"),
        F.min("ingest_date").alias("first_date"),
        F.max("ingest_date").alias("last_date"),
        F.sum(service_count()).alias("service_count"),
        *(F.max(_dated_value(name)).alias(name) for name in attribute_cols),
    )
    patients = per_hospital.groupBy("patient_id").agg(
        F.sum("encounter_count").alias("encounter_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("hospital_name").alias("hospital_count"),
        F.sum("service_count").alias("service_count"),
        *(F.max(name)["value"].alias(name) for name in attribute_cols),
    )
    diagnosis_counts = (
        filter_reportable(reportable, not_empty=["diagnosis"])
        .groupBy("patient_id", "diagnosis")
        .count()
    )
    main_diagnoses = diagnosis_counts.groupBy("patient_id").agg(
        most_frequent("diagnosis", "count").alias("main_diagnosis")
    )
    return patients.join(main_diagnoses, "patient_id", "left")


def care_episodes(encounters: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each patient's encounters into care episodes, splitting on gaps longer than `max_gap_days`."""
    visits = (
        filter_reportable(encounters, ["patient_id"])
        .groupBy("patient_id", ingest_date(), "faculty")
        .agg(
            F.count("*").alias("encounter_count"),
            F.sum(service_count()).alias("service_count"),
            F.min(null_if_empty("diagnosis")).alias("diagnosis"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("ingest_date")
    episodes = (
        visits.select("patient_id", "ingest_date")
        .distinct()
        .withColumn(
            "follows_break",
            F.datediff("ingest_date", F.lag("ingest_date").over(patient_window))
            > max_gap_days,
        )
        .withColumn(
            "episode_no",
            (F.count_if("follows_break").over(patient_window) + 1).cast("int"),
        )
    )
    return (
        visits.join(episodes, ["patient_id", "ingest_date"])
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("ingest_date").alias("start_date"),
            F.max("ingest_date").alias("end_date"),
            F.sum("encounter_count").alias("encounter_count"),
            F.count_distinct("faculty").alias("faculty_count"),
            F.sum("service_count").alias("service_count"),
            F.min(_dated_value("diagnosis"))["value"].alias("first_diagnosis"),
        )
    )


def coverage_history(encounters: DataFrame) -> DataFrame:
    """Build contiguous coverage periods per patient (SCD Type 2); `valid_to` is null for the current period.

    If a patient has several subscriber IDs on the same day, the highest is used.
    """
    insured = filter_reportable(encounters, ["patient_id"], ["subscriber_id"])
    daily_coverage = insured.groupBy(
        "patient_id", ingest_date().alias("valid_from")
    ).agg(F.max("subscriber_id").alias("subscriber_id"))
    patient_window = Window.partitionBy("patient_id").orderBy("valid_from")
    unbounded_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = daily_coverage.withColumns(
        {
            "is_change": ~F.lag("subscriber_id")
            .over(patient_window)
            .eqNullSafe(F.col("subscriber_id")),
            "days_left": F.count("*").over(unbounded_window)
            - F.row_number().over(patient_window)
            + 1,
        }
    ).filter("is_change")
    return period_starts.select(
        "patient_id",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(patient_window), 1).alias("valid_to"),
        "subscriber_id",
        (
            F.col("days_left") - F.lead("days_left", default=0).over(patient_window)
        ).alias("visit_days"),
    )
