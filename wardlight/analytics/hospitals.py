"""Workload metrics by hospital, faculty, room and doctor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.dates import ingest_date
from wardlight.functions.numbers import share
from wardlight.functions.services import service_count
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import lookup_join, with_group_values
from wardlight.plans.scratch import materialize


def daily_census(encounters: DataFrame) -> DataFrame:
    """Count daily encounters per hospital, with a 7-day moving average and a year-to-date total.

    Missing dates between a hospital's first and last encounter are filled with a count of 0.
    """
    reportable = filter_reportable(encounters, ["hospital_name"])
    daily_counts = reportable.groupBy(
        "hospital_name", ingest_date().alias("busy_day")
    ).count()
    next_active_date = F.lead("busy_day").over(
        Window.partitionBy("hospital_name").orderBy("busy_day")
    )
    gap_filled = (
        daily_counts.withColumn(
            "quiet_until", F.coalesce(F.date_sub(next_active_date, 1), "busy_day")
        )
        .withColumn("ingest_date", F.explode(F.sequence("busy_day", "quiet_until")))
        .withColumn(
            "patient_count",
            F.when(F.col("ingest_date") == F.col("busy_day"), F.col("count")).otherwise(
                0
            ),
        )
    )
    week_window = (
        Window.partitionBy("hospital_name").orderBy("ingest_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("hospital_name", F.year("ingest_date")).orderBy(
        "ingest_date"
    )
    return gap_filled.select(
        "hospital_name",
        "ingest_date",
        "patient_count",
        F.avg("patient_count").over(week_window).alias("week_mean"),
        F.sum("patient_count").over(ytd_window).alias("year_to_date"),
    )


def hospital_rollup(encounters: DataFrame) -> DataFrame:
    """Count encounters, distinct patients and services by room (`level` 3), faculty (2), hospital (1) and overall (0)."""
    rollup_cols = ["hospital_name", "faculty", "room"]
    measures = {
        "patient_count": F.sum("cases"),
        "distinct_patients": F.count_distinct("patient_id"),
        "service_count": F.sum("services"),
    }
    level = len(rollup_cols) - F.bit_count(F.grouping_id())
    per_patient = encounters.groupBy(*rollup_cols, "patient_id").agg(
        F.count("*").alias("cases"), F.sum(service_count()).alias("services")
    )
    agg_exprs = (expr.alias(name) for name, expr in measures.items())
    subtotals = per_patient.rollup(*rollup_cols).agg(level.alias("level"), *agg_exprs)
    # A rollup of empty input returns no rows, so add a row of zeros to guarantee a grand total row.
    zero_row = encounters.sparkSession.range(1).select(
        *(F.lit(0).alias(name) for name in ["level", *measures])
    )
    combined = subtotals.unionByName(zero_row, allowMissingColumns=True)
    return combined.groupBy("level", *rollup_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def doctor_service_intensity(encounters: DataFrame) -> DataFrame:
    """Rank doctors by workload within each hospital and compare their orders with those expected for their case mix.

    The baseline for a diagnosis is its mean service count across all hospitals. Ranks are derived from a
    histogram of workloads to avoid sorting all of a hospital's doctors in a single task.
    """
    doctor_keys = ["hospital_name", "doctor_name"]
    case_mix = encounters.groupBy(*doctor_keys, "diagnosis").agg(
        F.count("*").alias("cases"), F.sum(service_count()).alias("services")
    )
    mean_services = F.sum("services") / F.sum("cases")
    with_baseline = with_group_values(
        materialize(case_mix, "case_mix"), ["diagnosis"], norm=mean_services
    )
    workloads = (
        filter_reportable(with_baseline, doctor_keys)
        .groupBy(*doctor_keys)
        .agg(
            F.sum("cases").alias("patient_count"),
            F.sum("services").alias("service_count"),
            F.sum(F.col("cases") * F.col("norm")).alias("expected_services"),
        )
    )
    workload_keys = ["hospital_name", "patient_count"]
    rank_window = Window.partitionBy("hospital_name").orderBy(F.desc("patient_count"))
    rank = (F.sum("count").over(rank_window) - F.col("count") + 1).cast("int")
    ranks = (
        workloads.groupBy(*workload_keys)
        .count()
        .select(*workload_keys, rank.alias("workload_rank"))
    )
    return lookup_join(
        workloads.withColumn("intensity", share("service_count", "expected_services")),
        ranks,
        workload_keys,
    )
