"""Patient revisits, repeat services, faculty transfers and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.arrays import nth_item
from wardlight.functions.dates import ingest_date, month_start
from wardlight.functions.numbers import share
from wardlight.operators.filters import filter_reportable
from wardlight.operators.services import service_orders
from wardlight.plans.joins import overall, with_group_values
from wardlight.plans.ordering import ascending, consecutive_pairs
from wardlight.plans.scratch import materialize


def revisit_rate(encounters: DataFrame) -> DataFrame:
    """Compute, per hospital and faculty, how often patients revisit any location within 7 and 30 days.

    Visits in the table's last 30 days are excluded because their follow-up period is incomplete.
    """
    group_cols = ["hospital_name", "faculty"]
    visits = (
        filter_reportable(encounters, ["patient_id"])
        .select("patient_id", ingest_date(), *group_cols)
        .distinct()
    )
    next_visit_date = F.lead("ingest_date").over(
        Window.partitionBy("patient_id").orderBy("ingest_date")
    )
    visit_days = visits.select("patient_id", "ingest_date").distinct()
    gaps = visit_days.withColumn("gap", F.datediff(next_visit_date, "ingest_date"))
    has_full_follow_up = (
        F.datediff(overall(encounters, F.max(ingest_date())), "ingest_date") >= 30
    )
    outcomes = (
        filter_reportable(visits, group_cols)
        .filter(has_full_follow_up)
        .join(gaps, ["patient_id", "ingest_date"])
    )
    counts = outcomes.groupBy(*group_cols).agg(
        F.count("*").alias("attendances"),
        *(
            F.count_if(F.col("gap") <= days).alias(f"returns_{days}d")
            for days in (7, 30)
        ),
    )
    return counts.withColumn("rate_30d", share("returns_30d", "attendances"))


def repeat_services(encounters: DataFrame, within_days: int = 7) -> DataFrame:
    """Compute how often each service is repeated for a patient within `within_days`, a sign of unnecessary testing.

    Same-day orders are deduplicated, so the date array per patient and service is bounded by the date range
    and fits in one row.
    """
    orders = service_orders(filter_reportable(encounters, ["patient_id"]))
    order_dates = orders.groupBy("patient_id", "service").agg(
        F.sort_array(F.collect_set(ingest_date())).alias("days")
    )
    repeats = F.filter(
        "days",
        lambda day, index: F.datediff(day, nth_item("days", index - 1)) <= within_days,
    )
    counts = (
        order_dates.withColumn("repeats", F.array_size(repeats))
        .groupBy("service")
        .agg(
            F.sum(F.array_size("days")).alias("order_count"),
            F.sum("repeats").alias("repeat_count"),
            F.count_if(F.col("repeats") > 0).alias("repeat_patients"),
        )
    )
    return counts.withColumn("repeat_rate", share("repeat_count", "order_count"))


def faculty_transfers(encounters: DataFrame, within_days: int = 30) -> DataFrame:
    """Count faculty transitions between a patient's consecutive visits, including those to the same faculty.

    A placeholder patient ID can have any number of visits on one day, so a distributed sort is used
    instead of a per-patient window to avoid skew.
    """
    visit_cols = ["patient_id", "ingest_date", "medical_record_id", "faculty"]
    visits = (
        filter_reportable(encounters, ["patient_id", "faculty"])
        .select("*", ingest_date())
        .select(*visit_cols)
        .distinct()
    )
    visit_pairs = consecutive_pairs(visits, ascending(visit_cols)).filter(
        F.col("earlier.patient_id") == F.col("later.patient_id")
    )
    transfers = visit_pairs.select(
        "later.patient_id",
        F.col("earlier.faculty").alias("from_faculty"),
        F.col("later.faculty").alias("to_faculty"),
        F.datediff("later.ingest_date", "earlier.ingest_date").alias("gap"),
    ).filter(F.col("gap") <= within_days)
    transfer_stats = transfers.groupBy("from_faculty", "to_faculty").agg(
        F.count("*").alias("move_count"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.avg("gap").alias("mean_gap_days"),
    )
    with_totals = with_group_values(
        materialize(transfer_stats, "routes"),
        ["from_faculty"],
        departures=F.sum("move_count"),
    )
    return with_totals.select(
        *transfer_stats.columns, share("move_count", "departures").alias("share")
    )


def cohort_retention(encounters: DataFrame) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by hospital and month of first visit."""
    cohort_keys = ["hospital_name", "cohort_month"]
    reportable = filter_reportable(encounters, ["hospital_name", "patient_id"])
    patients = reportable.groupBy("hospital_name", "patient_id").agg(
        F.collect_set(month_start()).alias("months")
    )
    cohorts = (
        patients.withColumn("cohort_month", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .groupBy(*cohort_keys, "month")
        .count()
        .groupBy(*cohort_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "active"
            ),
            F.max("count").alias("cohort_size"),
        )
        .withColumn("last_month", overall(encounters, F.max(month_start())))
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between("last_month", "cohort_month").cast("int")
    )
    cohort_months = cohorts.withColumn("months_after", F.explode(month_offsets))
    active_count = F.zeroifnull(
        F.try_element_at("active", F.add_months("cohort_month", "months_after"))
    )
    counts = cohort_months.select(
        *cohort_keys,
        "months_after",
        "cohort_size",
        active_count.alias("active_patients"),
    )
    return counts.withColumn("retention", share("active_patients", "cohort_size"))
