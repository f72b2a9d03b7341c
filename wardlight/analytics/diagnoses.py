"""Diagnosis trends, spike detection and secondary diagnosis co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.arrays import non_null_values, nth_item
from wardlight.functions.dates import ingest_date, month_start
from wardlight.functions.numbers import share
from wardlight.operators.bundles import explode_bundles
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import lookup_join, overall, with_group_values
from wardlight.plans.projections import with_computed
from wardlight.plans.scratch import materialize


def monthly_disease_trend(encounters: DataFrame) -> DataFrame:
    """Compute each diagnosis's share of encounters per faculty and month, along with the previous month's share.

    `previous_rate` is 0 if the faculty had encounters in the previous month but none with the diagnosis,
    and null if it had no encounters.
    """
    reportable = filter_reportable(encounters, ["faculty"])
    counts = reportable.groupBy("faculty", "diagnosis", month_start()).agg(
        F.count("*").alias("patient_count")
    )
    totals = counts.groupBy("faculty", "month_start").agg(
        F.sum("patient_count").alias("total")
    )
    previous_month_window = Window.orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    ).rangeBetween(-1, -1)
    previous_count = F.sum("patient_count").over(
        previous_month_window.partitionBy("faculty", "diagnosis")
    )
    previous_total = F.sum("total").over(previous_month_window.partitionBy("faculty"))
    joined = lookup_join(
        counts.withColumn("previous_count", F.coalesce(previous_count, F.lit(0))),
        totals.withColumn("previous_total", previous_total),
        ["faculty", "month_start"],
    )
    return joined.select(
        *counts.columns,
        share("patient_count", "total").alias("disease_rate"),
        share("previous_count", "previous_total").alias("previous_rate"),
    )


def diagnosis_spikes(
    encounters: DataFrame, days: int = 28, z_threshold: int = 3, min_count: int = 5
) -> DataFrame:
    """Find daily diagnosis counts over `z_threshold` standard deviations above the mean of the preceding `days` days.

    Days without cases count as 0 and need no rows, since they do not affect the sums. The threshold check
    uses exact integer arithmetic, so rounding errors cannot flag a count that equals the threshold.
    """
    reportable = filter_reportable(encounters, not_empty=["diagnosis"])
    daily_counts = reportable.groupBy("diagnosis", ingest_date()).agg(
        F.count("*").alias("patient_count")
    )
    count = F.col("patient_count").cast("decimal(14, 0)")
    baseline_window = (
        Window.partitionBy("diagnosis")
        .orderBy(F.unix_date("ingest_date"))
        .rangeBetween(-days, -1)
    )
    rolling_sums = daily_counts.withColumns(
        {
            "total": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)),
            "squares": F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0)),
        }
    )
    # Scale the deviation from the mean by `days`, and the sample variance by `days * (days - 1)`.
    scaled_diff = count * days - F.col("total")
    scaled_variance = F.col("squares") * days - F.col("total") * F.col("total")
    is_spike = (
        (count >= min_count)
        & (scaled_diff > 0)
        & (
            scaled_diff * scaled_diff * (days - 1)
            > scaled_variance * (z_threshold**2 * days)
        )
    )
    has_baseline = (
        F.datediff("ingest_date", overall(encounters, F.min(ingest_date()))) >= days
    )
    return rolling_sums.filter(is_spike & has_baseline).select(
        *daily_counts.columns,
        (F.col("total").cast("double") / days).alias("baseline_mean"),
        F.sqrt(scaled_variance.cast("double") / (days * (days - 1))).alias(
            "baseline_sd"
        ),
    )


def secondary_diagnoses(documents: DataFrame) -> DataFrame:
    """Count co-occurrences of each primary diagnosis with the secondary diagnoses that ingestion drops."""
    bundles = with_computed(
        explode_bundles(documents), "reasons", non_null_values("resources.reasonCode")
    )
    reportable = filter_reportable(
        bundles.withColumn("diagnosis", nth_item(nth_item("reasons", 0), 0)["text"]),
        not_empty=["diagnosis"],
    )
    # The reason texts include the primary diagnosis, so its self-pair count equals its bundle count.
    reason_text = F.explode(F.array_distinct(F.flatten("reasons")["text"])).alias(
        "secondary"
    )
    pairs = (
        reportable.select("diagnosis", reason_text)
        .groupBy("diagnosis", "secondary")
        .agg(F.count("*").alias("together"))
    )
    with_totals = with_group_values(
        materialize(pairs, "diagnosis_pairs"),
        ["diagnosis"],
        main_count=F.max("together"),
    )
    secondary_pairs = filter_reportable(with_totals, not_empty=["secondary"]).filter(
        F.col("secondary") != F.col("diagnosis")
    )
    return secondary_pairs.withColumn("share", share("together", "main_count"))
