"""Diagnosis statistics by age. Ages are computed at the `as_of` date, which defaults to today."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.ages import AGE_BANDS
from wardlight.functions.numbers import share
from wardlight.operators.ages import with_ages
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import lookup_join, overall
from wardlight.plans.ordering import top_per_group
from wardlight.plans.scratch import materialize


def top_diagnoses_by_age_and_gender(
    encounters: DataFrame, as_of: DateLike | None = None, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most frequent diagnoses per age band and gender, with their share of that group."""
    group_cols = ["age_band", "gender"]
    reportable = filter_reportable(
        with_ages(encounters, as_of), group_cols, ["diagnosis"]
    )
    counts = reportable.groupBy(*group_cols, "diagnosis").agg(
        F.count("*").alias("patient_count")
    )
    top_diagnoses = top_per_group(
        counts, group_cols, [F.desc("patient_count"), F.asc("diagnosis")], top_n
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("patient_count").alias("total"))
    return lookup_join(top_diagnoses, totals, group_cols).select(
        *group_cols,
        "place",
        "diagnosis",
        "patient_count",
        share("patient_count", "total").alias("share"),
    )


def age_standardized_disease_rate(
    encounters: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Compare each hospital's observed cases per diagnosis with those expected from its age band distribution.

    Uses indirect standardization: a `ratio` above 1 means more cases than expected for the patients' ages.
    """
    reportable = filter_reportable(
        with_ages(encounters, as_of), ["hospital_name", "age"]
    )
    by_band = reportable.groupBy("hospital_name", "diagnosis").agg(
        *(F.count_if(F.col("age_band") == band).alias(band) for band in AGE_BANDS)
    )
    band_counts = materialize(by_band, "age_bands")
    band_totals = F.struct(*(F.sum(band).alias(band) for band in AGE_BANDS))
    with_totals = filter_reportable(band_counts, not_empty=["diagnosis"]).withColumn(
        "everyone", overall(band_counts, band_totals)
    )
    for key, totals_col in (("hospital_name", "patients"), ("diagnosis", "cases")):
        with_totals = lookup_join(
            with_totals,
            band_counts.groupBy(key).agg(band_totals.alias(totals_col)),
            [key],
        )
    overall_rates = {
        band: F.zeroifnull(share(f"cases.{band}", f"everyone.{band}"))
        for band in AGE_BANDS
    }
    expected = sum(
        F.col(f"patients.{band}") * rate for band, rate in overall_rates.items()
    )
    rates = with_totals.select(
        "hospital_name",
        "diagnosis",
        sum(map(F.col, AGE_BANDS)).alias("observed"),
        expected.alias("expected"),
    )
    return rates.withColumn("ratio", share("observed", "expected"))


def age_quartiles_by_diagnosis(
    encounters: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Compute exact age quartiles per diagnosis from a histogram with one row per year of age."""
    reportable = filter_reportable(with_ages(encounters, as_of), ["age"], ["diagnosis"])
    diagnosis_window = Window.partitionBy("diagnosis")
    histogram = (
        reportable.groupBy("diagnosis", "age")
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(diagnosis_window.orderBy("age")),
                "total": F.sum("count").over(diagnosis_window),
            }
        )
    )
    quartiles = (
        F.min(
            F.when(F.col("so_far") * 4 >= F.col("total") * quartile, F.col("age"))
        ).alias(name)
        for quartile, name in enumerate(
            ("min_age", "q1_age", "median_age", "q3_age", "max_age")
        )
    )
    return histogram.groupBy("diagnosis").agg(
        F.sum("count").alias("patient_count"), *quartiles
    )
