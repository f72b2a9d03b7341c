"""Completeness and consistency checks for the fields of the encounter table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.ages import AGE_LIMIT, MAX_YEAR, MIN_STATED_AGE, parse_int
from wardlight.functions.dates import DAY_MONTH_YEAR, ISO_DATE, parse_date_strict
from wardlight.functions.numbers import most_frequent, share, sum_where
from wardlight.functions.text import folded, is_blank
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import with_group_values
from wardlight.plans.projections import with_computed
from wardlight.schema import TEXT_COLUMNS


def field_completeness(encounters: DataFrame) -> DataFrame:
    """Profile each text field per hospital: null, blank and distinct counts, maximum length and fill rate.

    All fields are read in one scan. Pre-aggregating by value distributes a large hospital across all tasks.
    """
    fields = [name for name in TEXT_COLUMNS if name != "hospital_name"]
    by_value = encounters.unpivot("hospital_name", fields, "field", "value").groupBy(
        "hospital_name", "field", "value"
    )
    profile = (
        by_value.count()
        .groupBy("hospital_name", "field")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where("count", F.isnull("value")).alias("null_count"),
            sum_where("count", is_blank("value")).alias("blank_count"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    filled_count = F.col("row_count") - F.col("null_count") - F.col("blank_count")
    return profile.withColumn("filled_rate", share(filled_count, "row_count"))


def birth_date_forms(encounters: DataFrame) -> DataFrame:
    """Count birth date formats per hospital. The age reports exclude 'missing', 'iso' and 'unreadable'."""
    numeric_value = parse_int("birth_date")
    date_format = (
        F.when(F.isnull("birth_date") | is_blank("birth_date"), "missing")
        .when(
            parse_date_strict("birth_date", DAY_MONTH_YEAR).isNotNull(),
            "day_month_year",
        )
        .when(numeric_value.between(MIN_STATED_AGE, AGE_LIMIT - 1), "age")
        .when(numeric_value.between(AGE_LIMIT, MAX_YEAR), "year")
        .when(parse_date_strict("birth_date", ISO_DATE).isNotNull(), "iso")
        .otherwise("unreadable")
    )
    format_counts = encounters.groupBy("hospital_name", date_format.alias("form")).agg(
        F.count("*").alias("row_count"), F.min("birth_date").alias("example")
    )
    hospital_total = F.sum("row_count").over(Window.partitionBy("hospital_name"))
    shares = format_counts.withColumn("share", share("row_count", hospital_total))
    return shares.select("hospital_name", "form", "row_count", "share", "example")


def diagnosis_spellings(encounters: DataFrame) -> DataFrame:
    """Map each diagnosis to its most frequent spelling among variants that differ only in case, spacing or encoding.

    Spellings are aggregated first, so each is normalized once rather than once per encounter.
    """
    counts = (
        filter_reportable(encounters, ["diagnosis"])
        .groupBy("diagnosis")
        .agg(F.count("*").alias("patient_count"))
    )
    spellings = filter_reportable(
        with_computed(counts, "folded", folded("diagnosis")), not_empty=["folded"]
    )
    grouped = with_group_values(
        spellings,
        ["folded"],
        preferred=most_frequent("diagnosis", "patient_count"),
        folded_count=F.sum("patient_count"),
    )
    return grouped.select(
        "diagnosis", "folded", "preferred", "patient_count", "folded_count"
    )
