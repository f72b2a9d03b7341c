"""Example queries that apply each column function to a table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions import arrays, numbers, resources
from wardlight.operators.ages import with_ages
from wardlight.operators.bundles import explode_bundles, resource_slots
from wardlight.presets import RUN_DATE
from wardlight.sources.datasets import load


def _load_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_bundles(load(spark, data_dir, "bundle_docs"))


def _load_encounters_with_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_ages(load(spark, data_dir, "encounters"), RUN_DATE)


def resource_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bundles by layout (their sequence of resource types)."""
    layout = F.array_join(
        resources.resource_field("resources", "resourceType"), "|", "?"
    )
    return (
        _load_bundles(spark, data_dir)
        .groupBy(layout.alias("layout"))
        .agg(F.count("*").alias("bundle_count"))
    )


def non_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bundles by number of non-null names. Any count other than five leaves a role empty or misaligned."""
    name_count = F.array_size(arrays.non_null_values("resources.name"))
    return (
        _load_bundles(spark, data_dir)
        .groupBy(name_count.alias("name_count"))
        .agg(F.count("*").alias("bundle_count"))
    )


def nth_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by first and second service, using null where the list is too short."""
    column_names = ("first_service", "second_service")
    service_cols = (
        arrays.nth_item("services", index).alias(name)
        for index, name in enumerate(column_names)
    )
    return (
        load(spark, data_dir, "encounters")
        .groupBy(*service_cols)
        .agg(F.count("*").alias("patient_count"))
    )


def coding_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived orders by service. Codes without a display name are grouped under null."""
    service = F.explode(resources.coding_displays("codes")).alias("service")
    orders_df = resource_slots(_load_bundles(spark, data_dir)).select(service)
    return orders_df.groupBy("service").agg(F.count("*").alias("total"))


def human_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived bundles by doctor name, parsed from a JSON array. Unparseable names are grouped under null."""
    doctor = resources.human_name("doctor").alias("doctor_name")
    return (
        resource_slots(_load_bundles(spark, data_dir))
        .groupBy(doctor)
        .agg(F.count("*").alias("bundle_count"))
    )


def normalize_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw birth date with its parsed date and encounter count."""
    counts_df = (
        load(spark, data_dir, "encounters")
        .groupBy("birth_date")
        .agg(F.count("*").alias("patient_count"))
    )
    return with_ages(counts_df, RUN_DATE).select(
        "birth_date", F.col("born").cast("string"), "patient_count"
    )


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by age in years and gender."""
    return (
        _load_encounters_with_ages(spark, data_dir)
        .groupBy("age", "gender")
        .agg(F.count("*").alias("patient_count"))
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by faculty and age band."""
    return (
        _load_encounters_with_ages(spark, data_dir)
        .groupBy("faculty", "age_band")
        .agg(F.count("*").alias("patient_count"))
    )


def share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each hospital's encounters that have an insurance subscriber ID."""
    insured_share = numbers.share(
        F.count_if(F.col("subscriber_id") != ""), F.count("*")
    )
    return (
        load(spark, data_dir, "encounters")
        .groupBy("hospital_name")
        .agg(insured_share.alias("insured_share"))
    )


def truncated_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's average patient age, truncated to whole years."""
    return (
        _load_encounters_with_ages(spark, data_dir)
        .groupBy("hospital_name")
        .agg(numbers.truncated_mean("age").alias("average_age"))
    )
