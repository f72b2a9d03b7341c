"""Entry points for running each transformation, from documents to report rows, on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.ages import age_years
from wardlight.functions.dates import ISO_DATE, ingest_date, parse_date_strict
from wardlight.functions.services import services_as_text
from wardlight.operators import bundles, filters, resources, services
from wardlight.operators.ages import with_ages
from wardlight.presets import REPORT_END, REPORT_START, RUN_DATE
from wardlight.schema import NAME_ROLES, VISIT_KEY
from wardlight.sources.datasets import load


def explode_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived bundle with its entry count and resource types."""
    return bundles.explode_bundles(load(spark, data_dir, "bundle_docs")).select(
        "id",
        "bundle_no",
        F.array_size("resources").alias("entry_count"),
        F.array_join("resources.resourceType", "|", "?").alias("resource_types"),
    )


def resource_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw positional slots of each archived bundle, before they are reduced to single values."""
    slots = bundles.resource_slots(
        bundles.explode_bundles(load(spark, data_dir, "bundle_docs"))
    )
    array_fields = {
        "patient_identifiers": "value",
        "record_identifiers": "value",
        "addresses": "text",
        "reasons": "text",
    }
    return slots.select(
        "id",
        "bundle_no",
        "subscriber_id",
        *NAME_ROLES,
        "gender",
        "birth_date",
        *(
            F.array_join(f"{slot}.{field}", "|", "?").alias(slot)
            for slot, field in array_fields.items()
        ),
        F.col("requester.display").alias("requester"),
        F.array_size("codes").alias("code_count"),
    )


def flatten_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived documents into encounter rows."""
    return services.with_services_as_text(
        bundles.flatten_encounters(load(spark, data_dir, "bundle_docs"))
    )


def flatten_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived documents into encounter rows, using resource types to correct shifted roles."""
    return services.with_services_as_text(
        bundles.flatten_by_type(load(spark, data_dir, "bundle_docs"))
    )


def stamp_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived documents and set their ingest date to the preset run date."""
    return bundles.stamp_ingest_date(flatten_encounters(spark, data_dir), RUN_DATE)


def list_bundle_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every resource in the archived bundles with its positional role."""
    return resources.list_bundle_resources(load(spark, data_dir, "bundle_docs"))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters in the preset date range."""
    encounters = filters.filter_date_range(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )
    return services.with_services_as_text(encounters)


def filter_reportable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters that count toward average ages: those with both an age and a diagnosis."""
    encounters = with_ages(load(spark, data_dir, "encounters"), RUN_DATE)
    return filters.filter_reportable(encounters, ["age"], ["diagnosis"]).select(
        *VISIT_KEY, "age", "diagnosis"
    )


def explode_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for the service reports: one per service ordered in the preset date range."""
    encounters = filters.filter_date_range(
        load(spark, data_dir, "encounters"), REPORT_START, REPORT_END
    )
    return services.explode_services(
        encounters.select(*VISIT_KEY, ingest_date(), "room", "gender", "services")
    )


def parse_service_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the service lists in the text-only table, including malformed ones."""
    return services.decode_text_encounters(
        load(spark, data_dir, "encounter_text")
    ).select(
        *VISIT_KEY,
        F.array_size("services").alias("service_count"),
        services_as_text().alias("services"),
    )


def encounter_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's birth date, age and age band, plus the age when ISO dates are also accepted."""
    encounters = with_ages(load(spark, data_dir, "encounters"), RUN_DATE)
    with_iso_fallback = encounters.withColumn(
        "born_with_iso", F.coalesce("born", parse_date_strict("birth_date", ISO_DATE))
    )
    return with_iso_fallback.select(
        *VISIT_KEY,
        "birth_date",
        F.col("born").cast("string"),
        "age",
        "age_band",
        age_years("born_with_iso", RUN_DATE).alias("age_with_iso"),
    )
