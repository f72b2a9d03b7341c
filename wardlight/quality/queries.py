"""Entry points for running the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans.scratch import scratch_path
from wardlight.quality import fields, lines, roles, schema_discovery
from wardlight.sources.datasets import load, load_line_log


def validate_bundle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every landed line, and quarantine those that produce no encounter."""
    return lines.validate_bundle_lines(
        load_line_log(spark, data_dir), scratch_path(spark, "quarantine")
    )


def infer_bundle_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field and type in the landed documents, and save the inferred schema."""
    line_log = load_line_log(spark, data_dir)
    return schema_discovery.infer_bundle_schema(line_log, scratch_path(spark, "schema"))


def role_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's bundles that have a doctor, hospital, faculty or room in the wrong position."""
    return roles.role_shift_audit(load(spark, data_dir, "bundle_docs"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness metrics per hospital and field."""
    return fields.field_completeness(load(spark, data_dir, "encounters"))


def birth_date_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the birth date formats used by each hospital."""
    return fields.birth_date_forms(load(spark, data_dir, "encounters"))


def diagnosis_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred spelling of every diagnosis."""
    return fields.diagnosis_spellings(load(spark, data_dir, "encounters"))
