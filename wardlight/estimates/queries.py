"""Built-in queries that run the approximate aggregations and the audit sample against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.estimates import delays, orders, patients, sampling
from wardlight.plans.scratch import scratch_path
from wardlight.presets import AUDIT_SEED, REPORT_END, REPORT_START
from wardlight.sources.datasets import load


def _materialize_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "daily_sketches")
    patients.store_daily_sketches(load(spark, data_dir, "encounters"), path, "history")
    return patients.read_daily_sketches(spark, path)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per diagnosis and month."""
    return patients.approx_distinct_patients(load(spark, data_dir, "encounters"))


def approx_rolling_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate rolling 30-day distinct patients per hospital."""
    return patients.approx_rolling_patients(_materialize_sketches(spark, data_dir))


def approx_patients_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct patients per hospital in the preset date range."""
    return patients.approx_patients_in_range(
        _materialize_sketches(spark, data_dir), REPORT_START, REPORT_END
    )


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate send-to-arrival delay percentiles per sender."""
    return delays.approx_feed_delay(load(spark, data_dir, "bundle_lines"))


def approx_frequent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 (diagnosis, service) pairs by order count."""
    return orders.frequent_orders(load(spark, data_dir, "encounters"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 2% random sample of each hospital's medical records."""
    return sampling.audit_sample(load(spark, data_dir, "encounters"), AUDIT_SEED)
