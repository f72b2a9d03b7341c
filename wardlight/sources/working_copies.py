"""Scratch copies of a data directory's tables, so that jobs can write without modifying the source data."""

from pyspark.sql import SparkSession

from wardlight.plans.scratch import scratch_path
from wardlight.sources.datasets import load
from wardlight.sources.encounter_table import append_encounters
from wardlight.sources.landing import restore_landing


def create_landing_dir(spark: SparkSession, data_dir: str) -> str:
    """Restore the line log in `data_dir` to a landing directory of JSON Lines files and return its path."""
    landing_path = scratch_path(spark, "landing")
    restore_landing(load(spark, data_dir, "bundle_lines"), landing_path)
    return landing_path


def create_encounter_table(spark: SparkSession, data_dir: str) -> str:
    """Copy the encounters in `data_dir` to a partitioned encounter table and return its path."""
    table_path = scratch_path(spark, "encounters")
    append_encounters(load(spark, data_dir, "encounters"), table_path)
    return table_path
