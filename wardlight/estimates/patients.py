"""Approximate distinct patient counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wardlight.arguments import DateLike, validate_date_range
from wardlight.functions.dates import day_or_today, ingest_date, month_start
from wardlight.operators.filters import filter_days, filter_reportable
from wardlight.plans.scratch import materialize
from wardlight.schema import DATE_COLUMNS, ENCOUNTER_SCHEMA
from wardlight.sources.encounter_table import EncounterTable, ingest_days

# 2 ** 14 registers give a 0.8% standard error in at most 16 kB, and near-exact counts for small groups.
HLL_LG_CONFIG_K = 14

_DAILY_SCHEMA = StructType(
    [
        StructField("encounter_count", LongType()),
        StructField("patients", BinaryType()),
        StructField("loads", ArrayType(StringType())),
        *(ENCOUNTER_SCHEMA[name] for name in ("hospital_name", *DATE_COLUMNS)),
    ]
)


def _patient_sketch() -> Column:
    # Hash the IDs first: HLL sketches ignore empty strings, which are valid IDs here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull("patient_id"), F.xxhash64("patient_id")), HLL_LG_CONFIG_K
    )


def approx_distinct_patients(encounters: DataFrame) -> DataFrame:
    """Return the exact encounter count and approximate distinct patient count per diagnosis and month."""
    return encounters.groupBy("diagnosis", month_start()).agg(
        F.count("*").alias("patient_count"),
        F.hll_sketch_estimate(_patient_sketch()).alias("patients_estimate"),
    )


def store_daily_sketches(encounters: DataFrame, path: str, load_name: str) -> None:
    """Merge a load of encounters into the stored encounter count and patient sketch for each hospital and day.

    The merge is idempotent, even after a partial failure, because each row tracks the loads applied to it.
    Only the affected date partitions are written.
    """
    table = EncounterTable(encounters.sparkSession, path, _DAILY_SCHEMA)
    keys = ["hospital_name", *DATE_COLUMNS]
    table.finish_rewrites()
    reportable = filter_reportable(encounters, ["hospital_name", "patient_id"])
    incoming = reportable.groupBy(*keys).agg(
        F.count("*").alias("encounter_count"), _patient_sketch().alias("patients")
    )
    incoming = materialize(
        incoming.withColumn("loads", F.array(F.lit(load_name))), "sketches"
    )
    existing = filter_days(table.read(), ingest_days(incoming))
    unapplied = incoming.join(
        existing.filter(F.array_contains("loads", load_name)), keys, "left_anti"
    )
    if existing.isEmpty():
        table.append(incoming)
    elif affected_days := ingest_days(unapplied):
        merged = (
            filter_days(existing, affected_days)
            .unionByName(unapplied)
            .groupBy(*keys)
            .agg(
                F.sum("encounter_count").alias("encounter_count"),
                F.hll_union_agg("patients").alias("patients"),
                F.flatten(F.collect_list("loads")).alias("loads"),
            )
        )
        table.rewrite_days(merged, affected_days)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `store_daily_sketches`. Filtering on `ingest_date` prunes partitions."""
    sketches = EncounterTable(spark, path, _DAILY_SCHEMA).read()
    return sketches.select(
        "hospital_name", ingest_date(), "encounter_count", "patients"
    )


def approx_rolling_patients(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Count encounters and estimate distinct patients per hospital over the trailing `days`, from daily sketches."""
    window = (
        Window.partitionBy("hospital_name")
        .orderBy(F.unix_date("ingest_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "hospital_name",
        "ingest_date",
        F.sum("encounter_count").over(window).alias(f"encounters_{days}d"),
        F.hll_sketch_estimate(F.hll_union_agg("patients").over(window)).alias(
            f"patients_{days}d"
        ),
    )


def approx_patients_in_range(
    sketches: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Count encounters and estimate distinct patients per hospital in a date range, from daily sketches."""
    in_range = sketches.filter(
        F.col("ingest_date").between(
            *map(day_or_today, validate_date_range(start, end))
        )
    )
    return in_range.groupBy("hospital_name").agg(
        F.sum("encounter_count").alias("patient_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_estimate"),
    )
