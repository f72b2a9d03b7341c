"""Load input tables from a data directory, where each is a Parquet dataset named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.schema import (
    DOCUMENT_SCHEMA,
    ENCOUNTER_COLUMNS,
    ENCOUNTER_SCHEMA,
    LINE_LOG_SCHEMA,
)

# Explicit schemas avoid the extra Spark job needed for schema inference.
_SCHEMAS = {
    "encounters": ENCOUNTER_SCHEMA,
    "encounter_text": ", ".join(f"{name} string" for name in ENCOUNTER_COLUMNS),
    "bundle_docs": DOCUMENT_SCHEMA,
    "bundle_lines": LINE_LOG_SCHEMA,
    "report_requests": "request_id bigint, requested_at timestamp, report string, startdate string, enddate string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_line_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `bundle_lines` for parsing. JSON compresses well, so repartition if there are fewer splits than cores."""
    lines = load(spark, data_dir, "bundle_lines")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines
        if lines.rdd.getNumPartitions() >= parallelism
        else lines.repartition(parallelism, "line_id")
    )
