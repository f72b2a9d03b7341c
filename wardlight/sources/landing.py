"""I/O for the landing directory, where senders deliver JSON Lines files, and for the log of landed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardlight.functions.dates import utc_date
from wardlight.functions.text import null_if_empty
from wardlight.operators.lines import parse_lines
from wardlight.schema import DOCUMENT_SCHEMA, LINE_LOG_SCHEMA
from wardlight.session import default_settings

# Maximum input size per micro-batch, so that a large backlog is processed incrementally.
BATCH_BYTES = 64 * 2**30

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def _build_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def read_landed_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all lines under a directory or glob as `json_text` and `arrival_date`.

    The arrival date comes from a parent partition directory such as `arrival_date=2024-06-01`, falling
    back to the file's modification date in UTC.
    """
    path_date = F.regexp_extract("_metadata.file_path", r"/arrival_date=([0-9-]+)/", 1)
    arrival_date = F.coalesce(
        null_if_empty(path_date).try_cast("date"),
        utc_date("_metadata.file_modification_time"),
    )
    lines = spark.read.text(landing_path, recursiveFileLookup=True)
    return lines.select(
        F.col("value").alias("json_text"), arrival_date.alias("arrival_date")
    )


def stream_landed_lines(
    spark: SparkSession, landing_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from new files under a directory or glob as `json_text`."""
    return (
        _build_stream_reader(spark, batch_bytes)
        .text(landing_path)
        .select(F.col("value").alias("json_text"))
    )


def infer_schema(spark: SparkSession, landing_path: str) -> StructType:
    """Infer the schema of a directory or glob (empty if it has no files). Conflicting types become strings."""
    if spark.read.text(landing_path, recursiveFileLookup=True).isEmpty():
        return StructType()
    with default_settings(spark, {"spark.sql.caseSensitive": "true"}):
        return spark.read.json(
            landing_path, mode="DROPMALFORMED", recursiveFileLookup=True
        ).schema


def read_bundles(
    spark: SparkSession, landing_path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the documents under a directory or glob. If `schema` is omitted, infer it with an extra full scan."""
    lines = read_landed_lines(spark, landing_path).select("json_text")
    return parse_lines(
        lines, infer_schema(spark, landing_path) if schema is None else schema
    )


def stream_bundles(
    spark: SparkSession,
    landing_path: str,
    schema: StructType = DOCUMENT_SCHEMA,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream documents from new files under a directory or glob, using a schema fixed at startup."""
    return parse_lines(stream_landed_lines(spark, landing_path, batch_bytes), schema)


def read_line_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log of landed lines, with their senders and timestamps."""
    return spark.read.schema(LINE_LOG_SCHEMA).parquet(path, recursiveFileLookup=True)


def stream_line_log(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a line log as a stream."""
    return (
        _build_stream_reader(spark, batch_bytes).schema(LINE_LOG_SCHEMA).parquet(path)
    )


def restore_landing(line_log: DataFrame, landing_path: str) -> None:
    """Write logged lines back out as JSON Lines files, partitioned by arrival date."""
    lines = line_log.select("json_text", utc_date("arrived_at").alias("arrival_date"))
    lines.write.mode("append").partitionBy("arrival_date").text(landing_path)
