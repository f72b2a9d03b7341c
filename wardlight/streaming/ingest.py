"""Streaming ingestion that appends each bundle in a landing directory to the encounter table exactly once."""

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlight.arguments import DateLike
from wardlight.files import HadoopFileSystem
from wardlight.operators.bundles import stamp_ingest_date
from wardlight.operators.lines import flatten_lines
from wardlight.schema import DOCUMENT_SCHEMA
from wardlight.sources.encounter_table import EncounterTable, scan_encounters
from wardlight.sources.landing import BATCH_BYTES, infer_schema, stream_landed_lines
from wardlight.streaming.jobs import get_batch_name, start_stream


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines, no matter how late they arrive.

    Uses one shuffle and keeps only a digest per line in state. Each Arrow batch is deduplicated before the
    shuffle, which limits skew when a single document has many duplicates.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    hashed_df = lines.withColumn("digest", F.unhex(F.sha2("json_text", 256)))
    return (
        hashed_df.mapInArrow(deduplicate_within_batches, hashed_df.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    ingest_date: DateLike | None = None,
    available_now: bool = False,
    drop_resends: bool = False,
    after_batch: Callable[[int], None] | None = None,
    batch_bytes: int = BATCH_BYTES,
    schema: StructType = DOCUMENT_SCHEMA,
) -> StreamingQuery:
    """Start the ingest stream, or resume it from `checkpoint` with any unprocessed files.

    Args:
        landing: Directory or glob where JSON Lines files arrive.
        table: Target encounter table, created if it does not exist. A catalog table keeps its existing format.
        ingest_date: Ingest date assigned to the rows. Defaults to the date on which each batch runs.
        available_now: Stop after ingesting the files available at startup.
        drop_resends: Drop duplicate lines. Must not change for the lifetime of a checkpoint.
        after_batch: Called with the batch ID after its rows are committed, at least once per batch.
        batch_bytes: Maximum input size per micro-batch.
        schema: Document schema, declared or inferred. Fields missing from it are read as null.
    """
    lines = stream_landed_lines(spark, landing, batch_bytes)
    encounters = stamp_ingest_date(
        flatten_lines(
            deduplicate_lines(lines) if drop_resends else lines, schema=schema
        ),
        ingest_date,
    )
    target = EncounterTable(spark, table)
    target.create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.append_batch(batch_df, get_batch_name(batch_df, batch_id))
        if after_batch:
            after_batch(batch_id)

    return start_stream(encounters, write_batch, checkpoint, available_now)


def _load_or_infer_schema(
    spark: SparkSession, landing: str, checkpoint: str
) -> StructType:
    """Load the schema saved in the checkpoint. On the first run, infer it from the landed files and save it."""
    fs = HadoopFileSystem(spark, checkpoint)
    schema_path = f"{checkpoint}/document_schema.json"
    if not fs.exists(schema_path):
        fs.write_text(f"{schema_path}.draft", infer_schema(spark, landing).json())
        fs.move(f"{schema_path}.draft", schema_path)
    return StructType.fromJson(json.loads(fs.read_text(schema_path)))


def ingest_into_existing_table(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    ingest_date: DateLike | None = None,
    schema: StructType | None = None,
    **options,
) -> StreamingQuery:
    """Start ingesting into an existing catalog table, preserving its format and existing files.

    If `schema` is omitted, it is inferred from the files present on the first run. `options` are passed to
    `start_ingest_stream`. Raises ValueError if the table does not exist, so a mistyped name cannot create a new one.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"the catalog has no table {table}")
    schema = (
        _load_or_infer_schema(spark, landing, checkpoint) if schema is None else schema
    )
    return start_ingest_stream(
        spark, landing, table, checkpoint, ingest_date, schema=schema, **options
    )


def resume_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    ingest_date: DateLike | None = None,
) -> DataFrame:
    """Finish any interrupted batch, ingest newly landed files, and return the table."""
    start_ingest_stream(
        spark, landing, table, checkpoint, ingest_date, available_now=True
    ).awaitTermination()
    return scan_encounters(spark, table)
