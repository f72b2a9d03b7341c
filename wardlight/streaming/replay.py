"""Replay a stored line log as a series of deliveries to backfill a live table or test a job."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.files import HadoopFileSystem
from wardlight.plans.joins import overall
from wardlight.plans.scratch import scratch_path
from wardlight.sources.landing import stream_line_log
from wardlight.streaming.jobs import LineLogJob, start_stream

DEFAULT_DELIVERY_COUNT = 3


def simulate_deliveries(
    line_log_df: DataFrame,
    target_dir: str,
    raw: bool = False,
    count: int = DEFAULT_DELIVERY_COUNT,
) -> Iterator[str]:
    """Split the log into `count` line ID ranges and move one into `target_dir` per iteration, yielding its name.

    Deliveries are written as Parquet or, with `raw`, as JSON Lines files containing only the line text.
    """
    spark = line_log_df.sparkSession
    staging_dir = scratch_path(spark, "waiting")
    id_bounds = overall(
        line_log_df, F.array(F.min("line_id"), F.max("line_id")).cast("array<double>")
    )
    bucketed_df = line_log_df.withColumn(
        "delivery", F.width_bucket("line_id", id_bounds[0], id_bounds[1] + 1, count)
    )
    writer = (
        bucketed_df.select("json_text", "delivery") if raw else bucketed_df
    ).write.partitionBy("delivery")
    writer.save(staging_dir, "text" if raw else "parquet")
    fs = HadoopFileSystem(spark, staging_dir)
    for partition_path in fs.find(f"{staging_dir}/delivery=*"):
        partition_name = partition_path.rpartition("/")[2]
        fs.move(partition_path, f"{target_dir}/{partition_name}")
        yield partition_name


def replay(
    job: LineLogJob, line_log_df: DataFrame, count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Run `job` once per delivery, resuming from its checkpoint each time, and return the final result."""
    spark = line_log_df.sparkSession
    source_dir = scratch_path(spark, "feed")
    checkpoint_dir = scratch_path(spark, "checkpoint")
    HadoopFileSystem(spark, source_dir).make_folder(source_dir)
    stream_df = job.transform(stream_line_log(spark, source_dir))
    for _ in simulate_deliveries(line_log_df, source_dir, count=count):
        query = start_stream(
            stream_df,
            job.write_batch,
            checkpoint_dir,
            available_now=True,
            output_mode=job.output_mode,
        )
        query.awaitTermination()
    return job.result()
