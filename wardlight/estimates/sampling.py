"""Reproducible random sampling of medical records, stratified by hospital."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.dates import ingest_date
from wardlight.functions.numbers import ceil_div
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import lookup_join, with_group_values
from wardlight.plans.ordering import ascending, number_rows
from wardlight.plans.scratch import materialize

# Each hospital's records are split into 2 ** 12 buckets by the leading bits of their hash.
_BUCKET_BITS = 12


def audit_sample(encounters: DataFrame, seed: int, one_in_n: int = 50) -> DataFrame:
    """Uniformly sample exactly ceil(record count / `one_in_n`) medical records from each hospital.

    Each record's key is hashed with the seed and the lowest hashes are selected, so the sample does not
    depend on row order or cluster size. Record counts per hash bucket determine each bucket's quota,
    which avoids sorting an entire hospital in a single task.
    """
    record_keys = ["hospital_name", "medical_record_id"]
    bucket_keys = ["hospital_name", "slice"]
    record_stats = (
        filter_reportable(encounters, record_keys)
        .groupBy(*record_keys)
        .agg(F.count("*").alias("row_count"), F.min(ingest_date()).alias("first_date"))
    )
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), *record_keys)
    records = materialize(record_stats, "records").withColumns(
        {"lot": key_hash, "slice": F.shiftright(key_hash, 64 - _BUCKET_BITS)}
    )

    hospital_window = Window.partitionBy("hospital_name")
    bucket_offset = F.sum("count").over(hospital_window.orderBy("slice")) - F.col(
        "count"
    )
    quotas = (
        records.groupBy(*bucket_keys)
        .count()
        .withColumn("hospital_records", F.sum("count").over(hospital_window))
        .withColumn("quota", ceil_div("hospital_records", one_in_n) - bucket_offset)
        .filter(F.col("quota") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("lot", "medical_record_id")
    )
    sampled = (
        lookup_join(records, quotas, bucket_keys)
        .withColumn("turn", rank)
        .filter(F.col("turn") <= F.col("quota"))
    )

    detail_columns = [
        "medical_record_id",
        "hospital_records",
        "row_count",
        "first_date",
    ]
    numbered = number_rows(
        sampled.select("hospital_name", *detail_columns),
        ascending(record_keys),
        "number",
    )
    with_offsets = with_group_values(
        numbered, ["hospital_name"], first_number=F.min("number")
    )
    draw_no = (F.col("number") - F.col("first_number") + 1).cast("int").alias("draw_no")
    return with_offsets.select("hospital_name", draw_no, *detail_columns)
