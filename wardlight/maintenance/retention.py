"""Limits the growth of the live table by archiving the full history of inactive patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.arguments import DateLike, validate_date
from wardlight.files import HadoopFileSystem, ManagedDirectory
from wardlight.functions.dates import day_or_today, ingest_date
from wardlight.operators.filters import filter_days
from wardlight.plans.joins import salted_lookup_join, split_by_bloom_filter
from wardlight.plans.scratch import materialize
from wardlight.schema import (
    DATE_COLUMNS,
    ENCOUNTER_COLUMNS,
    ENCOUNTER_SCHEMA,
    VISIT_KEY,
    WALK_IN_PATIENT,
)
from wardlight.sources.encounter_table import EncounterTable, ingest_days


def filter_inactive_rows(
    encounters: DataFrame, cutoff: DateLike, placeholder: str = WALK_IN_PATIENT
) -> DataFrame:
    """Return rows before `cutoff` whose patient has not been seen since or is anonymous (null, '' or `placeholder`)."""
    is_before_cutoff = ingest_date() < day_or_today(cutoff)
    has_patient_id = F.coalesce(
        ~F.col("patient_id").isin("", placeholder), F.lit(False)
    )
    patients = (
        encounters.filter(has_patient_id)
        .groupBy("patient_id")
        .agg(F.bool_and(is_before_cutoff).alias("is_inactive"))
    )
    inactive_ids = materialize(
        patients.filter("is_inactive").select("patient_id"), "inactive_patients"
    )
    candidates, _ = split_by_bloom_filter(
        encounters.filter(is_before_cutoff & has_patient_id),
        inactive_ids,
        ["patient_id"],
    )
    inactive_rows = salted_lookup_join(
        candidates,
        inactive_ids,
        ["patient_id"],
        [*VISIT_KEY, *DATE_COLUMNS],
        "left_semi",
    )
    return inactive_rows.unionByName(
        encounters.filter(is_before_cutoff & ~has_patient_id)
    )


def _subtract_rows(stored: DataFrame, rows_to_remove: DataFrame) -> DataFrame:
    """Return `stored` EXCEPT ALL `rows_to_remove`, using a Bloom filter to shuffle only possible matches."""
    candidates, unmatched = split_by_bloom_filter(
        stored.select(*ENCOUNTER_COLUMNS), rows_to_remove, ENCOUNTER_COLUMNS
    )
    return candidates.exceptAll(rows_to_remove).union(unmatched)


def _apply_pending_moves(
    spark: SparkSession, live: EncounterTable, archive: EncounterTable, staging_dir: str
) -> int:
    """Apply the staged moves. Each step is idempotent, and rows are deleted only after they are archived."""
    fs = HadoopFileSystem(spark, staging_dir)
    moved_count = 0
    for marker in fs.find(f"{staging_dir}/*/pending"):
        move_dir = marker.rpartition("/")[0]
        staged_rows = spark.read.schema(ENCOUNTER_SCHEMA).parquet(f"{move_dir}/rows")
        if days := ingest_days(staged_rows):
            archive.append_once(staged_rows, move_dir.rpartition("/")[2])
            live.rewrite_days(
                _subtract_rows(filter_days(live.read(), days), staged_rows), days
            )
            moved_count += staged_rows.count()
        fs.move(marker, f"{move_dir}/finished")
    return moved_count


def archive_inactive_patients(
    spark: SparkSession, live_table: str, archive_table: str, cutoff: DateLike
) -> int:
    """Move the rows selected by `filter_inactive_rows` from the live table to the archive and return the row count.

    Only the affected days are rewritten. The rows are staged in the live table's directory before either table
    changes, so an interrupted run loses no data and the next run completes the pending move first.
    """
    cutoff = validate_date(cutoff, "cut-off date")
    live = EncounterTable(spark, live_table)
    archive = EncounterTable(spark, archive_table)
    if live.require_parquet() == archive.create():
        raise ValueError("the archive must be another table than the live one")
    staging_dir = f"{live.require_parquet()}/_archiving"
    live.finish_rewrites()
    moved_count = _apply_pending_moves(spark, live, archive, staging_dir)

    move_dir = ManagedDirectory(spark, staging_dir, "move")
    filter_inactive_rows(live.read(), cutoff).write.parquet(f"{move_dir.path}/rows")
    move_dir.write_text(f"{move_dir.path}/pending", "")
    moved_count += _apply_pending_moves(spark, live, archive, staging_dir)
    move_dir.remove()
    return moved_count
