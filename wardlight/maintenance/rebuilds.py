"""Jobs that write a corrected copy of a whole table without modifying the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.dates import ingest_date
from wardlight.operators.services import decode_text_encounters
from wardlight.plans.joins import salted_lookup_join
from wardlight.plans.scratch import materialize
from wardlight.schema import ENCOUNTER_COLUMNS, PLACE_COLUMNS, VISIT_KEY
from wardlight.sources.encounter_table import EncounterTable


class RowCountMismatch(RuntimeError):
    """Raised when the daily row counts of a table and its copy differ."""


def _write_new_table(df: DataFrame, table: str) -> DataFrame:
    target = EncounterTable(df.sparkSession, table, df.schema)
    target.create()
    if not target.read().isEmpty():
        raise ValueError(f"{table} already holds rows; name a new table")
    target.append(df)
    return target.read()


def drop_replayed_encounters(encounters: DataFrame, table: str) -> DataFrame:
    """Deduplicate the encounters into a new table, with each row's occurrence count in `copies`, and return it.

    Duplicates must match on every column, including the date. Partial aggregation runs before the
    shuffle, so a row replayed millions of times is shuffled only once per task.
    """
    return _write_new_table(
        encounters.groupBy(*ENCOUNTER_COLUMNS).agg(F.count("*").alias("copies")), table
    )


def check_rows_per_day(source: DataFrame, target: DataFrame) -> None:
    """Raise RowCountMismatch if the source and target row counts differ on any day."""
    deltas = source.select(ingest_date(), F.lit(-1).alias("gain")).union(
        target.select(ingest_date(), F.lit(1))
    )
    mismatches = (
        deltas.groupBy("ingest_date")
        .agg(F.sum("gain").alias("gain"))
        .filter(F.col("gain") != 0)
        .collect()
    )
    if mismatches:
        raise RowCountMismatch(
            ", ".join(f"{day}: {delta:+d} rows" for day, delta in sorted(mismatches))
        )


def migrate_text_table(text_encounters: DataFrame, table: str) -> DataFrame:
    """Migrate a text-only table to a new typed table, validate the daily row counts and return the result."""
    migrated = _write_new_table(
        decode_text_encounters(text_encounters).select(*ENCOUNTER_COLUMNS), table
    )
    check_rows_per_day(text_encounters, migrated)
    return migrated


def with_repaired_roles(encounters: DataFrame) -> DataFrame:
    """Realign hospital, faculty and room values that shifted by one column, and record the direction in `shift`.

    A name's expected column is whichever of the three contains it most often; a tie gives it none. A row is shifted
    'left' if its hospital is expected to be a faculty, or else 'right' if its faculty is expected to be a hospital.
    The value shifted out of the three columns cannot be recovered and becomes null.
    """
    unpivoted = encounters.select(
        F.posexplode(F.array(*PLACE_COLUMNS)).alias("place", "name")
    ).filter(F.isnotnull("name"))
    counts = (
        F.count_if(F.col("place") == index).alias(column)
        for index, column in enumerate(PLACE_COLUMNS)
    )
    name_counts = materialize(
        unpivoted.groupBy("name")
        .agg(*counts)
        .filter("hospital_name > 0 AND faculty > 0"),
        "stray_names",
    )
    for column, expected_column in (
        ("hospital_name", "faculty"),
        ("faculty", "hospital_name"),
    ):
        misplaced_names = name_counts.filter(
            F.col(expected_column) > F.greatest(column, "room")
        )
        flags = misplaced_names.select(
            F.col("name").alias(column), F.lit(True).alias(f"stray_{column}")
        )
        encounters = salted_lookup_join(
            encounters, flags, [column], [*VISIT_KEY, "patient_id", "day"], "left"
        )

    def choose_by_shift(
        left: Column | str | None, right: Column | str | None, unshifted: Column | str
    ) -> Column:
        return (
            F.when(F.col("stray_hospital_name"), left)
            .when(F.col("stray_faculty"), right)
            .otherwise(unshifted)
        )

    hospital, faculty, room = map(F.col, PLACE_COLUMNS)
    repaired_columns = {
        "hospital_name": choose_by_shift(None, faculty, hospital),
        "faculty": choose_by_shift(hospital, room, faculty),
        "room": choose_by_shift(faculty, None, room),
        "shift": choose_by_shift("left", "right", "none"),
    }
    return encounters.withColumns(repaired_columns).select(*ENCOUNTER_COLUMNS, "shift")


def repair_shifted_roles(encounters: DataFrame, table: str) -> DataFrame:
    """Write `with_repaired_roles` output to a new table and return it. Use when source documents are unavailable."""
    return _write_new_table(with_repaired_roles(encounters), table)
