"""Trace the contacts of disease cases breadth-first, linking patients in the same room on the same day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.dates import ingest_date
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import lookup_join, salted_lookup_join
from wardlight.plans.scratch import materialize
from wardlight.schema import WALK_IN_PATIENT

_CONTACT_KEY = ["hospital_name", "room", "ingest_date"]


def _find_exposed_patients(
    frontier: DataFrame, stays: DataFrame, infectious_days: int
) -> DataFrame:
    """Return each patient's earliest exposure to a `frontier` patient, breaking ties by the lowest source id.

    Each room and day is reduced to one source and joined back to its occupants, which avoids a pairwise join.
    """
    frontier_stays = lookup_join(
        stays, frontier.select("patient_id", "exposed_on"), ["patient_id"]
    )
    infectious_stays = frontier_stays.filter(
        F.datediff("ingest_date", "exposed_on").between(0, infectious_days)
    )
    room_sources = materialize(
        infectious_stays.groupBy(*_CONTACT_KEY).agg(
            F.min("patient_id").alias("source_patient")
        ),
        "rooms",
    )
    first_exposure = F.min(
        F.struct(F.col("ingest_date").alias("exposed_on"), "source_patient")
    )
    exposures = salted_lookup_join(
        stays, room_sources, _CONTACT_KEY, spread_by=["patient_id"]
    )
    return (
        exposures.groupBy("patient_id")
        .agg(first_exposure.alias("first"))
        .select("patient_id", "first.*")
    )


def contact_trace(
    encounters: DataFrame,
    diagnosis: str,
    max_rings: int = 3,
    infectious_days: int = 14,
    placeholder_id: str = WALK_IN_PATIENT,
) -> DataFrame:
    """Return each traced patient with their contact `ring`, `exposed_on` date and `source_patient`.

    Ring 0 contains all patients with `diagnosis`. Each later ring contains the previously untraced patients who had
    contact with a patient in the preceding ring within `infectious_days` of that patient's own exposure.
    """
    identified = encounters.filter(F.col("patient_id") != placeholder_id).select(
        "*", ingest_date()
    )
    with_location = filter_reportable(identified, not_empty=["hospital_name", "room"])
    stays = materialize(
        with_location.select("patient_id", *_CONTACT_KEY).distinct(), "stays"
    )

    cases = (
        identified.filter(F.col("diagnosis") == diagnosis)
        .groupBy("patient_id")
        .agg(
            F.lit(0).alias("ring"),
            F.min("ingest_date").alias("exposed_on"),
            F.lit(None).cast("string").alias("source_patient"),
        )
    )
    traced = frontier = materialize(cases, "ring")
    for ring_number in range(1, max_rings + 1):
        new_contacts = _find_exposed_patients(frontier, stays, infectious_days).join(
            traced, "patient_id", "left_anti"
        )
        frontier = materialize(
            new_contacts.withColumn("ring", F.lit(ring_number)), "ring"
        )
        traced = traced.unionByName(frontier)
    return traced
