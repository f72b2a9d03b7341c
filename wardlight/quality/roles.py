"""Audits errors caused by assigning resource roles by position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.bundles import explode_bundles, resource_slots, slot_by_type

_AUDITED_ROLES = ("doctor", "hospital", "faculty", "room")


def role_shift_audit(documents: DataFrame) -> DataFrame:
    """Count the bundles per hospital whose position-based and type-based role assignments differ."""
    typed = explode_bundles(documents).withColumns(
        {f"typed_{role}": slot_by_type(role) for role in _AUDITED_ROLES}
    )
    mismatches = {
        f"wrong_{role}": ~F.col(role).eqNullSafe(F.col(f"typed_{role}"))
        for role in _AUDITED_ROLES
    }
    checked = (
        resource_slots(typed)
        .withColumns(mismatches)
        .withColumn("wrong_any", F.greatest(*mismatches))
    )
    return checked.groupBy(F.col("typed_hospital").alias("hospital_name")).agg(
        F.count("*").alias("bundle_count"),
        *(F.count_if(name).alias(name) for name in [*mismatches, "wrong_any"]),
    )
