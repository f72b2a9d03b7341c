"""Flatten nested documents into one encounter row per bundle.

Source systems identify a resource's role by position rather than type: the first name in a bundle is
the patient's, the second the doctor's, and so on. A missing name therefore shifts the later roles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardlight.arguments import DateLike
from wardlight.functions.arrays import non_null_values, nth_item
from wardlight.functions.dates import day_or_today
from wardlight.functions.documents import conform_to_type, is_compatible_type
from wardlight.functions.resources import coding_displays, human_name, resource_field
from wardlight.schema import (
    DATA_COLUMNS,
    DOCUMENT_SCHEMA,
    NAME_ROLES,
    RESOURCE_SCHEMA,
    SOURCE_FIELDS,
    document_schema,
)

# Maps each slot to (field, n): the nth non-null value (0-based) of that field across a bundle's resources.
_SLOTS = {
    "subscriber_id": ("subscriberId", 0),
    "patient_identifiers": ("identifier", 0),
    "record_identifiers": ("identifier", 1),
    **{role: ("name", position) for position, role in enumerate(NAME_ROLES)},
    "gender": ("gender", 0),
    "birth_date": ("birthDate", 0),
    "addresses": ("address", 0),
    "reasons": ("reasonCode", 0),
    "requester": ("requester", 0),
}

# Maps each slot that can shift to (resource type, n): the nth non-null value among resources of that type.
_TYPED_SLOTS = {
    "patient_identifiers": ("Patient", 0),
    "record_identifiers": ("Encounter", 0),
    "patient": ("Patient", 0),
    "doctor": ("Practitioner", 0),
    "hospital": ("Organization", 0),
    "faculty": ("Location", 0),
    "room": ("Location", 1),
}


def explode_bundles(documents: DataFrame) -> DataFrame:
    """Return one row per bundle with the document's other columns, a 1-based `bundle_no` and a `resources` array."""
    if not is_compatible_type(documents.schema, document_schema(resource_fields=())):
        conformed = conform_to_type(F.struct("*"), documents.schema, DOCUMENT_SCHEMA)
        documents = documents.withColumns(
            {name: conformed[name] for name in DOCUMENT_SCHEMA.names}
        )
    other_columns = [name for name in documents.columns if name != "transactions"]
    bundles = documents.select(
        *other_columns, F.posexplode("transactions.entry").alias("index", "bundle")
    )
    return bundles.select(
        *other_columns,
        (F.col("index") + 1).alias("bundle_no"),
        F.col("bundle.entry.resource").alias("resources"),
    )


def resource_slots(bundles: DataFrame) -> DataFrame:
    """Replace `resources` with one column of raw values per role and an array of all `codes`.

    Slots are null if their field is missing from the resource schema, as can happen with inferred or pruned schemas.
    Fields inferred as strings because of conflicting types are decoded.
    """
    actual_schema = bundles.schema["resources"].dataType.elementType

    def extract_values(field: str) -> Column:
        target_type = ArrayType(RESOURCE_SCHEMA[field].dataType)
        if field not in actual_schema.names:
            return F.when(F.isnotnull("resources"), F.array().cast(target_type))
        return non_null_values(
            conform_to_type(
                resource_field("resources", field),
                ArrayType(actual_schema[field].dataType),
                target_type,
            )
        )

    other_columns = [name for name in bundles.columns if name != "resources"]
    fields = dict.fromkeys(SOURCE_FIELDS.values())
    field_values = bundles.select(
        *other_columns, *(extract_values(field).alias(f"_{field}") for field in fields)
    )
    slots = (
        nth_item(f"_{field}", position).alias(slot)
        for slot, (field, position) in _SLOTS.items()
    )
    return field_values.select(*other_columns, *slots, F.col("_code").alias("codes"))


def slot_by_type(slot: str) -> Column:
    """Extract a name or identifier slot from `resources` by matching on `resourceType`."""
    (field, _), (resource_type, position) = _SLOTS[slot], _TYPED_SLOTS[slot]
    matches = F.filter(
        "resources",
        lambda item: (item["resourceType"] == resource_type) & item[field].isNotNull(),
    )
    return nth_item(matches, position)[field]


def encounters_from_slots(
    slots: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract the encounter table's text columns from the slots, followed by `extra_columns`."""
    column_exprs = {
        "patient_id": nth_item("patient_identifiers", 0)["value"],
        "medical_record_id": nth_item("record_identifiers", 0)["value"],
        "patient_name": human_name("patient"),
        "address": nth_item("addresses", 0)["text"],
        "doctor_name": human_name("doctor"),
        "hospital_name": F.col("hospital"),
        "diagnosis": nth_item("reasons", 0)["text"],
        "requester": F.col("requester.display"),
        "services": coding_displays("codes"),
    }
    return slots.withColumns(column_exprs).select(*DATA_COLUMNS, *extra_columns)


def flatten_encounters(
    documents: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one encounter per bundle, even if empty. `extra_columns` may include `bundle_no` and document columns."""
    return encounters_from_slots(
        resource_slots(explode_bundles(documents)), extra_columns
    )


def flatten_by_type(
    documents: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Like `flatten_encounters`, for sources with reliable resource types: missing or extra names do not shift roles."""
    typed_slots = F.struct(*(slot_by_type(slot).alias(slot) for slot in _TYPED_SLOTS))
    slots = resource_slots(explode_bundles(documents).withColumn("typed", typed_slots))
    return encounters_from_slots(
        slots.drop(*_TYPED_SLOTS).select("*", "typed.*"), extra_columns
    )


def stamp_ingest_date(
    encounters: DataFrame, run_date: Column | DateLike | None = None
) -> DataFrame:
    """Set `year`, `month` and `day`. Without `run_date`, a stream uses the current date of each micro-batch."""
    day = day_or_today(run_date)
    return encounters.withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    )
