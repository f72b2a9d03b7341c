"""Schemas for source documents, the raw line log and the encounter table."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


# `name` is an array for people and a string for places. Declaring it as a string preserves arrays as raw JSON.
RESOURCE_SCHEMA = _struct(
    resourceType=_STRING,
    subscriberId=_STRING,
    identifier=_struct_array(value=_STRING),
    name=_STRING,
    gender=_STRING,
    birthDate=_STRING,
    address=_struct_array(text=_STRING),
    reasonCode=_struct_array(text=_STRING),
    requester=_struct(display=_STRING),
    code=_struct(coding=_struct_array(display=_STRING)),
)


def document_schema(resource_fields: Collection[str]) -> StructType:
    """Build a document schema with resources pruned to `resource_fields`. Skipping other fields speeds up parsing."""
    resource = StructType(
        [field for field in RESOURCE_SCHEMA if field.name in resource_fields]
    )
    return _struct(
        id=_STRING,
        transactions=_struct(
            entry=_struct_array(entry=_struct_array(resource=resource))
        ),
    )


DOCUMENT_SCHEMA = document_schema(RESOURCE_SCHEMA.names)


def intersect_schemas(declared: DataType, other: DataType) -> DataType:
    """Recursively prune `declared` to the fields also present in `other`.

    Where `other` has a string, the declared type is kept in full, since the string may contain any of its fields.
    """
    if isinstance(declared, StructType) and isinstance(other, StructType):
        common_fields = (field for field in declared if field.name in other.names)
        return _struct(
            **{
                field.name: intersect_schemas(
                    field.dataType, other[field.name].dataType
                )
                for field in common_fields
            }
        )
    if isinstance(declared, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(intersect_schemas(declared.elementType, other.elementType))
    return declared


LINE_LOG_SCHEMA = _struct(
    line_id=LongType(),
    file_name=_STRING,
    sender=_STRING,
    sent_at=TimestampType(),
    arrived_at=TimestampType(),
    json_text=_STRING,
)

# Roles of the first five non-null names in a bundle, in order.
NAME_ROLES = ("patient", "doctor", "hospital", "faculty", "room")

# Maps each encounter column after the document `id` to its source resource field.
SOURCE_FIELDS = {
    "subscriber_id": "subscriberId",
    "patient_id": "identifier",
    "medical_record_id": "identifier",
    "patient_name": "name",
    "gender": "gender",
    "birth_date": "birthDate",
    "address": "address",
    "doctor_name": "name",
    "faculty": "name",
    "room": "name",
    "hospital_name": "name",
    "diagnosis": "reasonCode",
    "requester": "requester",
    "services": "code",
}
DATA_COLUMNS = ("id", *SOURCE_FIELDS)
TEXT_COLUMNS = tuple(name for name in DATA_COLUMNS if name != "services")
DATE_COLUMNS = ("year", "month", "day")
ENCOUNTER_COLUMNS = (*DATA_COLUMNS, *DATE_COLUMNS)
PLACE_COLUMNS = ("hospital_name", "faculty", "room")
VISIT_KEY = ("id", "medical_record_id")

ENCOUNTER_SCHEMA = _struct(
    **dict.fromkeys(TEXT_COLUMNS, _STRING),
    services=ArrayType(_STRING),
    **dict.fromkeys(DATE_COLUMNS, IntegerType()),
)

# Placeholder ID that hospitals assign to unidentified patients.
WALK_IN_PATIENT = "P-WALKIN"
