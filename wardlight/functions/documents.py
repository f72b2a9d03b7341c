"""Parsing of each input line as one JSON document, with strict syntax checks and lenient type handling."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from wardlight.functions.arrays import evaluate_once, nth_item
from wardlight.functions.columns import ColumnOrName
from wardlight.schema import DOCUMENT_SCHEMA

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Generated randomly at import time so that it cannot collide with the input data.
_SENTINEL_KEY = f"s{uuid.uuid4().hex}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'
_QUOTE_BEFORE_BRACKET = r'"(?=[\[{]|\\u00[57][bB])'


def _parse_with_sentinel(text: ColumnOrName, element_type: DataType) -> Column:
    """Parse the line and a trailing sentinel as an array.

    The sentinel is the second element only if the line is exactly one complete JSON value. Spark's JSON
    parsers stop after the first value, so without this wrapper they accept trailing garbage.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f",{_SENTINEL_JSON}]}}")
    )
    return F.from_json(
        wrapped,
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_type))
        .add("flaw", StringType()),
        _STRICT_JSON,
    )


def decode_json(text: Column, target_type: DataType) -> Column:
    """Parse JSON as `target_type` one nesting level at a time, so a type mismatch nulls only the affected value."""
    if isinstance(target_type, StructType):
        raw_fields = F.from_json(
            text,
            StructType([StructField(name, StringType()) for name in target_type.names]),
        )
        record = evaluate_once(
            raw_fields,
            lambda raw: F.struct(
                *(
                    decode_json(raw[field.name], field.dataType).alias(field.name)
                    for field in target_type
                )
            ),
        )
        return F.when(text.startswith("{"), record)
    if isinstance(target_type, ArrayType):
        return F.transform(
            F.from_json(text, ArrayType(StringType())),
            lambda item: decode_json(item, target_type.elementType),
        )
    return (
        F.replace(text, F.lit(_SENTINEL_KEY))
        if isinstance(target_type, StringType)
        else text.try_cast(target_type)
    )


def is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    """Return whether `source_type` can be read as `target_type` without conversion. Extra fields are allowed."""
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return all(
            field.name in source_type.names
            and is_compatible_type(source_type[field.name].dataType, field.dataType)
            for field in target_type
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return is_compatible_type(source_type.elementType, target_type.elementType)
    return source_type == target_type


def conform_to_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Convert a value read with an inferred schema to `target_type`.

    Schema inference falls back to JSON strings for fields with conflicting types, and omits fields absent from the data.
    """
    if is_compatible_type(source_type, target_type):
        return value
    if isinstance(source_type, StringType):
        return decode_json(value, target_type)
    if isinstance(target_type, StringType):
        return (
            F.to_json(value)
            if isinstance(source_type, (ArrayType, StructType))
            else value.cast(target_type)
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda item: conform_to_type(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(
                *(_conform_field(value, source_type, field) for field in target_type)
            ),
        )
    return F.lit(None).cast(target_type)


def _conform_field(
    record: Column, source_type: StructType, target_field: StructField
) -> Column:
    if target_field.name not in source_type.names:
        return F.lit(None).cast(target_field.dataType).alias(target_field.name)
    return conform_to_type(
        record[target_field.name],
        source_type[target_field.name].dataType,
        target_field.dataType,
    ).alias(target_field.name)


def _parse_by_level(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a document one nesting level at a time, as the fallback for `parse_document`.

    Strings that start with `[` or `{` are prefixed with the sentinel so they are not parsed as arrays or objects.
    """

    def extract_document(wrapper: Column) -> Column:
        is_valid = wrapper["flaw"].isNull() & (
            nth_item(wrapper[_SENTINEL_KEY], 1) == _SENTINEL_JSON
        )
        return F.when(
            is_valid, decode_json(nth_item(wrapper[_SENTINEL_KEY], 0), schema)
        )

    escaped = F.regexp_replace(text, _QUOTE_BEFORE_BRACKET, f'"{_SENTINEL_KEY}')
    return evaluate_once(_parse_with_sentinel(escaped, StringType()), extract_document)


def parse_document(text: ColumnOrName, schema: StructType = DOCUMENT_SCHEMA) -> Column:
    """Parse a line as a document, returning null unless it is exactly one JSON object.

    A value of the wrong type becomes null without affecting other values. Valid lines are parsed once.
    Lines that fail typed parsing are reparsed level by level, because the typed parser drops an entire
    array for one bad element and cannot distinguish a type mismatch from a syntax error.
    """

    def extract_document(wrapper: Column) -> Column:
        payload, sentinel = (
            nth_item(wrapper[_SENTINEL_KEY], index) for index in (0, 1)
        )
        document = F.struct(*(payload[name].alias(name) for name in schema.names))
        valid_document = F.when(payload.isNotNull() & sentinel[_SENTINEL_KEY], document)
        return F.when(wrapper["flaw"].isNull(), valid_document).otherwise(
            _parse_by_level(text, schema)
        )

    return evaluate_once(
        _parse_with_sentinel(
            text, StructType([*schema, StructField(_SENTINEL_KEY, BooleanType())])
        ),
        extract_document,
    )
