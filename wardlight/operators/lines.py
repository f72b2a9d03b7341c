"""Parse raw JSON lines in the `json_text` column into documents and encounters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.dates import utc_date
from wardlight.functions.documents import parse_document
from wardlight.operators.bundles import flatten_encounters, stamp_ingest_date
from wardlight.plans.projections import with_computed
from wardlight.schema import (
    DATA_COLUMNS,
    DOCUMENT_SCHEMA,
    SOURCE_FIELDS,
    document_schema,
    intersect_schemas,
)

# Sort key that orders bundles from earliest to latest delivery.
DELIVERY_ORDER = ("arrived_at", "line_id", "bundle_no")


def with_document(lines: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Add each line's parsed `document`, which is null unless the line is a single complete JSON object."""
    return with_computed(lines, "document", parse_document("json_text", schema))


def parse_lines(lines: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Replace `json_text` with the parsed document fields, dropping lines that do not parse as a document."""
    other_columns = [name for name in lines.columns if name != "json_text"]
    return (
        with_document(lines, schema)
        .filter(F.col("document").isNotNull())
        .select(*other_columns, "document.*")
    )


def flatten_lines(
    lines: DataFrame,
    extra_columns: Sequence[str] = (),
    columns: Sequence[str] = DATA_COLUMNS,
    schema: StructType = DOCUMENT_SCHEMA,
) -> DataFrame:
    """Return one encounter per delivered bundle, parsing only the `schema` fields required for `columns`.

    `extra_columns` may include `bundle_no` and columns of `lines`.
    """
    required_schema = document_schema(
        {field for column, field in SOURCE_FIELDS.items() if column in columns}
    )
    return flatten_encounters(
        parse_lines(lines, intersect_schemas(required_schema, schema)), extra_columns
    ).select(*columns, *extra_columns)


def delivered_encounters(
    line_log: DataFrame, columns: Sequence[str] = DATA_COLUMNS
) -> DataFrame:
    """Return the encounters in a line log with their delivery order, using the UTC arrival date as the ingest date."""
    return stamp_ingest_date(
        flatten_lines(line_log, DELIVERY_ORDER, columns), utc_date("arrived_at")
    )


def latest_delivery(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns a struct of `columns` from the group's most recently delivered bundle."""
    return F.max_by(F.struct(*columns), F.struct(*DELIVERY_ORDER))
