"""Column functions for extracting fields from bundle resources."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.arrays import nth_item
from wardlight.functions.columns import ColumnOrName, as_column


def resource_field(resources: ColumnOrName, path: str) -> Column:
    """Extract the field at a dotted path from each resource in an array, with null where it is missing."""
    return reduce(
        lambda values, field: values.getField(field),
        path.split("."),
        as_column(resources),
    )


def coding_display(code: ColumnOrName) -> Column:
    """Return the display name of a code's first coding."""
    return nth_item(as_column(code)["coding"], 0)["display"]


def coding_displays(codes: ColumnOrName) -> Column:
    """Return the display name of each code in an array, with null where it is missing."""
    return F.transform(codes, coding_display)


def human_name(name: ColumnOrName) -> Column:
    """Extract `text` from the first element of a JSON array of names. Return null for plain text."""
    return F.get_json_object(name, "$[0].text")


def display_name(name: ColumnOrName) -> Column:
    """Extract a person's name from a JSON array, or return a plain-text place name unchanged."""
    # Spark stops parsing at the end of an array, so also parse a wrapped copy to reject trailing text.
    wrapped = F.concat(F.lit("["), name, F.lit(",0]"))
    is_json_array = F.json_array_length(name).isNotNull() & (
        F.json_array_length(wrapped) == 2
    )
    return F.when(is_json_array, human_name(name)).otherwise(as_column(name))
