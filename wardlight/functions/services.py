"""Column functions for the list of services ordered in an encounter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.arrays import item_count, non_null_values
from wardlight.functions.columns import ColumnOrName, as_column

# Matches a JSON array of strings and nulls. Possessive quantifiers keep matching linear for any array length.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_ARRAY_ITEM = rf'(?:"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"|null){_JSON_WHITESPACE}'
_JSON_STRING_ARRAY = rf"\A{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_JSON_ARRAY_ITEM}(?:,{_JSON_WHITESPACE}{_JSON_ARRAY_ITEM})*+)?\]{_JSON_WHITESPACE}\z"


def parse_service_list(text: ColumnOrName) -> Column:
    """Parse a service list stored as a string.

    A valid JSON array yields its strings unchanged, with nulls dropped. Anything else, such as a truncated
    array or one with unescaped quotes, falls back to splitting on the delimiter between quoted names.
    """
    stripped = F.replace(F.btrim(text, F.lit("[]")), F.lit('\\"'))
    fallback = F.transform(
        F.split(stripped, '","'), lambda name: F.replace(name, F.lit('"'))
    )
    parsed = non_null_values(F.from_json(text, "array<string>"))
    return F.when(as_column(text).rlike(_JSON_STRING_ARRAY), parsed).otherwise(fallback)


def service_count(services: ColumnOrName = "services") -> Column:
    """Count non-null services, including duplicates. Return 0 for a null array."""
    return item_count(non_null_values(services))


def service_set(services: ColumnOrName = "services") -> Column:
    """Return the sorted, distinct non-null services, or an empty array for null input."""
    return F.sort_array(
        F.array_except(F.coalesce(services, F.array()), F.array(F.lit(None)))
    )


def services_as_text(services: ColumnOrName = "services") -> Column:
    """Join services into a '|'-delimited string for flat outputs, writing null elements as '?'."""
    return F.array_join(services, "|", "?")
