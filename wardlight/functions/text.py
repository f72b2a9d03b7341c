"""Predicates and normalization functions for free-text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.columns import ColumnOrName


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.isnotnull(text), normalized)


def folded(text: ColumnOrName) -> Column:
    """Normalize text for comparison: apply NFC, lowercase, then collapse and trim whitespace."""
    return F.trim(F.regexp_replace(F.lower(normalize_nfc(text)), r"[ \t\r\n]+", " "))
