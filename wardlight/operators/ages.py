"""Derive age columns for encounters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from wardlight.arguments import DateLike
from wardlight.functions.ages import (
    BIRTH_DATE_FORMATS,
    age_band,
    age_years,
    normalize_birth_date,
)
from wardlight.plans.projections import with_computed


def with_ages(
    encounters: DataFrame,
    as_of: Column | DateLike | None = None,
    formats: Sequence[str] = BIRTH_DATE_FORMATS,
) -> DataFrame:
    """Add `born`, `age` and `age_band` from `birth_date`, which is parsed once per row."""
    with_birth_date = with_computed(
        encounters, "born", normalize_birth_date("birth_date", as_of, formats)
    )
    return with_birth_date.withColumn("age", age_years("born", as_of)).withColumn(
        "age_band", age_band("age")
    )
