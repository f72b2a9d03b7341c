"""Patient age reports for a date range. Ages are calculated on the `as_of` date, which defaults to today."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.ages import AGE_BANDS, BIRTH_DATE_FORMATS
from wardlight.functions.numbers import sum_where, truncated_mean
from wardlight.operators.ages import with_ages
from wardlight.operators.filters import filter_date_range, filter_reportable

# Maps each age band to its count column.
BAND_COUNT_COLUMNS = dict(
    zip(AGE_BANDS, ("children_count", "adults_count", "elders_count"))
)


def age_group_counts(
    encounters: DataFrame,
    start: DateLike,
    end: DateLike,
    as_of: DateLike | None = None,
    formats: Sequence[str] = BIRTH_DATE_FORMATS,
) -> DataFrame:
    """Return one row of encounter counts for children, adults and elders, excluding encounters without an age.

    Birth dates are aggregated first, so each is parsed once rather than once per encounter.
    """
    birth_dates = (
        filter_date_range(encounters, start, end).groupBy("birth_date").count()
    )
    totals = (
        sum_where("count", F.col("age_band") == band).alias(name)
        for band, name in BAND_COUNT_COLUMNS.items()
    )
    return with_ages(birth_dates, as_of, formats).agg(*totals)


def average_age_by_diagnosis(
    encounters: DataFrame,
    start: DateLike,
    end: DateLike,
    as_of: DateLike | None = None,
    formats: Sequence[str] = BIRTH_DATE_FORMATS,
) -> DataFrame:
    """Return the mean age in years, truncated toward zero, for each non-null, non-empty diagnosis."""
    diagnosed = filter_reportable(
        filter_date_range(encounters, start, end), not_empty=["diagnosis"]
    )
    means = (
        with_ages(diagnosed, as_of, formats)
        .groupBy("diagnosis")
        .agg(truncated_mean("age").alias("average_age"))
    )
    return filter_reportable(means, ["average_age"])
