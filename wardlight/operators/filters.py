"""Row filters shared by the reports."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike, validate_date_range
from wardlight.functions.dates import day_or_today, ingest_date, is_ingested_on


def filter_date_range(
    encounters: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Keep rows ingested from `start` to `end` inclusive, using partition pruning.

    Raises ValueError for a missing, malformed or reversed range. The separate year predicate is
    simple enough to push down to a metastore or evaluate against Parquet statistics.
    """
    start_date, end_date = validate_date_range(start, end)
    in_year_range = F.col("year").cast("int").between(start_date.year, end_date.year)
    return encounters.filter(
        in_year_range
        & ingest_date().between(day_or_today(start_date), day_or_today(end_date))
    )


def filter_days(encounters: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep rows ingested on the given days, using partition pruning."""
    return encounters.filter(is_ingested_on(days))


def filter_reportable(
    df: DataFrame, not_null: Sequence[str] = (), not_empty: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null in a `not_null` column, or with null or '' in a `not_empty` column."""
    for name in not_null:
        df = df.filter(F.col(name).isNotNull())
    for name in not_empty:
        df = df.filter(F.col(name) != "")
    return df
