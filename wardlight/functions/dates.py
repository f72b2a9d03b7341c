"""Column expressions for ingest dates, UTC dates and strict parsing of manually entered dates."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.arguments import DateLike, validate_date
from wardlight.functions.columns import ColumnOrName, as_column
from wardlight.schema import DATE_COLUMNS

SECONDS_PER_HOUR = 3_600
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

DAY_MONTH_YEAR = "d-M-yyyy"
YEAR_MONTH_DAY = "yyyy-M-d"
ISO_DATE = "yyyy-MM-dd"

# Regex for each supported date format token.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def ingest_date() -> Column:
    """Build `ingest_date` from the `year`, `month` and `day` columns, which may be numbers or numeric strings."""
    return F.make_date(*(F.col(name).cast("int") for name in DATE_COLUMNS)).alias(
        "ingest_date"
    )


def is_ingested_on(days: Collection[date]) -> Column:
    """Return whether a row's ingest date is in `days`."""
    iso_dates = F.split(F.lit(",".join(day.isoformat() for day in days)), ",")
    return F.array_contains(iso_dates, ingest_date().cast("string"))


def month_start() -> Column:
    """Return the first day of a row's ingest month, aliased as `month_start`."""
    return F.make_date("year", "month", F.lit(1)).alias("month_start")


def day_or_today(day: Column | DateLike | None) -> Column:
    """Return a Column unchanged, a date as a literal, or the current date if `day` is None."""
    if isinstance(day, Column):
        return day
    return (
        F.current_date()
        if day is None
        else F.lit(validate_date(day).isoformat()).cast("date")
    )


def period_index(timestamp: ColumnOrName, hours: int) -> Column:
    """Return the number of whole `hours`-hour periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / (hours * SECONDS_PER_HOUR)).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(period_index(timestamp, 24))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds between two timestamps, unaffected by daylight saving transitions."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_date_strict(text: ColumnOrName, date_format: str) -> Column:
    """Parse a valid date in years 1 to 9999 that exactly matches `date_format`. Return null for anything else.

    The format must join `yyyy`, `M` or `MM`, and `d` or `dd` with one separator. Unlike `to_date`, this
    rejects signs, extra digits and surrounding spaces, and does not depend on session configuration.
    """
    separator = date_format.strip("yMd")[:1]
    tokens = date_format.split(separator) if separator else []
    if not set(tokens) <= _FORMAT_TOKEN_PATTERNS.keys() or sorted(
        token[0] for token in tokens
    ) != ["M", "d", "y"]:
        raise ValueError(
            f"the date layout {date_format!r} must join yyyy, M or MM, and d or dd with one separator"
        )
    pattern = (
        r"\A"
        + re.escape(separator).join(_FORMAT_TOKEN_PATTERNS[token] for token in tokens)
        + r"\z"
    )
    parts = {
        token[0]: F.substring_index(
            F.substring_index(text, separator, position), separator, -1
        )
        for position, token in enumerate(tokens, 1)
    }
    reordered = F.concat_ws("-", parts["y"], parts["M"], parts["d"])
    return F.when(as_column(text).rlike(pattern), reordered.try_cast("date"))
