"""Validation of date arguments, run before a job starts."""

import re
from datetime import date, datetime

DateLike = date | str

_YEAR_MONTH_DAY = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def validate_date(value: DateLike | None, label: str = "date") -> date:
    """Return `value` as a date. Text must be a real year-month-day date; padding is optional."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if value is None:
        raise ValueError(f"the {label} is missing")
    match = _YEAR_MONTH_DAY.fullmatch(str(value))
    if match is None:
        raise ValueError(f"the {label} {value!r} is not written as year-month-day")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"the {label} {value!r} is not a real date") from error


def validate_date_range(
    start: DateLike | None, end: DateLike | None
) -> tuple[date, date]:
    """Return the start and end dates, or raise ValueError if the range is missing, malformed or reversed."""
    start_date = validate_date(start, "start date")
    end_date = validate_date(end, "end date")
    if end_date < start_date:
        raise ValueError(
            f"the end date {end_date} is before the start date {start_date}"
        )
    return start_date, end_date
