"""Parsing of free-text birth dates and calculation of ages and age bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.columns import ColumnOrName, as_column
from wardlight.functions.dates import DAY_MONTH_YEAR, day_or_today, parse_date_strict

# Inclusive lower bounds for the adult band, the elder band and ages rejected as implausible.
ADULT_AGE = 18
ELDER_AGE = 60
AGE_LIMIT = 200

AGE_BANDS = ("child", "adult", "elder")
BIRTH_DATE_FORMATS = (DAY_MONTH_YEAR,)
MAX_YEAR = 9999

# Minimum stated age when there is no single as-of date. Relative to 2024, it implies a birth in MAX_YEAR.
MIN_STATED_AGE = -7975


def parse_int(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as an int. Return null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("int"))


def normalize_birth_date(
    text: ColumnOrName,
    as_of: Column | DateLike | None = None,
    formats: Sequence[str] = BIRTH_DATE_FORMATS,
) -> Column:
    """Parse a free-text birth date, returning null if it is invalid.

    A number below 200 is treated as an age on `as_of` (today by default), and any other number as 1 January
    of that year. Other text must match one of `formats`; add `ISO_DATE` to also accept ISO dates.
    """
    as_of_date = day_or_today(as_of)
    number = parse_int(text)
    from_age = F.when(
        number.between(F.year(as_of_date) - MAX_YEAR, F.year(as_of_date) - 1),
        F.add_months(as_of_date, number * -12),
    )
    from_year = F.when(number <= MAX_YEAR, F.make_date(number, F.lit(1), F.lit(1)))
    from_number = F.when(number < AGE_LIMIT, from_age).otherwise(from_year)
    return F.coalesce(
        *(parse_date_strict(text, date_format) for date_format in formats), from_number
    )


def month_day_key(day: ColumnOrName) -> Column:
    """Encode the month and day as a year-independent sort key, such as 229 for 29 February."""
    return F.month(day) * 100 + F.dayofmonth(day)


def age_years(
    birth_date: ColumnOrName, as_of: Column | DateLike | None = None
) -> Column:
    """Return the age in completed years on `as_of`: negative for a future birth date, null if 200 or more.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    as_of_date = day_or_today(as_of)
    age = (
        F.year(as_of_date)
        - F.year(birth_date)
        - (month_day_key(birth_date) > month_day_key(as_of_date)).cast("int")
    )
    return F.when(age < AGE_LIMIT, age)


def date_at_age(birth_date: ColumnOrName, age: int) -> Column:
    """Return the first date on which `age_years` reaches `age`."""
    month_start = F.make_date(F.year(birth_date) + age, F.month(birth_date), F.lit(1))
    return F.date_add(month_start, F.dayofmonth(birth_date) - 1)


def age_band(age: ColumnOrName) -> Column:
    """Classify an age as 'child' (under 18), 'adult' (18 to 59) or 'elder' (60 and over). Null stays null."""
    age = as_column(age)
    child, adult, elder = AGE_BANDS
    return (
        F.when(age < ADULT_AGE, child)
        .when(age < ELDER_AGE, adult)
        .when(age >= ELDER_AGE, elder)
    )
