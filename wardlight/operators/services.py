"""Explode, parse and format service lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arrays import non_null_values
from wardlight.functions.services import parse_service_list, services_as_text
from wardlight.schema import DATE_COLUMNS


def _with_empty_service_placeholder(encounters: DataFrame) -> DataFrame:
    """Replace `services` arrays that are empty or contain only nulls with ['']."""
    has_no_services = F.col("services").isNotNull() & F.array_max("services").isNull()
    filled_services = F.when(has_no_services, F.array(F.lit(""))).otherwise(
        F.col("services")
    )
    return encounters.withColumn("services", filled_services)


def explode_services(encounters: DataFrame, count_empty: bool = True) -> DataFrame:
    """Explode `services` into one row per non-null `service`, with a 1-based `service_no`.

    With `count_empty`, every encounter keeps a row: an empty or all-null array yields the service '',
    and a null array yields nulls.
    """
    df = _with_empty_service_placeholder(encounters) if count_empty else encounters
    explode = F.posexplode_outer if count_empty else F.posexplode
    exploded = df.select(
        "*", explode(non_null_values("services")).alias("service_no", "service")
    )
    return exploded.withColumn("service_no", F.col("service_no") + 1).drop("services")


def service_orders(encounters: DataFrame, count_empty: bool = False) -> DataFrame:
    """Return one row per non-null `service` ordered. Cheaper than `explode_services`, which also numbers them."""
    df = _with_empty_service_placeholder(encounters) if count_empty else encounters
    orders = df.withColumn("service", F.explode_outer("services")).drop("services")
    return orders.filter(F.col("service").isNotNull())


def decode_text_encounters(text_encounters: DataFrame) -> DataFrame:
    """Parse `services` into an array and cast the date columns to integers for rows from a text-only table."""
    date_parts = {part: F.col(part).cast("int") for part in DATE_COLUMNS}
    return text_encounters.withColumns(
        {"services": parse_service_list("services"), **date_parts}
    )


def with_services_as_text(encounters: DataFrame) -> DataFrame:
    """Join each `services` array into a single string, for outputs that only support scalar values."""
    return encounters.withColumn("services", services_as_text())
