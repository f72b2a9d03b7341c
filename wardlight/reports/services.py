"""Service order counts for a date range: overall, by room and by gender.

With `count_empty` (the default), encounters with no orders are still counted: as the service '' if their
list is empty, and as one service in their room's total. Otherwise, only actual orders are counted.
"""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.columns import ColumnOrName
from wardlight.functions.services import service_count
from wardlight.operators.filters import filter_date_range, filter_reportable
from wardlight.operators.services import decode_text_encounters, service_orders
from wardlight.plans.joins import get_shuffle_partitions
from wardlight.plans.scratch import materialize

GENDERS = ("female", "male", "other")


def service_counts(
    encounters: DataFrame, start: DateLike, end: DateLike, count_empty: bool = True
) -> DataFrame:
    """Count orders by service, including duplicates within an encounter."""
    orders = service_orders(filter_date_range(encounters, start, end), count_empty)
    return orders.groupBy("service").agg(F.count("*").alias("total"))


def service_counts_from_text(
    text_encounters: DataFrame, start: DateLike, end: DateLike, count_empty: bool = True
) -> DataFrame:
    """Run `service_counts` on a table with only string columns. Service lists are decoded only for rows in range."""
    return service_counts(
        decode_text_encounters(text_encounters), start, end, count_empty
    )


def services_by_room(
    encounters: DataFrame, start: DateLike, end: DateLike, count_empty: bool = True
) -> DataFrame:
    """Count service orders for each reportable room, summing array sizes to avoid an explode."""
    reportable_encounters = filter_reportable(
        filter_date_range(encounters, start, end), ["room"]
    )
    order_count = F.greatest(service_count(), F.lit(int(count_empty)))
    return reportable_encounters.groupBy("room").agg(
        F.sum(order_count).alias("total_service")
    )


def _get_orders_with_gender(
    encounters: DataFrame, start: DateLike, end: DateLike, count_empty: bool
) -> DataFrame:
    return service_orders(
        filter_reportable(filter_date_range(encounters, start, end), ["gender"]),
        count_empty,
    )


def _collect_genders(df: DataFrame) -> list[str]:
    """Collect the sorted distinct genders. Like `pivot`, fail if there are more than `spark.sql.pivotMaxValues`."""
    config_key = "spark.sql.pivotMaxValues"
    max_values = int(df.sparkSession.conf.get(config_key))
    genders = sorted(
        row.gender for row in df.select("gender").distinct().take(max_values + 1)
    )
    if len(genders) > max_values:
        raise ValueError(
            f"there are more than {max_values} different genders; name those wanted or raise {config_key}"
        )
    return genders


def _make_unique_column_names(genders: Sequence[str]) -> list[str]:
    """Return a unique column name per gender. Spark is case-insensitive, so collisions get a suffix, as in `male_2`."""
    names, used_names = [], {"service"}
    for gender in genders:
        candidates = chain([gender], (f"{gender}_{suffix}" for suffix in count(2)))
        names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(names[-1].lower())
    return names


def service_by_gender(
    encounters: DataFrame,
    start: DateLike,
    end: DateLike,
    genders: Sequence[str] | None = None,
    count_empty: bool = True,
) -> DataFrame:
    """Count orders by service, with one zero-filled column per gender. Rows without a gender are excluded.

    If `genders` is omitted, an extra job collects the distinct values. `service_by_every_gender` supports
    any number of genders.
    """
    orders = _get_orders_with_gender(encounters, start, end, count_empty)
    genders = _collect_genders(orders) if genders is None else genders
    names = _make_unique_column_names(genders)
    agg_exprs = [
        F.count_if(F.col("gender") == gender).alias(name)
        for gender, name in zip(genders, names)
    ]
    return (
        orders.groupBy("service").agg(*agg_exprs)
        if agg_exprs
        else orders.select("service").distinct()
    )


def zero_fill_totals(totals: ColumnOrName, genders: ColumnOrName) -> Column:
    """Map each of `genders`, in order, to its value in the `totals` map, defaulting to 0."""
    zeros = F.map_from_arrays(genders, F.array_repeat(F.lit(0), F.size(genders)))
    return F.map_zip_with(zeros, totals, lambda _, zero, total: F.coalesce(total, zero))


def gender_crosstab(counts: DataFrame, *keys: str) -> DataFrame:
    """Pivot a `count` per service and gender into `totals`, a zero-filled map of the genders in each `keys` group.

    Each group's services are hashed into buckets (`slice`), and the group's gender list is joined to each bucket.
    """
    num_buckets = get_shuffle_partitions(counts)
    bucketed = materialize(counts, "service_genders").withColumn(
        "slice", F.pmod(F.xxhash64("service"), F.lit(num_buckets))
    )
    genders_df = bucketed.groupBy(*keys).agg(
        F.sort_array(F.collect_set("gender")).alias("genders"),
        F.explode(F.collect_set("slice")).alias("slice"),
    )
    count_map = F.map_from_entries(F.collect_list(F.struct("gender", "count")))
    by_service = (
        bucketed.repartition(num_buckets, *keys, "slice")
        .groupBy(*keys, "slice", "service")
        .agg(count_map.alias("seen"))
    )
    totals = zero_fill_totals("seen", "genders")
    return by_service.join(genders_df.hint("merge"), [*keys, "slice"]).select(
        *keys, "service", totals.alias("totals")
    )


def service_by_every_gender(
    encounters: DataFrame, start: DateLike, end: DateLike, count_empty: bool = True
) -> DataFrame:
    """Return each service's order counts as `totals`, a zero-filled map keyed by every gender in the data.

    Unlike column names, map keys can distinguish 'male' from 'Male' and can be the empty string.
    """
    return gender_crosstab(
        _get_orders_with_gender(encounters, start, end, count_empty)
        .groupBy("service", "gender")
        .count()
    )
