"""Market basket analysis of service orders. A basket is the non-empty set of services in one encounter."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arrays import items_after
from wardlight.functions.numbers import sum_where
from wardlight.functions.services import service_set
from wardlight.plans.joins import (
    lookup_join,
    salted_lookup_join,
    get_shuffle_partitions,
)
from wardlight.plans.scratch import materialize, materialize_with_metrics

_LARGE_BASKET_SIZE = 50


def _build_baskets(encounters: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct `services` sets with their `basket_count`, and the total number of non-empty baskets."""
    basket_counts = encounters.groupBy(service_set().alias("services")).agg(
        F.count("*").alias("basket_count")
    )
    non_empty_count = sum_where("basket_count", F.array_size("services") > 0)
    baskets, metrics = materialize_with_metrics(
        basket_counts, "baskets", total=non_empty_count
    )
    return baskets, metrics["total"]


def _prune_infrequent_services(
    baskets: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the baskets with only frequent services, ready for `_extend_itemsets`, and those services' counts.

    An infrequent service cannot be in a frequent itemset, so long free-text lists are pruned before
    candidate generation.
    """
    keyed_baskets = baskets.withColumn(
        "basket", F.unhex(F.sha2(F.to_json("services"), 256))
    )
    items = keyed_baskets.select(
        "basket", "basket_count", F.explode("services").alias("service")
    )
    frequent_services = materialize(
        _count_frequent(items, "service", min_baskets), "frequent_services"
    )
    frequent_items = salted_lookup_join(
        items, frequent_services.select("service"), ["service"], spread_by=["basket"]
    )
    pruned = frequent_items.groupBy("basket", "basket_count").agg(
        F.sort_array(F.collect_list("service")).alias("rest")
    )
    return (
        pruned.select(
            F.array().cast("array<string>").alias("members"), "rest", "basket_count"
        ),
        frequent_services,
    )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Emit one row per extension of `members` with a service from `rest`, the services that sort after them."""
    return baskets.select("*", F.posexplode("rest").alias("index", "service")).select(
        F.concat("members", F.array("service")).alias("members"),
        items_after("rest", F.col("index")).alias("rest"),
        "basket_count",
    )


def _repartition_large_baskets(baskets: DataFrame) -> DataFrame:
    """Repartition rows with a large `rest` array to reduce skew, without shuffling the other rows."""
    is_large = F.array_size("rest") > _LARGE_BASKET_SIZE
    return baskets.filter(~is_large).union(
        baskets.filter(is_large).repartition(
            get_shuffle_partitions(baskets), "members", "rest"
        )
    )


def _count_frequent(df: DataFrame, key: str, min_baskets: int) -> DataFrame:
    counts = df.groupBy(key).agg(F.sum("basket_count").alias("basket_count"))
    return counts.filter(F.col("basket_count") >= min_baskets)


def service_pairs(encounters: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return service pairs that co-occur in at least `min_baskets` baskets, with their `lift`.

    Avoids a self-join on encounters by generating pairs within each basket, after merging identical baskets
    and pruning infrequent services. Pair counting for large baskets is distributed across tasks.
    """
    baskets, total = _build_baskets(encounters)
    pruned, services = _prune_infrequent_services(baskets, min_baskets)
    pairs = _count_frequent(
        _extend_itemsets(_repartition_large_baskets(_extend_itemsets(pruned))),
        "members",
        min_baskets,
    ).select(
        F.col("members")[0].alias("service_a"),
        F.col("members")[1].alias("service_b"),
        F.col("basket_count").alias("together"),
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            services.toDF(f"service_{side}", f"baskets_{side}"),
            [f"service_{side}"],
        )
    return pairs.withColumn(
        "lift",
        F.col("together") * float(total) / F.col("baskets_a") / F.col("baskets_b"),
    )


def frequent_service_sets(
    encounters: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return service itemsets of any size that occur in at least a `min_support` fraction of baskets.

    Each pass extends only the frequent itemsets by one service, as in Apriori. A pass is a plain
    aggregation that can spill to disk, whereas an FP-tree would have to fit in one task's memory.
    """
    baskets, total = _build_baskets(encounters)
    min_baskets = math.ceil(total * min_support)
    baskets, services = _prune_infrequent_services(baskets, min_baskets)
    baskets = _extend_itemsets(baskets)
    levels = [services.select(F.array("service").alias("members"), "basket_count")]
    while True:
        baskets = _extend_itemsets(_repartition_large_baskets(baskets))
        itemsets, metrics = materialize_with_metrics(
            _count_frequent(baskets, "members", min_baskets), "sets", sets=F.count("*")
        )
        levels.append(itemsets)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if metrics["sets"] <= len(levels):
            break
        extendable = baskets.filter(F.array_size("rest") > 0)
        frequent_prefixes = salted_lookup_join(
            extendable, itemsets.select("members"), ["members"], spread_by=["rest"]
        )
        baskets = materialize(frequent_prefixes, "baskets")
    return reduce(DataFrame.union, levels).select(
        F.array_join("members", "|").alias("services"),
        F.array_size("members").alias("set_size"),
        "basket_count",
        (F.col("basket_count") / max(total, 1)).alias("support"),
    )
