"""Recommends services that a patient is likely to need for the first time, based on their peers' history.

Peers are patients with the same signature: the service with the highest TF-IDF weight in their history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.dates import day_or_today, ingest_date
from wardlight.functions.numbers import most_frequent
from wardlight.operators.filters import filter_reportable
from wardlight.operators.services import service_orders
from wardlight.plans.joins import lookup_join, overall, salted_lookup_join
from wardlight.plans.ordering import number_rows, top_per_group
from wardlight.plans.scratch import materialize

# Prior weight, in patients, for smoothing each peer group toward the whole population.
_PRIOR_PATIENTS = 250


def _rank_services(
    histories: DataFrame, patients: DataFrame, services: DataFrame
) -> DataFrame:
    """Rank each signature's services by descending `score`, with a global row number in `position`.

    The population-wide ranking has a null signature and is the fallback for services that no peer received.
    """
    peer_counts = (
        lookup_join(histories, patients, ["patient_id"])
        .groupBy("signature", "service")
        .count()
    )
    service_stats = lookup_join(peer_counts, services, ["service"]).unionByName(
        services, allowMissingColumns=True
    )
    score = F.zeroifnull("count") + _PRIOR_PATIENTS * F.col("prevalence")
    sort_order = [F.asc("signature"), F.desc("score"), F.asc("service")]
    return number_rows(
        service_stats.select("signature", "service", score.alias("score")),
        sort_order,
        "position",
    )


def _select_candidates(
    patients: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Select enough top entries from each patient's peer and population rankings to include `count` new services."""
    bounds = rankings.groupBy("signature").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    patient_signatures = patients.withColumn(
        "signature", F.explode(F.array("signature", F.lit(None)))
    )
    top_positions = F.sequence(
        "first", F.least("last", F.col("first") + F.col("known") + (count - 1))
    )
    with_bounds = salted_lookup_join(
        patient_signatures, bounds, ["signature"], spread_by=["patient_id"]
    )
    positions = with_bounds.select(
        "patient_id", F.explode(top_positions).alias("position")
    )
    candidates = salted_lookup_join(
        positions, rankings, ["position"], spread_by=["patient_id"]
    )
    return candidates.groupBy("patient_id", "service").agg(
        F.max("score").alias("score")
    )


def recommend_services(
    encounters: DataFrame, start: DateLike, count: int = 5
) -> DataFrame:
    """Return the top `count` new services for each patient with history before `start`, with the rank in `place`.

    `ordered_later` indicates whether the patient received the service on or after `start`.
    """
    is_training = ingest_date() < day_or_today(start)
    grouped_orders = service_orders(
        filter_reportable(encounters, ["patient_id"])
    ).groupBy("patient_id", "service")
    order_counts = materialize(
        grouped_orders.agg(F.count_if(is_training).alias("times")), "service_uses"
    )
    histories = order_counts.filter(F.col("times") > 0)

    prevalence = F.col("count") / overall(histories, F.count_distinct("patient_id"))
    patient_counts = histories.groupBy("service").count()
    services = materialize(
        patient_counts.select("service", prevalence.alias("prevalence")), "services"
    )
    signature = most_frequent("service", -F.col("times") * F.log("prevalence"))
    profiles = salted_lookup_join(
        histories, services, ["service"], spread_by=["patient_id"]
    ).groupBy("patient_id")
    patients = materialize(
        profiles.agg(signature.alias("signature"), F.count("*").alias("known")),
        "signatures",
    )

    candidates = _select_candidates(
        patients, _rank_services(histories, patients, services), count
    )
    new_services = candidates.join(
        order_counts, ["patient_id", "service"], "left"
    ).filter(F.zeroifnull("times") == 0)
    top_services = top_per_group(
        new_services, ["patient_id"], [F.desc("score"), F.asc("service")], count
    )
    return top_services.select(
        "patient_id", "place", "service", F.isnotnull("times").alias("ordered_later")
    )
