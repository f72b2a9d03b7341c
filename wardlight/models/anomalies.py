"""Ranks encounters for billing review by how far their service orders exceed those of similar cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.arrays import non_null_values, run_length_encode
from wardlight.functions.dates import ingest_date
from wardlight.functions.numbers import most_frequent
from wardlight.functions.text import null_if_empty
from wardlight.operators.ages import with_ages
from wardlight.operators.services import service_orders
from wardlight.plans.joins import (
    lookup_join,
    overall,
    salted_lookup_join,
    with_group_values,
)
from wardlight.plans.ordering import ascending, number_rows
from wardlight.plans.scratch import materialize
from wardlight.schema import VISIT_KEY

_PEER_GROUP_COLUMNS = ["diagnosis", "age_band", "gender"]
_DESCRIPTIVE_COLUMNS = [
    *VISIT_KEY,
    "ingest_date",
    "hospital_name",
    "doctor_name",
    *_PEER_GROUP_COLUMNS,
]

# Prior weight, in encounters, for smoothing a group's rate toward that of its parent group.
_PRIOR_CASES = 20


def _compute_order_baselines(cases: DataFrame) -> DataFrame:
    """For each peer group and service, count orders and cases at the peer group, diagnosis and global levels."""
    counts = (
        service_orders(cases)
        .groupBy(*_PEER_GROUP_COLUMNS, "service")
        .agg(F.count("*").alias("peer_orders"))
    )
    orders = materialize(counts, "orders")
    service_totals = orders.groupBy("service").agg(
        F.sum("peer_orders").alias("all_orders")
    )
    orders = with_group_values(
        orders, ["diagnosis", "service"], diagnosis_orders=F.sum("peer_orders")
    )
    group_sizes = cases.groupBy(*_PEER_GROUP_COLUMNS).agg(
        F.count("*").alias("peer_cases")
    )
    group_sizes = with_group_values(
        group_sizes, ["diagnosis"], diagnosis_cases=F.sum("peer_cases")
    )
    baselines = lookup_join(
        lookup_join(orders, service_totals, ["service"]),
        group_sizes,
        _PEER_GROUP_COLUMNS,
    )
    return materialize(
        baselines.withColumn("all_cases", overall(cases, F.count("*"))), "usual_orders"
    )


def _log_likelihood_ratio() -> Column:
    """Return the Poisson log-likelihood ratio of a service's order count (`times`) against a leave-one-out estimate."""
    observed = F.col("times")
    expected = (F.col("all_orders") - observed + 0.5) / F.col("all_cases")
    for group in ("diagnosis", "peer"):
        smoothed_orders = F.col(f"{group}_orders") - observed + _PRIOR_CASES * expected
        expected = smoothed_orders / (F.col(f"{group}_cases") - 1 + _PRIOR_CASES)
    expected = F.least(expected, observed)
    return observed * F.log(observed / expected) - observed + expected


def _with_anomaly_score(raw_scores: DataFrame) -> DataFrame:
    """Add `score`: the excess of `surprise` over the diagnosis baseline, a log-scale mean that is robust to outliers.

    Blank and rare diagnoses have unreliable expected counts, so all their encounters look anomalous. They share
    one pooled baseline to keep them from dominating the ranking.
    """
    cohorts = raw_scores.withColumn(
        "kind",
        F.when(F.col("diagnosis_cases") >= _PRIOR_CASES, null_if_empty("diagnosis")),
    )
    baselines = cohorts.groupBy("kind").agg(
        F.expm1(F.avg(F.log1p("surprise"))).alias("typical")
    )
    joined = salted_lookup_join(
        cohorts, materialize(baselines, "typical"), ["kind"], spread_by=["case_no"]
    )
    return joined.withColumn(
        "score",
        F.round(F.greatest(F.col("surprise") - F.col("typical"), F.lit(0.0)), 6),
    )


def unusual_encounters(
    encounters: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Rank distinct encounters with at least one service by descending anomaly score, with the rank in `place`.

    A service's expected order count is estimated from other encounters with the same diagnosis, age band and
    gender, smoothed toward the diagnosis rate and then the global rate. Each service ordered more than expected
    raises `score`, which detects both services atypical for the diagnosis and routine services billed many
    times; 0 means no anomaly. `strangest_service` is the largest contributor to the score.
    """
    sorted_services = F.sort_array(non_null_values("services")).alias("services")
    deduplicated = (
        with_ages(encounters, as_of)
        .select("*", ingest_date())
        .select(*_DESCRIPTIVE_COLUMNS, sorted_services)
        .distinct()
    )
    cases = materialize(
        deduplicated.withColumn("case_no", F.monotonically_increasing_id()), "cases"
    )

    orders = cases.select(
        "case_no",
        *_PEER_GROUP_COLUMNS,
        F.inline(run_length_encode("services")).alias("service", "times"),
    )
    joined = salted_lookup_join(
        orders,
        _compute_order_baselines(cases),
        [*_PEER_GROUP_COLUMNS, "service"],
        spread_by=["case_no"],
    )
    raw_scores = (
        joined.withColumn("surprise", _log_likelihood_ratio())
        .groupBy("case_no", "diagnosis", "diagnosis_cases")
        .agg(
            F.sum("times").alias("service_count"),
            most_frequent("service", "surprise").alias("strangest_service"),
            F.sum("surprise").alias("surprise"),
        )
    )
    scores = _with_anomaly_score(materialize(raw_scores, "surprises")).drop("diagnosis")
    scored = cases.join(scores, "case_no").select(
        *_DESCRIPTIVE_COLUMNS, "service_count", "strangest_service", "score"
    )
    return number_rows(
        scored, [F.desc("score"), *ascending(scored.columns)], "place"
    ).select("place", *scored.columns)
