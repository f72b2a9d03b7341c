"""Score doctors by PageRank on the referral graph, with edges from requesting to treating doctors."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import share
from wardlight.plans.joins import lookup_join
from wardlight.plans.scratch import materialize, materialize_with_metrics

_STEPS_PER_PASS = 10

# Extrapolation nearly always helps, but is limited because only plain iteration is guaranteed to converge.
_PASSES_WITH_EXTRAPOLATION = 4


def _propagate_weights(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate each doctor's `weight` along their outgoing edges, keeping the previous two weights."""
    is_self_loop = F.col("doctor_name") == F.col("target")
    return (
        lookup_join(transitions, ranks, ["doctor_name"])
        .groupBy(F.col("target").alias("doctor_name"))
        .agg(
            (1 + F.sum(F.col("weight") * F.col("portion"))).alias("weight"),
            F.max(F.when(is_self_loop, F.col("weight"))).alias("previous"),
            F.max(F.when(is_self_loop, F.col("previous"))).alias("earlier"),
        )
    )


def _compute_pagerank(
    doctors: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve `weight = 1 + inflow` and normalize to sum to 1, giving PageRank with dangling mass spread uniformly.

    If every weight changed by between `min_delta` and `max_delta` in the last step, each score is within a factor of
    (1 - min_delta) / (1 - max_delta) of the true value, so the convergence check guarantees the tolerance. Between
    passes, weights are extrapolated by summing the remaining deltas as a geometric series with the measured `decay`.
    """
    delta = F.col("weight") - F.col("previous")
    prev_delta = F.col("previous") - F.col("earlier")
    metric_exprs = {
        "low": F.min(delta),
        "high": F.max(delta),
        "decay": share(F.sum(delta * prev_delta), F.sum(prev_delta * prev_delta)),
        "total": F.sum("weight"),
    }
    ranks = doctors.select(
        "doctor_name", F.lit(1.0).alias("weight"), F.lit(0.0).alias("previous")
    )
    for pass_number in count(1):
        for _ in range(_STEPS_PER_PASS):
            ranks = _propagate_weights(ranks, transitions)
        ranks, metrics = materialize_with_metrics(ranks, "standing", **metric_exprs)
        min_delta, max_delta, decay, total_weight = (
            metrics[name] or 0.0 for name in metric_exprs
        )
        if max_delta - min_delta <= tolerance * (1 - max_delta):
            return ranks.select(
                "doctor_name", share("weight", F.lit(total_weight)).alias("score")
            )
        if pass_number <= _PASSES_WITH_EXTRAPOLATION:
            decay = min(max(decay, 0.0), damping)
            ranks = ranks.withColumn(
                "weight", F.col("weight") + delta * (decay / (1 - decay))
            )


def referral_rank(
    encounters: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Return each doctor's referrals made and received, and a PageRank `score` within the relative `tolerance`.

    A referral is an encounter whose requester and treating doctor differ. Encounters are scanned once;
    all further work uses the aggregated doctor pairs.
    """
    referral_encounters = encounters.filter(F.col("requester") != F.col("doctor_name"))
    pairs = referral_encounters.select(
        F.col("requester").alias("doctor_name"), F.col("doctor_name").alias("target")
    )
    referrals = materialize(pairs.groupBy("doctor_name", "target").count(), "referrals")

    outgoing_counts = referrals.select(
        "doctor_name",
        F.col("count").alias("referrals_out"),
        F.lit(0).alias("referrals_in"),
    )
    doctors = (
        outgoing_counts.union(referrals.select("target", F.lit(0), "count"))
        .groupBy("doctor_name")
        .agg(*(F.sum(name).alias(name) for name in ("referrals_out", "referrals_in")))
    )
    edge_weight = (damping * F.col("count") / F.col("referrals_out")).alias("portion")
    edges = lookup_join(referrals, doctors, ["doctor_name"]).select(
        "doctor_name", "target", edge_weight
    )
    # Zero-weight self-loops keep a row for every doctor, which avoids a second join in each step.
    transitions = materialize(
        edges.union(doctors.select("doctor_name", "doctor_name", F.lit(0.0))), "flows"
    )
    return doctors.join(
        _compute_pagerank(doctors, transitions, damping, tolerance), "doctor_name"
    )
