"""Group doctors into informal care teams using community detection on shared patients.

A patient with n doctors adds an edge of weight 1 / (n - 1) between each pair of them, so one high-degree patient id
cannot dominate. The pairs are never materialized: team labels are counted per patient and joined back to the
doctors, who move to the team with the largest modularity gain. Most iterations move few doctors, in which case
only their patients are recounted.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import share, sum_where
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import (
    fan_out,
    lookup_join,
    salted_lookup_join,
    get_shuffle_partitions,
    with_group_values,
)
from wardlight.plans.ordering import ascending, number_rows, top_per_group
from wardlight.plans.scratch import materialize, materialize_with_metrics
from wardlight.schema import WALK_IN_PATIENT

# Apply only this fraction of moves to a smaller team per iteration; otherwise two doctors could swap teams forever.
_DOWNWARD_SHARE = 0.5
# Maximum candidate teams per patient while teams are still small. The final iterations consider all teams.
_INITIAL_CANDIDATE_TEAMS = 8
_ROUNDING_TOLERANCE = 1e-6
# Patients with more doctors than this are treated as skewed keys and spread across tasks.
_BUSY_DOCTORS = 1000
# If moving doctors hold more than this fraction of doctor-patient edges, a full recount is cheaper than an incremental one.
_RECOUNT_SHARE = 0.05
_MEMBER_COLUMNS = ("doctor", "doctor_name", "strength")


class _TeamState(NamedTuple):
    """Search state: each doctor's `team` and `best` team, the scaled modularity, and the doctor with the largest gain.

    `pulls` holds the total edge weight between each doctor and each of their candidate teams.
    """

    members: DataFrame
    pulls: DataFrame
    quality: float
    keenest: int | None


def _find_shared_patients(encounters: DataFrame, placeholder_id: str) -> DataFrame:
    """Return doctor-patient edges for shared patients, with a numeric `patient` key and `others`, the count of other doctors."""
    edges = (
        encounters.filter(F.col("patient_id") != placeholder_id)
        .select("patient_id", "doctor_name")
        .distinct()
    )
    edges = materialize(edges, "care")
    shared_patients = (
        edges.groupBy("patient_id")
        .agg((F.count("*") - 1).alias("others"))
        .filter(F.col("others") > 0)
    )
    patients = materialize(
        shared_patients.withColumn("patient", F.monotonically_increasing_id()),
        "patients",
    )
    return materialize(
        lookup_join(edges, patients, ["patient_id"]).drop("patient_id"), "shared_care"
    )


def _compute_ties(
    edges: DataFrame, labels: DataFrame, max_candidates: int | None, has_skew: bool
) -> DataFrame:
    """Compute per-patient edge weights (`pull`) from each doctor to their own team and the patient's top teams.

    `max_candidates` limits the top teams per patient; None includes all. `labels` assigns each doctor a `team`
    per `sign`. Weights are computed separately for each sign and multiplied by it.
    """
    keys = ["patient", "sign"]
    order = [F.desc("count"), F.col("option")]
    is_own_team = F.col("option") == F.col("team")
    labelled_edges = lookup_join(edges, labels, ["doctor"])
    is_skewed = F.col("others") >= _BUSY_DOCTORS

    def count_by_team(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, F.col("team").alias("option")).count()

    regular_edges = labelled_edges.filter(~is_skewed).repartition(
        get_shuffle_partitions(edges), *keys
    )
    team_counts = count_by_team(regular_edges)
    if max_candidates:
        team_counts = team_counts.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    candidates = regular_edges.join(team_counts.hint("merge"), keys)
    if max_candidates:
        candidates = candidates.filter(
            is_own_team | (F.col("place") <= max_candidates)
        ).drop("place")
    if has_skew:
        skewed_edges = materialize(labelled_edges.filter(is_skewed), "busy_care")
        skewed_counts = materialize(count_by_team(skewed_edges), "patient_teams")
        top_teams = (
            top_per_group(skewed_counts, keys, order, max_candidates).drop("place")
            if max_candidates
            else skewed_counts
        )
        own_teams = salted_lookup_join(
            skewed_edges.withColumn("option", F.col("team")),
            skewed_counts,
            [*keys, "option"],
            ["doctor"],
        )
        other_teams = fan_out(
            skewed_edges, top_teams, keys, spread_by=["doctor", "patient"]
        ).filter(~is_own_team)
        candidates = candidates.unionByName(own_teams).unionByName(other_teams)
    weight = (
        F.col("sign") * (F.col("count") - is_own_team.cast("int")) / F.col("others")
    )
    return candidates.select(
        "doctor",
        "option",
        weight.alias("pull"),
        F.col("sign").cast("bigint").alias("voices"),
    )


def _compute_tie_deltas(
    edges: DataFrame,
    members: DataFrame,
    should_move: Column,
    max_candidates: int | None,
    has_skew: bool,
) -> DataFrame:
    """Return the negated old weights and the new weights, only for patients of doctors who change teams."""
    affected_patients = (
        edges.join(members.filter(should_move).select("doctor"), "doctor", "left_semi")
        .select("patient")
        .distinct()
    )
    affected_edges = materialize(
        edges.join(materialize(affected_patients, "touched"), "patient", "left_semi"),
        "affected",
    )
    signed_members = members.withColumn("sign", F.explode(F.lit([-1, 1])))
    team = (
        F.when(should_move & (F.col("sign") > 0), F.col("best"))
        .otherwise(F.col("team"))
        .alias("team")
    )
    return _compute_ties(
        affected_edges,
        signed_members.select("doctor", team, "sign"),
        max_candidates,
        has_skew,
    )


def _evaluate_moves(
    weights: DataFrame, members: DataFrame, penalty: float
) -> _TeamState:
    """Score each doctor's candidate teams by modularity gain and select the best one."""
    team_weights = weights.groupBy("doctor", "option").agg(
        F.sum("pull").alias("pull"), F.sum("voices").alias("voices")
    )
    team_weights = materialize(team_weights.filter(F.col("voices") > 0), "pulls")
    candidates = lookup_join(team_weights, members, ["doctor"])
    is_own_team = F.col("option") == F.col("team")

    volumes = members.groupBy(F.col("team").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    volume_excluding_self = F.col("volume") - F.when(
        is_own_team, F.col("strength")
    ).otherwise(0)
    gain = F.col("pull") - penalty * F.col("strength") * volume_excluding_self
    size_key = F.struct("volume", "option")
    best_team = F.max(F.struct(F.round(gain, 9), size_key.alias("sized")))["sized"]
    best_moves = (
        lookup_join(candidates, volumes, ["option"])
        .groupBy(*_MEMBER_COLUMNS, "team")
        .agg(
            best_team["option"].alias("best"),
            (best_team > F.max(F.when(is_own_team, size_key))).alias("is_upward"),
            F.round(F.max(gain) - sum_where(gain, is_own_team), 9).alias("rise"),
            sum_where(gain, is_own_team).alias("gain"),
        )
    )
    max_gain_doctor = F.max(
        F.when(F.col("rise") > _ROUNDING_TOLERANCE, F.struct("rise", "doctor"))
    )["doctor"]
    best_moves, metrics = materialize_with_metrics(
        best_moves, "teams", quality=F.sum("gain"), keenest=max_gain_doctor
    )
    return _TeamState(best_moves, team_weights, metrics["quality"], metrics["keenest"])


def find_teams(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a numeric `team` to each doctor with shared patients, such that no single move improves modularity.

    A batch of simultaneous moves is accepted only if it improves modularity; otherwise the move rate is halved. The
    doctor with the largest gain always moves, and that move alone is a guaranteed improvement, so the search
    terminates. Moves are sampled by hash, so results are deterministic.
    """
    doctors = edges.groupBy("doctor_name").agg(F.count("*").alias("strength"))
    singletons = number_rows(doctors, ascending(["doctor_name"]), "doctor").withColumn(
        "team", F.col("doctor")
    )
    members, member_metrics = materialize_with_metrics(
        singletons, "teams", total=F.sum("strength")
    )
    indexed_edges = lookup_join(
        edges, members.select("doctor_name", "doctor"), ["doctor_name"]
    ).drop("doctor_name")
    edges, edge_metrics = materialize_with_metrics(
        indexed_edges, "numbered_care", others=F.max("others")
    )
    total_strength = member_metrics["total"] or 1
    has_skew = (edge_metrics["others"] or 0) >= _BUSY_DOCTORS
    penalty = resolution / total_strength
    iteration_counter = count()

    def compute_all_weights(
        assignments: DataFrame, max_candidates: int | None
    ) -> DataFrame:
        return _compute_ties(
            edges,
            assignments.select("doctor", "team", F.lit(1).alias("sign")),
            max_candidates,
            has_skew,
        )

    for max_candidates in (_INITIAL_CANDIDATE_TEAMS, None):
        state = _evaluate_moves(
            compute_all_weights(members, max_candidates),
            members.select(*_MEMBER_COLUMNS, "team"),
            penalty,
        )
        move_rate = 1.0
        while state.keenest is not None:
            move_probability = move_rate * F.when(F.col("is_upward"), 1).otherwise(
                _DOWNWARD_SHARE
            )
            is_sampled = (
                F.xxhash64("doctor_name", F.lit(next(iteration_counter))) / 2.0**64
                + 0.5
                < move_probability
            )
            should_move = (is_sampled & (F.col("rise") > _ROUNDING_TOLERANCE)) | (
                F.col("doctor") == state.keenest
            )
            new_team = (
                F.when(should_move, F.col("best"))
                .otherwise(F.col("team"))
                .alias("team")
            )
            trial_members = state.members.select(*_MEMBER_COLUMNS, new_team)
            move_count, moved_strength = (
                state.members.filter(should_move)
                .agg(F.count("*"), F.sum("strength"))
                .first()
            )
            if moved_strength > _RECOUNT_SHARE * total_strength:
                weights = compute_all_weights(trial_members, max_candidates)
            else:
                weights = state.pulls.unionByName(
                    _compute_tie_deltas(
                        edges, state.members, should_move, max_candidates, has_skew
                    )
                )
            trial_state = _evaluate_moves(weights, trial_members, penalty)
            if (
                trial_state.quality > state.quality + _ROUNDING_TOLERANCE
                or move_count == 1
            ):
                state = trial_state
                move_rate = min(1.0, 2 * move_rate)
            else:
                move_rate /= 2
        members = state.members
    # Recompute in full so that rounding errors from incremental updates do not affect the result.
    weights = compute_all_weights(members, 1).groupBy(
        "doctor", F.col("option").alias("team")
    )
    return members.join(weights.agg(F.sum("pull").alias("inside")), ["doctor", "team"])


def care_team_communities(
    encounters: DataFrame,
    resolution: float = 1.0,
    placeholder_id: str = WALK_IN_PATIENT,
) -> DataFrame:
    """Return one row per doctor with their `team`, named after the member whose name sorts first, and its size.

    `shared_patients` counts the doctor's patients who also have other doctors, and `team_share` is the fraction of the
    doctor's edge weight that falls within the team. A doctor with no shared patients forms a singleton team. A higher
    `resolution` gives smaller teams.
    """
    valid_encounters = filter_reportable(encounters, not_empty=["doctor_name"])
    members = find_teams(
        _find_shared_patients(valid_encounters, placeholder_id), resolution
    )
    doctors = (
        valid_encounters.select("doctor_name")
        .distinct()
        .join(members, "doctor_name", "left")
    )
    label = F.struct(
        "team", F.when(F.isnull("team"), F.col("doctor_name")).alias("alone")
    )
    labelled_doctors = materialize(
        doctors.withColumn("label", label).drop("team"), "doctors"
    )
    return with_group_values(
        labelled_doctors, ["label"], team=F.min("doctor_name"), team_size=F.count("*")
    ).select(
        "doctor_name",
        "team",
        "team_size",
        F.zeroifnull("strength").alias("shared_patients"),
        share("inside", "strength").alias("team_share"),
    )
