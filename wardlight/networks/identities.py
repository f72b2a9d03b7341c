"""Resolve patient identities by clustering ids that share insurance cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.text import null_if_empty
from wardlight.networks.components import connected_components
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import salted_lookup_join, with_group_minimum
from wardlight.plans.scratch import materialize


def patient_identity_clusters(encounters: DataFrame) -> DataFrame:
    """Map each patient id to a `person_id`, the lowest id transitively connected to it by shared cards.

    Each cardholder is linked only to the card's lowest patient id, which gives the same components as linking all pairs.
    """
    cards = filter_reportable(encounters, ["patient_id"]).select(
        "patient_id", null_if_empty("subscriber_id").alias("card")
    )
    patient_cards = materialize(cards.distinct(), "holdings")
    edges = with_group_minimum(
        filter_reportable(patient_cards, ["card"]),
        ["card"],
        "patient_id",
        "first_holder",
    )
    roots = connected_components(edges.select("patient_id", "first_holder")).toDF(
        "patient_id", "root"
    )

    # Attribute each card to its lowest patient id so that summing over a person's ids does not double count.
    card_owners = (
        filter_reportable(patient_cards, ["card"])
        .groupBy("card")
        .agg(F.min("patient_id").alias("patient_id"))
    )
    ids = patient_cards.select("patient_id").unionByName(
        card_owners, allowMissingColumns=True
    )
    card_counts = (
        ids.groupBy("patient_id")
        .agg(F.count("card").alias("cards"))
        .join(roots, "patient_id", "left")
    )
    person_id = F.coalesce("root", "patient_id").alias("person_id")
    members = materialize(
        card_counts.select("patient_id", person_id, "cards"), "members"
    )
    person_totals = members.groupBy("person_id").agg(
        F.count("*").alias("id_count"), F.sum("cards").alias("card_count")
    )
    return salted_lookup_join(
        members.drop("cards"), person_totals, ["person_id"], spread_by=["patient_id"]
    )
