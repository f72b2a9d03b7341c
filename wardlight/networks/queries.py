"""Entry points for running the network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.networks import contacts, duplicates, identities, referrals, teams
from wardlight.presets import TRACED_DIAGNOSIS
from wardlight.sources.datasets import load


def duplicate_patient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of patient ids with the same birth date and identical or nearly identical names."""
    return duplicates.duplicate_patient_candidates(load(spark, data_dir, "encounters"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patient id to a person using shared insurance cards."""
    return identities.patient_identity_clusters(load(spark, data_dir, "encounters"))


def referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's PageRank in the referral network."""
    return referrals.referral_rank(load(spark, data_dir, "encounters"))


def contact_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace contacts up to three hops from patients with the preset diagnosis."""
    return contacts.contact_trace(load(spark, data_dir, "encounters"), TRACED_DIAGNOSIS)


def care_team_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's informal care team."""
    return teams.care_team_communities(load(spark, data_dir, "encounters"))
