"""Find likely duplicate patient ids by exact birth date and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arrays import non_null_values
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import fan_out, lookup_join
from wardlight.plans.projections import with_computed
from wardlight.plans.scratch import materialize
from wardlight.schema import WALK_IN_PATIENT


def _hash_deletion_variants(spellings: DataFrame) -> DataFrame:
    """Hash each name and its single-character deletions with the birth date, deleting once per run of equal characters."""
    with_chars = with_computed(spellings, "letters", F.split("name", ""))
    run_ends = F.transform(
        "letters",
        lambda char, i: F.when(~char.eqNullSafe(F.get("letters", i + 1)), i + 1),
    )
    deletions = with_chars.withColumn(
        "gap", F.explode(F.array_append(non_null_values(run_ends), 0))
    )
    variant = F.concat(
        F.left("name", F.col("gap") - 1), F.substr("name", F.col("gap") + 1)
    )
    return deletions.select(
        F.xxhash64("birth_date", variant).alias("variant"), "spelling"
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return pairs of spellings with the same birth date and names at edit distance 1.

    Such names share a deletion variant. Blocking on it compares only near matches, however common the birth date is.
    """
    left, right = (
        _hash_deletion_variants(spellings).toDF("variant", f"spelling_{side}")
        for side in "ab"
    )
    # Spark's size estimate ignores the explode, so without the hint it might broadcast the variant index.
    candidates = left.join(right.hint("merge"), "variant").filter(
        F.col("spelling_a") < F.col("spelling_b")
    )
    pairs = candidates.select("spelling_a", "spelling_b").distinct()
    for side in "ab":
        spelling_lookup = spellings.select(
            "spelling", F.struct("birth_date", "name")
        ).toDF(f"spelling_{side}", side)
        pairs = lookup_join(pairs, spelling_lookup, [f"spelling_{side}"])
    is_match = (F.col("a.birth_date") == F.col("b.birth_date")) & (
        F.levenshtein("a.name", "b.name", 1) == 1
    )
    return pairs.filter(is_match).select("spelling_a", "spelling_b")


def duplicate_patient_candidates(
    encounters: DataFrame, placeholder_id: str = WALK_IN_PATIENT
) -> DataFrame:
    """Return all id pairs with the same birth date string and lowercased names within edit distance 1.

    Hashes only generate candidates, which are verified against the strings, so there are no missed or spurious pairs.
    Each spelling pair is compared once, and the id pairs for a common spelling are generated across many tasks.
    """
    valid_encounters = filter_reportable(
        encounters, not_empty=["patient_name", "birth_date"]
    )
    patient_records = valid_encounters.filter(
        F.col("patient_id") != placeholder_id
    ).select("patient_id", "birth_date", F.lower("patient_name").alias("name"))
    spelling_hash = F.unhex(F.sha2(F.to_json(F.array("birth_date", "name")), 256))
    patients = materialize(
        patient_records.distinct().withColumn("spelling", spelling_hash), "people"
    )
    spellings = materialize(
        patients.groupBy("spelling", "birth_date", "name").count(), "spellings"
    )
    exact_matches = spellings.filter(F.col("count") > 1).select(
        "spelling", "spelling", F.lit(0)
    )
    matches = materialize(
        _find_similar_spellings(spellings)
        .withColumn("name_distance", F.lit(1))
        .union(exact_matches),
        "near_spellings",
    )

    left_ids, right_ids = (
        patients.select("spelling", "patient_id").toDF(f"spelling_{side}", side)
        for side in "ab"
    )
    left_matches = materialize(
        fan_out(left_ids, matches, ["spelling_a"], spread_by=["a"]), "half_pairs"
    )
    pairs = fan_out(left_matches, right_ids, ["spelling_b"], spread_by=["a"])
    is_valid_pair = (F.col("a") < F.col("b")) | (
        (F.col("name_distance") == 1) & (F.col("a") != F.col("b"))
    )
    return (
        pairs.filter(is_valid_pair)
        .groupBy(
            F.least("a", "b").alias("patient_a"),
            F.greatest("a", "b").alias("patient_b"),
        )
        .agg(F.min("name_distance").alias("name_distance"))
    )
