"""Upserts corrected visits into the encounter table, and previews what an upsert would change.

A visit is keyed by `id` and `medical_record_id`. Its current version is its most recently delivered bundle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.dates import ingest_date
from wardlight.operators.filters import filter_days, filter_reportable
from wardlight.operators.lines import delivered_encounters, latest_delivery
from wardlight.plans.joins import salted_lookup_join, split_by_bloom_filter
from wardlight.plans.scratch import materialize
from wardlight.schema import DATA_COLUMNS, DATE_COLUMNS, ENCOUNTER_COLUMNS, VISIT_KEY
from wardlight.sources.appends import append_missing
from wardlight.sources.encounter_table import EncounterTable, ingest_days

_NON_KEY_COLUMNS = sorted(set(DATA_COLUMNS) - set(VISIT_KEY))


def _get_current_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each incoming visit's current version, its number of `deliveries`, and its `stored_days` if any.

    Only the keys of the existing table are scanned, so full rows can later be read from just those partitions.
    """
    current = latest_delivery([*_NON_KEY_COLUMNS, *DATE_COLUMNS]).alias("current")
    visits = (
        filter_reportable(incoming, VISIT_KEY)
        .groupBy(*VISIT_KEY)
        .agg(F.count("*").alias("deliveries"), current)
    )
    candidates, _ = split_by_bloom_filter(
        filter_reportable(existing, VISIT_KEY).select(*VISIT_KEY, *DATE_COLUMNS),
        incoming,
        VISIT_KEY,
    )
    stored_days = candidates.groupBy(*VISIT_KEY).agg(
        F.collect_set(ingest_date()).alias("stored_days")
    )
    versions = visits.join(stored_days, list(VISIT_KEY), "left").select(
        *VISIT_KEY, "current.*", "deliveries", "stored_days"
    )
    return materialize(versions, "versions")


def _collect_stored_days(versions: DataFrame) -> set[date]:
    return {
        day for (day,) in versions.select(F.explode("stored_days")).distinct().collect()
    }


def _has_null_key() -> Column:
    return F.isnull("id") | F.isnull("medical_record_id")


def _join_visits(encounters: DataFrame, visits: DataFrame, how: str) -> DataFrame:
    """Join encounters with non-null keys to `visits` (one row per visit), salting the join to handle skewed keys.

    Most rows match no visit, and a Bloom filter lets them skip the shuffle.
    """
    candidates, unmatched = split_by_bloom_filter(
        encounters.filter(~_has_null_key()), visits, VISIT_KEY
    )
    joined = salted_lookup_join(
        candidates, visits, VISIT_KEY, [*_NON_KEY_COLUMNS, *DATE_COLUMNS], how
    )
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def reconcile_landing(line_log: DataFrame, encounters: DataFrame) -> DataFrame:
    """Classify each incoming visit as 'new', the 'same' as an existing row, or 'changed'.

    `changed_fields` lists the columns in which a changed visit differs from any of its existing rows.
    """
    versions = _get_current_versions(
        materialize(delivered_encounters(line_log), "delivered"), encounters
    )
    matched_versions = filter_reportable(versions, ["stored_days"])
    incoming_values = materialize(
        matched_versions.select(
            *VISIT_KEY, F.struct(*_NON_KEY_COLUMNS).alias("offered")
        ),
        "offered",
    )
    candidates = filter_days(encounters, _collect_stored_days(versions))
    # One bit per column, set where the existing and incoming values differ.
    diff_mask = sum(
        F.when(F.col(name).eqNullSafe(F.col(f"offered.{name}")), 0).otherwise(1 << bit)
        for bit, name in enumerate(_NON_KEY_COLUMNS)
    )
    visits = (
        _join_visits(candidates, incoming_values, "inner")
        .select(*VISIT_KEY, diff_mask.alias("differences"))
        .unionByName(
            versions.select(*VISIT_KEY, "deliveries"), allowMissingColumns=True
        )
        .groupBy(*VISIT_KEY)
        .agg(
            F.max("deliveries").alias("deliveries"),
            F.count("differences").alias("stored_rows"),
            (F.min("differences") > 0).alias("is_changed"),
            F.bit_or("differences").alias("differences"),
        )
    )
    changed_fields = (
        F.when(F.getbit("differences", F.lit(bit)) == 1, name)
        for bit, name in enumerate(_NON_KEY_COLUMNS)
    )
    status = (
        F.when(F.col("stored_rows") == 0, "new")
        .when(F.col("is_changed"), "changed")
        .otherwise("same")
    )
    return visits.select(
        *VISIT_KEY,
        "deliveries",
        "stored_rows",
        status.alias("status"),
        F.when(F.col("is_changed"), F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def upsert_encounters(line_log: DataFrame, table: str, rejects: str) -> DataFrame:
    """Upsert each incoming visit's current version, replacing all its existing rows or inserting it if it is new.

    Only key columns are scanned across the whole table, and only partitions that lose or gain a row are rewritten.
    Bundles with a null key are written to the `rejects` folder. Returns each merged visit's `action`, which is
    'updated' or 'inserted'.
    """
    target = EncounterTable(line_log.sparkSession, table)
    target.finish_rewrites()
    existing = target.read()

    incoming = materialize(delivered_encounters(line_log), "delivered")
    append_missing(incoming.filter(_has_null_key()), rejects, ["line_id", "bundle_no"])

    versions = _get_current_versions(incoming, existing)
    affected_days = _collect_stored_days(versions) | ingest_days(versions)
    updated_keys = materialize(
        filter_reportable(versions, ["stored_days"]).select(*VISIT_KEY), "replaced"
    )
    partition_rows = filter_days(existing, affected_days)
    unchanged_rows = _join_visits(
        partition_rows, updated_keys, "left_anti"
    ).unionByName(partition_rows.filter(_has_null_key()))
    target.rewrite_days(
        unchanged_rows.unionByName(versions.select(*ENCOUNTER_COLUMNS)), affected_days
    )
    action = F.when(F.isnull("stored_days"), "inserted").otherwise("updated")
    return versions.select(*VISIT_KEY, action.alias("action"))


def with_merge_actions(encounters: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the merge `action` to each row of a merged table, defaulting to 'kept' for unaffected rows."""
    with_actions = _join_visits(encounters, actions, "left")
    return with_actions.unionByName(
        encounters.filter(_has_null_key()), allowMissingColumns=True
    ).fillna({"action": "kept"})
