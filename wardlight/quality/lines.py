"""Detects landed lines that ingestion would silently skip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arrays import item_count
from wardlight.operators.lines import with_document
from wardlight.plans.scratch import materialize
from wardlight.sources.appends import append_missing


def check_lines(line_log: DataFrame) -> DataFrame:
    """Return each line's `status`, document ID and counts. Lines that produce no encounter keep their `json_text`.

    The status is the first match among 'blank', 'malformed', 'no_bundles', 'no_id' and 'ok'.
    """
    bundles = F.col("document.transactions.entry")
    status = (
        F.when(F.col("json_text").rlike(r"\A[ \t]*+\z"), "blank")
        .when(F.isnull("document"), "malformed")
        .when(item_count(bundles) == 0, "no_bundles")
        .when(F.isnull("document.id"), "no_id")
        .otherwise("ok")
    )
    entry_count = F.aggregate(
        bundles, F.lit(0), lambda acc, bundle: acc + item_count(bundle["entry"])
    )
    return with_document(line_log).select(
        "line_id",
        "file_name",
        status.alias("status"),
        "document.id",
        item_count(bundles).alias("bundle_count"),
        F.coalesce(entry_count, F.lit(0)).alias("entry_count"),
        F.when(item_count(bundles) == 0, F.col("json_text")).alias("json_text"),
    )


def validate_bundle_lines(line_log: DataFrame, quarantine_dir: str) -> DataFrame:
    """Validate every line, and idempotently append those that produce no encounter to `quarantine_dir`."""
    checked = materialize(check_lines(line_log), "checked_lines")
    rejected = checked.filter(F.col("bundle_count") == 0).select(
        "line_id", "file_name", "status", "json_text"
    )
    append_missing(rejected, quarantine_dir, ["line_id"])
    return checked.drop("json_text")
