"""Explode bundle resources into rows to trace the lineage of encounter values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arrays import non_null_values, nth_item
from wardlight.functions.resources import coding_display, display_name, resource_field
from wardlight.operators.bundles import explode_bundles
from wardlight.schema import NAME_ROLES


def list_bundle_resources(documents: DataFrame) -> DataFrame:
    """Return one row per resource with its position, positional role and display values.

    The positions of the first five names are computed within each bundle, so no window or shuffle is needed.
    """
    name_positions = F.transform(
        resource_field("resources", "name"),
        lambda name, index: F.when(name.isNotNull(), index),
    )
    bundles = explode_bundles(documents).withColumn(
        "named", F.slice(non_null_values(name_positions), 1, len(NAME_ROLES))
    )
    entries = bundles.select(
        "id",
        "bundle_no",
        "named",
        F.posexplode_outer("resources").alias("index", "resource"),
    )
    role = F.get(
        F.lit(list(NAME_ROLES)),
        (F.array_position("named", F.col("index")) - 1).cast("int"),
    )
    return entries.filter(F.col("resource").isNotNull()).select(
        "id",
        "bundle_no",
        (F.col("index") + 1).alias("entry_no"),
        F.col("resource.resourceType").alias("resource_type"),
        role.alias("role"),
        display_name("resource.name").alias("display_name"),
        nth_item("resource.identifier", 0)["value"].alias("identifier"),
        coding_display("resource.code").alias("service"),
    )
