"""The most frequently ordered (diagnosis, service) pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.filters import filter_reportable
from wardlight.operators.services import service_orders
from wardlight.plans.joins import overall


def frequent_orders(encounters: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` (diagnosis, service) pairs by order count, with their rank (`place`) and the grand total.

    The counts are exact. Tasks pre-aggregate before the shuffle, the long tail of free-text values is
    spread evenly across partitions, and each task emits only its local top N. A frequent-items sketch
    would instead send every task's entire sketch to a single final merge.
    """
    orders = service_orders(filter_reportable(encounters, not_empty=["diagnosis"]))
    counts = orders.groupBy("diagnosis", "service").count()
    sortable = counts.select((-F.col("count")).alias("deficit"), "diagnosis", "service")
    top_pairs = (
        sortable.orderBy(*sortable.columns)
        .limit(top_n)
        .agg(F.collect_list(F.struct("*")).alias("leaders"))
    )
    return top_pairs.select(
        F.posexplode(F.sort_array("leaders")).alias("index", "leader")
    ).select(
        (F.col("index") + 1).alias("place"),
        "leader.diagnosis",
        "leader.service",
        (-F.col("leader.deficit")).alias("orders_estimate"),
        overall(counts, F.sum("count")).alias("total_orders"),
    )
