"""Feed latency: the delay between sending a document and its arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
)

_PERCENTILES = (50, 95, 99)

# The relative rank error of percentile_approx is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def approx_feed_delay(line_log: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Return exact line counts and approximate send-to-arrival delay percentiles, in seconds, per sender.

    Each task builds a small quantile summary per sender, which avoids a full sort of the delays.
    """
    delays = line_log.select(
        "sender",
        (micros_between("sent_at", "arrived_at") / MICROS_PER_SECOND).alias("delay"),
    )
    percentiles = F.percentile_approx(
        "delay", [percent / 100 for percent in _PERCENTILES], _ACCURACY
    )
    return delays.groupBy("sender").agg(
        F.count("*").alias("line_count"),
        F.count("delay").alias("timed_lines"),
        F.count_if(F.col("delay") > late_after_hours * SECONDS_PER_HOUR).alias(
            "late_lines"
        ),
        *(
            percentiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(_PERCENTILES)
        ),
    )
