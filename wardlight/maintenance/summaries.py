"""Daily summaries of the encounter table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.dates import ingest_date
from wardlight.functions.services import service_count
from wardlight.operators.filters import filter_date_range
from wardlight.operators.lines import delivered_encounters
from wardlight.schema import DATE_COLUMNS
from wardlight.sources.appends import IdempotentAppender


def daily_totals(encounters: DataFrame) -> DataFrame:
    """Return daily row, distinct patient and service counts as control totals for validating a load."""
    return encounters.groupBy(*DATE_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.sum(service_count()).alias("service_count"),
    )


class DailySummary:
    """Pre-aggregated encounter counts by day, faculty and diagnosis, so reports avoid scanning the full history.

    Each delivery appends its counts under its name without reading other data. The counts and the name are
    committed atomically, so a replayed delivery is counted only once.
    """

    _SCHEMA = "year int, month int, day int, faculty string, diagnosis string, patient_count bigint"
    _HISTORY = "history"
    _DELIVERY = "delivery "

    def __init__(self, spark: SparkSession, folder: str):
        self._table = IdempotentAppender(spark, folder, ["year", "month"])

    def add_history(self, encounters: DataFrame) -> bool:
        """Initialize the summary from the stored encounters. Return False if the history was already added."""
        return self._add(encounters, self._HISTORY)

    def add_delivery(self, line_log: DataFrame, name: str) -> bool:
        """Append the counts for one delivery. Return False if a delivery with this name was already applied."""
        return self._add(
            delivered_encounters(line_log, ["faculty", "diagnosis"]),
            self._DELIVERY + name,
        )

    def deliveries(self) -> list[str]:
        """Return the names of the applied deliveries."""
        return [
            name.removeprefix(self._DELIVERY)
            for name in self._table.names()
            if name != self._HISTORY
        ]

    def read(self) -> DataFrame:
        """Return the total `patient_count` per `ingest_date`, faculty and diagnosis."""
        return self._summed(self._table.read(self._SCHEMA), ingest_date())

    def counts(self, start: DateLike, end: DateLike) -> DataFrame:
        """Return counts per faculty and diagnosis for a date range, in the schema the disease reports expect."""
        return self._summed(
            filter_date_range(self._table.read(self._SCHEMA), start, end)
        )

    def _add(self, encounters: DataFrame, name: str) -> bool:
        counts = encounters.groupBy(*DATE_COLUMNS, "faculty", "diagnosis").agg(
            F.count("*").alias("patient_count")
        )
        return self._table.append(counts.hint("rebalance", "year", "month"), name)

    @staticmethod
    def _summed(counts: DataFrame, *periods: Column) -> DataFrame:
        return counts.groupBy(*periods, "faculty", "diagnosis").agg(
            F.sum("patient_count").alias("patient_count")
        )
