"""Append-only streaming alerts that join incoming encounters against historical data."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.dates import (
    MICROS_PER_HOUR,
    ingest_date,
    micros_between,
    period_index,
    utc_date,
)
from wardlight.operators.filters import filter_date_range, filter_reportable
from wardlight.operators.lines import flatten_lines
from wardlight.plans.joins import fan_out, lookup_join, salted_lookup_join
from wardlight.plans.scratch import cached, materialize, scratch_scope
from wardlight.schema import VISIT_KEY
from wardlight.sources.appends import IdempotentAppender
from wardlight.streaming.jobs import LineLogJob, get_batch_name

# Size threshold for broadcasting a batch's IDs to filter the history before it is shuffled.
_BROADCAST_ID_BYTES = 16 * 2**20


class ReturningPatients(LineLogJob):
    """Flags each incoming encounter whose patient has a stored encounter in the preceding `days` days.

    Each batch calls `read_history` to get the current table, and reads only the patient IDs from
    partitions in the relevant date range.
    """

    _SCHEMA = "line_id bigint, bundle_no int, patient_id string, arrival_date date, previous_date date, previous_days int"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        read_history: Callable[[], DataFrame],
        days: int = 30,
    ):
        self._alerts = IdempotentAppender(spark, output, ["arrival_date"])
        self._read_history = read_history
        self._days = days

    def transform(self, lines: DataFrame) -> DataFrame:
        lines_with_date = lines.withColumn("arrival_date", utc_date("arrived_at"))
        arrivals = flatten_lines(
            lines_with_date,
            ["line_id", "bundle_no", "arrival_date"],
            columns=["patient_id"],
        )
        return filter_reportable(arrivals, ["patient_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as arrivals:
            id_bytes = F.sum(F.octet_length("patient_id"))
            min_date, max_date, size_bytes = arrivals.agg(
                F.min("arrival_date"), F.max("arrival_date"), id_bytes
            ).first()
            if min_date is None:
                return
            history = filter_date_range(
                self._read_history(), min_date - timedelta(self._days), max_date
            )
            if size_bytes <= _BROADCAST_ID_BYTES:
                history = history.join(
                    F.broadcast(arrivals.select("patient_id").distinct()),
                    "patient_id",
                    "left_semi",
                )
            self._alerts.append_next(
                self._returns(arrivals, history), get_batch_name(batch_df, batch_id)
            )

    def result(self) -> DataFrame:
        return self._alerts.read(self._SCHEMA)

    def _returns(self, arrivals: DataFrame, history: DataFrame) -> DataFrame:
        visit_dates = history.groupBy("patient_id").agg(
            F.collect_set(ingest_date()).alias("days")
        )
        joined_df = salted_lookup_join(
            arrivals, visit_dates, ["patient_id"], spread_by=["line_id"]
        )
        previous_dates = F.filter(
            "days", lambda day: F.datediff("arrival_date", day).between(1, self._days)
        )
        alerts = joined_df.select(
            *arrivals.columns,
            F.array_max(previous_dates).alias("previous_date"),
            F.array_size(previous_dates).alias("previous_days"),
        )
        return alerts.filter(F.col("previous_days") > 0).hint(
            "rebalance", "arrival_date"
        )


class DiagnosisCorrections(LineLogJob):
    """Reports each pair of deliveries for a visit that arrive at most `hours` apart with different diagnoses.

    Deliveries are stored in a table partitioned into periods of that length, not in streaming state, so a batch
    reads only its own and adjacent periods. Late deliveries are matched against both earlier and later ones.
    """

    _DELIVERIES = "id string, medical_record_id string, arrived_at timestamp, diagnosis string, period int"
    _CORRECTIONS = (
        "id string, medical_record_id string, first_arrived timestamp, second_arrived timestamp, "
        "old_diagnosis string, new_diagnosis string"
    )

    def __init__(self, spark: SparkSession, output: str, hours: int = 72):
        self._deliveries = IdempotentAppender(spark, f"{output}/deliveries", ["period"])
        self._corrections = IdempotentAppender(
            spark, f"{output}/corrections", ["period"]
        )
        self._hours = hours

    def transform(self, lines: DataFrame) -> DataFrame:
        encounters = flatten_lines(
            lines, ["arrived_at"], columns=[*VISIT_KEY, "diagnosis"]
        )
        period = period_index("arrived_at", self._hours).alias("period")
        return filter_reportable(encounters, VISIT_KEY).select(
            *VISIT_KEY, "arrived_at", "diagnosis", period
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as arrivals, scratch_scope():
            existing_df = materialize(
                self._earlier_deliveries(arrivals), "earlier_deliveries"
            )
            new_df = materialize(arrivals.subtract(existing_df), "fresh_deliveries")
            # Write corrections first: once the deliveries are stored, a replay no longer treats them as new.
            self._corrections.append_next(
                self._matches(new_df, existing_df), get_batch_name(batch_df, batch_id)
            )
            self._deliveries.append_next(
                new_df.hint("rebalance", "period"), get_batch_name(batch_df, batch_id)
            )

    def result(self) -> DataFrame:
        return self._corrections.read(self._CORRECTIONS)

    def _earlier_deliveries(self, arrived: DataFrame) -> DataFrame:
        """Read the stored deliveries for the batch's visits from the same and adjacent periods."""
        key_bytes = F.sum(F.octet_length(F.concat(*VISIT_KEY)))
        periods, size_bytes = arrived.agg(
            F.collect_set("period"), F.zeroifnull(key_bytes)
        ).first()
        periods_to_scan = {
            period + offset for period in periods for offset in (-1, 0, 1)
        }
        existing_df = self._deliveries.read(self._DELIVERIES).filter(
            F.col("period").isin(*periods_to_scan)
        )
        visits = arrived.select(*VISIT_KEY).distinct()
        return lookup_join(
            existing_df,
            F.broadcast(visits) if size_bytes <= _BROADCAST_ID_BYTES else visits,
            VISIT_KEY,
            "left_semi",
        )

    def _matches(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Find the corrections that involve at least one new delivery.

        Each delivery is first joined to its visit's other distinct diagnoses in nearby periods, and only then
        to their deliveries. This avoids a join explosion on resends with the same diagnosis, and
        distributes the pairs for a frequently corrected visit (a skewed key) across many tasks.
        """
        join_keys = [*VISIT_KEY, "period"]
        deliveries = new_df.withColumn("is_fresh", F.lit(True)).unionByName(
            existing_df.withColumn("is_fresh", F.lit(False))
        )
        # Wrap the diagnosis in a single-field struct to make comparisons null-safe.
        candidates = deliveries.select(
            *join_keys,
            F.struct("diagnosis").alias("other"),
            F.col("arrived_at").alias("other_arrived"),
            "is_fresh",
        )
        probe_df = new_df.withColumn(
            "period", F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1))
        )
        delivery_keys = [*VISIT_KEY, "arrived_at", "diagnosis"]
        joined_df = fan_out(
            probe_df,
            candidates.select(*join_keys, "other").distinct(),
            join_keys,
            delivery_keys,
        )
        pairs = fan_out(
            joined_df.filter(F.col("other") != F.struct("diagnosis")),
            candidates,
            [*join_keys, "other"],
            delivery_keys,
        )

        gap_micros = micros_between("other_arrived", "arrived_at")
        is_canonical_pair = (gap_micros > 0) | ((gap_micros < 0) & ~F.col("is_fresh"))
        pair_structs = (
            F.struct("arrived_at", "diagnosis"),
            F.struct(F.col("other_arrived").alias("arrived_at"), "other.diagnosis"),
        )
        first = F.least(*pair_structs)
        second = F.greatest(*pair_structs)
        corrections = pairs.filter(
            is_canonical_pair & (F.abs(gap_micros) <= self._hours * MICROS_PER_HOUR)
        ).select(
            *VISIT_KEY,
            first["arrived_at"].alias("first_arrived"),
            second["arrived_at"].alias("second_arrived"),
            first["diagnosis"].alias("old_diagnosis"),
            second["diagnosis"].alias("new_diagnosis"),
            period_index(second["arrived_at"], self._hours).alias("period"),
        )
        return corrections.hint("rebalance", "period")
