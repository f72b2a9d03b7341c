"""Live tables for monitoring the health of each sender's feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.arrays import item_count
from wardlight.functions.dates import MICROS_PER_HOUR, micros_between, period_index
from wardlight.operators.lines import with_document
from wardlight.plans.scratch import cached
from wardlight.schema import document_schema
from wardlight.streaming.jobs import LiveTable

SESSION_GAP_HOURS = 2
_GAP_MICROS = SESSION_GAP_HOURS * MICROS_PER_HOUR


class SenderVolume(LiveTable):
    """Count each sender's lines, malformed lines and bundles in six-hour windows starting every even UTC hour."""

    keys = ("sender", "period_start")
    schema = "sender string, period_start timestamp, line_count bigint, broken_lines bigint, bundle_count bigint"

    def transform(self, lines_df: DataFrame) -> DataFrame:
        line_metrics_df = with_document(
            lines_df, document_schema(resource_fields=())
        ).select(
            "sender",
            F.coalesce("sent_at", "arrived_at").alias("time"),
            F.isnull("document").alias("is_broken"),
            item_count("document.transactions.entry").alias("bundles"),
        )
        window_counts_df = line_metrics_df.groupBy(
            "sender", F.window("time", "6 hours", "2 hours")
        ).agg(
            F.count("*").alias("line_count"),
            F.count_if("is_broken").alias("broken_lines"),
            F.sum("bundles").alias("bundle_count"),
        )
        return window_counts_df.withColumn("period_start", F.col("window.start"))


class SenderSessions(LiveTable):
    """Sessionize each sender's activity, starting a new session after a gap of more than two hours.

    Spark's built-in session windows require a watermark, but an arbitrarily late line may merge two sessions.
    Instead, each micro-batch is pre-aggregated to one interval per sender and two-hour bucket, then merged with
    only the stored sessions within two hours of those intervals. This limits each sender to a few rows per
    bucket regardless of volume. A session merged into an earlier one remains as a tombstone (`line_count` = 0).
    """

    output_mode = "append"
    keys = ("sender", "first_sent")
    schema = "sender string, first_sent timestamp, last_sent timestamp, line_count bigint, last_arrived timestamp"

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.filter(F.isnotnull("sent_at")).select(
            "sender",
            F.col("sent_at").alias("first_sent"),
            F.col("sent_at").alias("last_sent"),
            F.lit(1).alias("line_count"),
            F.col("arrived_at").alias("last_arrived"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = batch_df.withColumn(
            "span", period_index("first_sent", SESSION_GAP_HOURS)
        )
        with cached(self._joined(bucketed_df)) as new_intervals_df:
            stored_df = self.table.read(
                batch_id, lambda df: self._beside(df, new_intervals_df)
            ).filter("line_count > 0")
            sender_window = Window.partitionBy("sender").orderBy("first_sent")
            max_previous_end = F.max("last_sent").over(
                sender_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            exceeds_gap = micros_between(max_previous_end, "first_sent") > _GAP_MICROS
            intervals_df = new_intervals_df.unionByName(stored_df).withColumn(
                "follows_silence", exceeds_gap
            )
            sessions_df = self._joined(
                intervals_df.withColumn(
                    "span", F.count_if("follows_silence").over(sender_window)
                )
            )
            tombstones_df = stored_df.join(
                sessions_df, list(self.keys), "left_anti"
            ).withColumn("line_count", F.lit(0))
            super().write_batch(sessions_df.unionByName(tombstones_df), batch_id)

    def result(self) -> DataFrame:
        return super().result().filter("line_count > 0")

    @staticmethod
    def _beside(sessions_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
        """Return sessions within the session gap of a same-sender interval. The batch's time bounds prune the scan."""
        padded_intervals_df = intervals_df.select(
            F.col("sender").alias("of_sender"),
            (F.unix_micros("first_sent") - _GAP_MICROS).alias("earliest"),
            (F.unix_micros("last_sent") + _GAP_MICROS).alias("latest"),
        )

        def overlaps(start: Column, end: Column) -> Column:
            start = F.timestamp_micros(start)
            end = F.timestamp_micros(end)
            return (F.col("last_sent") >= start) & (F.col("first_sent") <= end)

        batch_bounds = padded_intervals_df.agg(
            F.min("earliest"), F.max("latest")
        ).first()
        join_condition = (F.col("sender") == F.col("of_sender")) & overlaps(
            F.col("earliest"), F.col("latest")
        )
        return sessions_df.filter(
            overlaps(*(F.lit(bound).cast("bigint") for bound in batch_bounds))
        ).join(padded_intervals_df, join_condition, "left_semi")

    @staticmethod
    def _joined(intervals_df: DataFrame) -> DataFrame:
        merged_df = intervals_df.groupBy("sender", "span").agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("line_count").alias("line_count"),
            F.max("last_arrived").alias("last_arrived"),
        )
        return merged_df.drop("span")
