"""Live clinical tables: top diagnoses, daily service counts and each patient's latest encounter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from wardlight.functions.numbers import most_frequent, share
from wardlight.operators.filters import filter_reportable
from wardlight.operators.lines import DELIVERY_ORDER, flatten_lines, latest_delivery
from wardlight.operators.services import service_orders
from wardlight.streaming.jobs import LiveTable

LATE_THRESHOLD_HOURS = 24


class LeadingDiagnoses(LiveTable):
    """Tracks each faculty's most frequent diagnosis to date, and its rate.

    Counts only increase, so a faculty's top diagnosis is either the previous one or one updated by the
    batch. Batches therefore skip all other diagnoses.
    """

    keys = ("faculty",)
    schema = "faculty string, diagnosis string, patient_count bigint, total_patients bigint, disease_rate double"

    def transform(self, lines: DataFrame) -> DataFrame:
        encounters = filter_reportable(
            flatten_lines(lines, columns=["faculty", "diagnosis"]), ["faculty"]
        )
        is_total = F.grouping("diagnosis") == 1
        return encounters.groupingSets(
            [["faculty", "diagnosis"], ["faculty"]], "faculty", "diagnosis"
        ).agg(
            F.when(is_total, 0).otherwise(F.count("*")).alias("patient_count"),
            F.when(is_total, F.count("*")).alias("total_patients"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_top_diagnoses = self.table.read(before=batch_id).select(
            "faculty", "diagnosis", "patient_count"
        )
        top_diagnoses = (
            batch_df.unionByName(previous_top_diagnoses, allowMissingColumns=True)
            .groupBy("faculty")
            .agg(
                most_frequent("diagnosis", "patient_count").alias("diagnosis"),
                F.max("patient_count").alias("patient_count"),
                F.max("total_patients").alias("total_patients"),
            )
        )
        updates = filter_reportable(top_diagnoses, ["total_patients"])
        super().write_batch(
            updates.withColumn(
                "disease_rate", share("patient_count", "total_patients")
            ),
            batch_id,
        )


class DailyServiceCounts(LiveTable):
    """Counts orders per service and UTC sent date. Late-arriving files update the counts for their past dates."""

    keys = ("sent_date", "service")
    schema = "sent_date date, service string, total bigint, late_total bigint"

    def transform(self, lines: DataFrame) -> DataFrame:
        timing_cols = {
            "sent_date": utc_date(F.coalesce("sent_at", "arrived_at")),
            "is_late": micros_between("sent_at", "arrived_at")
            > LATE_THRESHOLD_HOURS * MICROS_PER_HOUR,
        }
        orders = service_orders(
            flatten_lines(
                lines.withColumns(timing_cols), list(timing_cols), columns=["services"]
            )
        )
        return orders.groupBy(*self.keys).agg(
            F.count("*").alias("total"), F.count_if("is_late").alias("late_total")
        )


class PatientRegister(LiveTable):
    """Tracks each patient's latest faculty and diagnosis. Out-of-order lines never overwrite newer values."""

    keys = ("patient_id",)
    schema = (
        "patient_id string, encounter_count bigint, first_arrived timestamp, last_arrived timestamp, "
        "faculty string, diagnosis string"
    )

    def transform(self, lines: DataFrame) -> DataFrame:
        encounters = flatten_lines(
            lines, DELIVERY_ORDER, columns=["patient_id", "faculty", "diagnosis"]
        )
        patients = (
            filter_reportable(encounters, ["patient_id"])
            .groupBy("patient_id")
            .agg(
                F.count("*").alias("encounter_count"),
                F.min("arrived_at").alias("first_arrived"),
                F.max("arrived_at").alias("last_arrived"),
                latest_delivery(["faculty", "diagnosis"]).alias("latest"),
            )
        )
        return patients.select("*", "latest.*").drop("latest")
