"""Segment patients by hospital utilization using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.dates import ingest_date
from wardlight.functions.services import service_count
from wardlight.operators.filters import filter_reportable
from wardlight.plans.scratch import materialize, materialize_with_metrics

_UTILIZATION_FEATURES = (
    "visit_days",
    "faculty_count",
    "diagnosis_count",
    "service_count",
)


def patient_use(encounters: DataFrame) -> DataFrame:
    """Count distinct visit days, faculties and diagnoses, and total services, for each patient."""
    return (
        filter_reportable(encounters, ["patient_id"])
        .groupBy("patient_id")
        .agg(
            F.count_distinct(ingest_date()).alias("visit_days"),
            F.count_distinct("faculty").alias("faculty_count"),
            F.count_distinct("diagnosis").alias("diagnosis_count"),
            F.sum(service_count()).alias("service_count"),
        )
    )


def patient_segments(
    encounters: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each patient's utilization counts and `segment`, numbered from lowest to highest utilization.

    The four counts are log-transformed and standardized. Patients with identical counts are collapsed into
    one weighted point, so the cost of fitting barely grows with the number of patients.
    """
    stat_exprs = {
        name: F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
        for name in _UTILIZATION_FEATURES
    }
    patients, stats = materialize_with_metrics(
        patient_use(encounters), "patient_use", **stat_exprs
    )
    scaled_features = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in stats.items()
        if stddev
    ]
    if not scaled_features:
        return patients.withColumn("segment", F.lit(0))

    profiles = materialize(
        patients.groupBy(*_UTILIZATION_FEATURES).count(), "use_profiles"
    )
    points = profiles.select(
        array_to_vector(F.array(*scaled_features)).alias("features"), "count"
    )
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=40, tol=0.01
    ).fit(points)
    distances = (
        F.struct(
            sum(
                (feature - float(coord)) ** 2
                for feature, coord in zip(scaled_features, centroid)
            ),
            F.lit(index).alias("segment"),
        )
        for index, centroid in enumerate(sorted(model.clusterCenters(), key=sum))
    )
    return patients.withColumn("segment", F.array_min(F.array(*distances))["segment"])
