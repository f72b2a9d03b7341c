"""Entry points that train and apply each model on a data directory's encounters."""

from pyspark.sql import DataFrame, SparkSession

from wardlight import presets
from wardlight.models import (
    anomalies,
    diagnoses,
    forecasts,
    recommendations,
    revisits,
    segments,
)
from wardlight.sources.datasets import load


def predict_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a diagnosis for each encounter in the holdout period."""
    return diagnoses.predict_diagnosis(
        load(spark, data_dir, "encounters"), presets.HOLDOUT_START
    )


def predict_revisit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-day revisit risk for each attendance in the scoring period."""
    return revisits.predict_revisit(
        load(spark, data_dir, "encounters"), presets.SCORING_START
    )


def forecast_faculty_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily encounter counts for each faculty."""
    return forecasts.forecast_faculty_volume(
        load(spark, data_dir, "encounters"), presets.FORECAST_START
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into six segments by care utilization."""
    return segments.patient_segments(load(spark, data_dir, "encounters"))


def recommend_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five services that each patient is most likely to need for the first time."""
    return recommendations.recommend_services(
        load(spark, data_dir, "encounters"), presets.HOLDOUT_START
    )


def unusual_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank encounters by how far their services deviate from those of similar cases."""
    return anomalies.unusual_encounters(
        load(spark, data_dir, "encounters"), presets.RUN_DATE
    )
