"""Predicts a patient's short-term revisit risk using logistic regression on their recent attendances."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.dates import day_or_today, ingest_date
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import overall
from wardlight.plans.scratch import materialize_with_metrics

_LOOKBACK_DAYS = (7, 30, 90, 180)


def _build_attendance_features(encounters: DataFrame, within_days: int) -> DataFrame:
    """Return each patient's visit dates with the `returned` label and features (`signals`) from earlier days only."""
    visit_dates = filter_reportable(encounters, ["patient_id"]).select(
        "patient_id", ingest_date().alias("visit_date")
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    history = (
        visit_dates.distinct()
        .withColumn("day", F.unix_date("visit_date"))
        .select(
            "patient_id",
            "visit_date",
            F.coalesce(
                F.lead("day").over(patient_window) - F.col("day") <= within_days,
                F.lit(False),
            ).alias("returned"),
            (F.col("day") - F.lag("day").over(patient_window)).alias("gap"),
            *(
                F.count("*")
                .over(patient_window.rangeBetween(-days, -1))
                .alias(f"visits_{days}")
                for days in _LOOKBACK_DAYS
            ),
        )
    )
    max_lookback = F.lit(max(_LOOKBACK_DAYS))
    # Near the start of the table, low visit counts only reflect how little history is available.
    history_days = F.least(
        F.datediff("visit_date", overall(encounters, F.min(ingest_date()))),
        max_lookback,
    )
    raw_features = [
        *(F.col(f"visits_{days}") for days in _LOOKBACK_DAYS),
        F.least("gap", history_days),
        history_days,
    ]
    features = F.array(
        *map(F.log1p, raw_features),
        F.isnull("gap").cast("double"),
        history_days / max_lookback,
    )
    return history.select(
        "patient_id", "visit_date", "returned", features.alias("signals")
    )


def _fit_risk_score(examples: DataFrame) -> Column:
    training_data = examples.select(
        array_to_vector(F.col("signals")).alias("features"),
        F.col("returned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-5).fit(training_data)
    weighted_sum = sum(
        F.col("signals")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return F.round(1 / (1 + F.exp(-weighted_sum - model.intercept)), 6)


def predict_revisit(
    encounters: DataFrame, start: DateLike, within_days: int = 30
) -> DataFrame:
    """Train on attendances whose outcome was known before `start` and score every attendance on or after it.

    `returned` is the observed outcome, or null if the table does not yet cover the full follow-up window.
    """
    start_date = day_or_today(start)
    is_training = F.date_add("visit_date", within_days) < start_date
    return_rate = F.avg(F.when(is_training, F.col("returned").cast("int")))
    attendances, metrics = materialize_with_metrics(
        _build_attendance_features(encounters, within_days),
        "attendances",
        rate=return_rate,
    )
    base_rate = metrics["rate"] or 0.0
    risk = (
        _fit_risk_score(attendances.filter(is_training))
        if 0 < base_rate < 1
        else F.lit(base_rate)
    )
    is_outcome_known = F.date_add("visit_date", within_days) <= overall(
        encounters, F.max(ingest_date())
    )
    return attendances.filter(F.col("visit_date") >= start_date).select(
        "patient_id",
        "visit_date",
        F.when(is_outcome_known, F.col("returned")).alias("returned"),
        risk.alias("risk"),
    )
