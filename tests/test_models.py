"""Tests for model holdout performance, data leakage and edge-case inputs."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import multiset, day, encounter, encounters, collect_row_counts
from tests.comparing import run_sql
from wardlight.functions.dates import ingest_date
from wardlight.models import queries
from wardlight.models.anomalies import unusual_encounters
from wardlight.models.diagnoses import predict_diagnosis
from wardlight.models.forecasts import forecast_faculty_volume
from wardlight.models.recommendations import recommend_services
from wardlight.models.revisits import predict_revisit
from wardlight.models.segments import patient_segments
from wardlight.presets import FORECAST_START, HOLDOUT_START, SCORING_START
from wardlight.sources.datasets import load


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return load(spark, awkward_dir, "encounters")


def load_encounters_pandas(data_dir):
    return run_sql(
        data_dir, "SELECT *, make_date(year, month, day) AS date FROM encounters"
    ).to_pandas()


def test_predict_diagnosis_beats_faculty_mode_baseline(spark, medium_dir):
    pdf = load_encounters_pandas(medium_dir)
    labeled = pdf[pdf.diagnosis.fillna("") != ""]
    train = labeled[labeled.date < HOLDOUT_START]
    holdout = labeled[labeled.date >= HOLDOUT_START]
    mode_by_faculty = train.groupby("faculty").diagnosis.agg(
        lambda diagnoses: diagnoses.mode()[0]
    )
    baseline_accuracy = (
        holdout.faculty.map(mode_by_faculty) == holdout.diagnosis
    ).mean()

    result = queries.predict_diagnosis(spark, medium_dir).toPandas()
    assert len(result) == (pdf.date >= HOLDOUT_START).sum()
    assert (
        result.predicted.isin(train.diagnosis).all()
        and result.confidence.between(0, 1).all()
    )
    assert (result.predicted == result.diagnosis).sum() / len(
        holdout
    ) >= baseline_accuracy + 0.2


def test_predict_diagnosis_has_no_label_leakage(awkward):
    masked_df = awkward.withColumn(
        "diagnosis", F.when(ingest_date() < F.lit(HOLDOUT_START), F.col("diagnosis"))
    )
    with_labels, without_labels = (
        collect_row_counts(predict_diagnosis(df, HOLDOUT_START).drop("diagnosis"))
        for df in (awkward, masked_df)
    )
    assert with_labels == without_labels
    assert all(
        predicted and 0 <= confidence <= 1 for *_, predicted, confidence in with_labels
    )


def test_predict_diagnosis_with_single_training_example(spark):
    df = encounters(
        spark,
        [encounter(day(0), diagnosis="Flu"), encounter(day(1), services=["unseen"])],
    )
    assert collect_row_counts(
        predict_diagnosis(df, day(1)), "predicted", "confidence"
    ) == multiset(("Flu", 1.0))


def test_predicts_rare_diagnosis_from_distinctive_service_or_combination(spark):
    train_cases = (
        [("Flu", ["ECG"])] * 3000
        + [("Cold", ["Xray"])] * 3000
        + [("Bite", ["Antivenom"])]
    )
    train_cases += (
        [("Sting", ["Ice"])] * 3
        + [("Burn", ["Gel"])] * 3
        + [("Rash", ["Ice", "Gel"])] * 2
    )
    holdout_cases = {
        "Bite": ["Antivenom"],
        "Rash": ["Gel", "Ice"],
        "Flu": ["ECG", "unseen"],
    }
    rows = [
        encounter(day(0), diagnosis=label, services=services)
        for label, services in train_cases
    ]
    rows += [
        encounter(day(1), id=label, services=services)
        for label, services in holdout_cases.items()
    ]
    assert collect_row_counts(
        predict_diagnosis(encounters(spark, rows), day(1)), "id", "predicted"
    ) == multiset(*zip(holdout_cases, holdout_cases))


def test_revisit_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    pdf = load_encounters_pandas(medium_dir)
    dates_by_patient = pdf.groupby("patient_id").date.agg(set)
    max_date = pdf.date.max()
    expected = {
        (patient, visit_date): (
            any(0 < (other - visit_date).days <= 30 for other in dates)
            if (max_date - visit_date).days >= 30
            else None
        )
        for patient, dates in dates_by_patient.items()
        for visit_date in dates
        if visit_date >= SCORING_START
    }
    result = queries.predict_revisit(spark, medium_dir).collect()
    assert (
        len(result) == len(expected)
        and {row[:2]: row.returned for row in result} == expected
    )

    pos_scores, neg_scores = (
        np.array([row.risk for row in result if row.returned is label])
        for label in (True, False)
    )
    assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= 0.6
    assert np.concatenate([pos_scores, neg_scores]).mean() == pytest.approx(
        len(pos_scores) / (len(pos_scores) + len(neg_scores)), abs=0.1
    )


def test_revisit_risk_has_no_future_data_leakage(awkward):
    cutoff = F.lit(HOLDOUT_START)
    truncated_risks, full_risks = (
        {
            row[:2]: row.risk
            for row in predict_revisit(df, SCORING_START)
            .where(F.col("visit_date") <= cutoff)
            .collect()
        }
        for df in (awkward.where(ingest_date() <= cutoff), awkward)
    )
    assert truncated_risks and truncated_risks == pytest.approx(full_risks, abs=1e-5)


@pytest.mark.parametrize("visits", [(0, 100), (100,)])
def test_revisit_risk_is_zero_without_positive_training_examples(spark, visits):
    df = encounters(
        spark, [encounter(day(offset), patient_id="P") for offset in visits]
    )
    assert collect_row_counts(predict_revisit(df, day(100))) == multiset(
        ("P", day(100), None, 0.0)
    )


def test_forecast_beats_trailing_mean_baseline(spark, large_dir):
    pdf = load_encounters_pandas(large_dir)
    train = pdf[pdf.date < FORECAST_START]
    trailing_mean = (
        train[train.date >= FORECAST_START - timedelta(28)].faculty.value_counts() / 28
    )
    result = queries.forecast_faculty_volume(spark, large_dir).toPandas()
    counts = Counter(zip(pdf.faculty, pdf.date))
    assert len(result) == 28 * train.faculty.nunique() and (result.forecast >= 0).all()
    assert list(result.actual) == [
        counts[key] for key in zip(result.faculty, result.forecast_date)
    ]
    baseline_error = (
        (result.actual - result.faculty.map(trailing_mean).fillna(0)).abs().sum()
    )
    assert (result.actual - result.forecast).abs().sum() <= 0.85 * baseline_error


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    weekday_counts = [5, 4, 4, 3, 3, 1, 0]
    rows = [
        encounter(day(week * 7 + n), faculty="")
        for week in range(6)
        for n in range(7)
        for _ in range(weekday_counts[n])
    ]
    rows += [encounter(day(43), faculty="")] * 90 + [
        encounter(day(43), faculty="new"),
        encounter(day(3)),
    ]
    result = (
        forecast_faculty_volume(encounters(spark, rows), day(42), days=7)
        .orderBy("forecast_date")
        .collect()
    )
    assert [row.forecast for row in result] == pytest.approx(weekday_counts)
    assert [row.actual for row in result] == [0, 90, 0, 0, 0, 0, 0]


def test_segments_have_correct_features_and_low_within_cluster_variance(
    spark, medium_dir
):
    pdf = load_encounters_pandas(medium_dir)
    pdf["ordered"] = [
        0 if names is None else sum(name is not None for name in names)
        for names in pdf.services
    ]
    aggregations = {
        "date": "nunique",
        "faculty": "nunique",
        "diagnosis": "nunique",
        "ordered": "sum",
    }
    features = pdf.groupby("patient_id").agg(aggregations)
    result = (
        queries.patient_segments(spark, medium_dir)
        .toPandas()
        .set_index("patient_id")
        .sort_index()
    )
    assert (
        result.index.equals(features.index)
        and (result.drop(columns="segment").to_numpy() == features.to_numpy()).all()
    )

    standardized = (np.log1p(features) - np.log1p(features).mean()) / np.log1p(
        features
    ).std(ddof=0)
    inertia = (
        ((standardized - standardized.groupby(result.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(result.segment) == set(range(6)) and inertia <= 0.2 * standardized.size


@pytest.mark.parametrize(
    ("visits", "segments"), [([1, 1], [0, 0]), ([1, 9, 1], [0, 1, 0])]
)
def test_segments_with_fewer_distinct_feature_vectors_than_clusters(
    spark, visits, segments
):
    rows = [
        encounter(day(n), patient_id=str(patient))
        for patient, count in enumerate(visits)
        for n in range(count)
    ]
    assert [
        row.segment
        for row in sorted(patient_segments(encounters(spark, rows)).collect())
    ] == segments


def evaluate_suggestions(spark, data_dir):
    """Validate the recommendations and return the hit counts for the model and a popularity baseline."""
    histories = defaultdict(set)
    holdout = defaultdict(set)
    orders = (
        load_encounters_pandas(data_dir)
        .explode("services")
        .dropna(subset=["patient_id", "services"])
    )
    for patient, order_date, service in zip(
        orders.patient_id, orders.date, orders.services
    ):
        (histories if order_date < HOLDOUT_START else holdout)[patient].add(service)
    popular_services = [
        service
        for service, _ in Counter(
            s for history in histories.values() for s in history
        ).most_common()
    ]

    recommended = defaultdict(list)
    for patient, rank, service, ordered_later in sorted(
        queries.recommend_services(spark, data_dir).collect()
    ):
        recommended[patient].append(service)
        assert (rank, ordered_later) == (
            len(recommended[patient]),
            service in holdout[patient],
        )
    assert recommended.keys() <= histories.keys()
    hits = baseline_hits = 0
    for patient, history in histories.items():
        candidates = [service for service in popular_services if service not in history]
        assert (
            len(set(recommended[patient]) & set(candidates))
            == len(recommended[patient])
            == min(5, len(candidates))
        )
        hits += len(holdout[patient].intersection(recommended[patient]))
        baseline_hits += len(holdout[patient].intersection(candidates[:5]))
    return hits, baseline_hits


def test_recommendation_hits_are_comparable_to_popularity_baseline(spark, large_dir):
    hits, baseline_hits = evaluate_suggestions(spark, large_dir)
    assert hits >= 0.9 * baseline_hits


def test_recommends_fewer_services_when_candidates_are_exhausted(
    spark, awkward_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    evaluate_suggestions(spark, awkward_dir)


def test_recommendations_reflect_patient_history(spark):
    baskets = [["ECG", "Echo"]] * 60 + [["Cast", "Xray"]] * 60
    rows = [
        encounter(patient_id=str(i), services=[basket[0], *basket])
        for i, basket in enumerate(baskets)
    ]
    rows += [
        encounter(patient_id="heart", services=["ECG"]),
        encounter(patient_id="bone", services=["Cast"]),
    ]
    recommendations_df = recommend_services(
        encounters(spark, rows), day(1), count=1
    ).where("patient_id IN ('heart', 'bone')")
    assert collect_row_counts(recommendations_df, "patient_id", "service") == multiset(
        ("heart", "Echo"), ("bone", "Xray")
    )


def test_injected_billing_anomalies_rank_first(spark):
    rng = Random(0)
    services_by_cohort = {
        ("Angina", "male", "70"): ["ECG", "Echo", "Visit"],
        ("Pain", "male", "30"): ["Xray", "Cast", "Visit"],
        ("Pain", "female", "30"): ["Xray", "Pregnancy test", "Visit"],
    }

    def make_row(encounter_id, cohort, services):
        return encounter(
            id=encounter_id,
            diagnosis=cohort[0],
            gender=cohort[1],
            birth_date=cohort[2],
            services=services,
        )

    angina_cohort, male_pain_cohort, _ = services_by_cohort
    rows = [
        make_row(f"{cohort}{n}", cohort, rng.sample(services, 2))
        for cohort, services in services_by_cohort.items()
        for n in range(400)
    ]
    rows += [
        *[make_row("foreign", angina_cohort, ["ECG", "Cast"])] * 2,
        make_row("padded", angina_cohort, ["ECG"] * 9),
        make_row("wrong gender", male_pain_cohort, ["Xray", "Pregnancy test"]),
        make_row("nothing", male_pain_cohort, [None]),
        encounter(services=["Visit"]),
    ]
    ranked = sorted(unusual_encounters(encounters(spark, rows), day(0)).collect())
    assert [row.place for row in ranked] == list(range(1, 1205))
    assert {row.id: row.strangest_service for row in ranked[:3]} == {
        "foreign": "Cast",
        "padded": "ECG",
        "wrong gender": "Pregnancy test",
    }


def test_anomaly_scores_are_finite_on_edge_case_data(awkward, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    scores = [
        row.score for row in sorted(unusual_encounters(awkward, day(0)).collect())
    ]
    assert (
        scores == sorted(scores, reverse=True)
        and np.isfinite(scores).all()
        and scores[-1] >= 0
    )
