"""Tests for batched report requests, using hand-written cases and comparisons with the standalone reports."""

from datetime import datetime, timezone

import pytest

from tests.building import (
    multiset,
    day,
    encounter,
    encounters,
    make_df,
    collect_row_counts,
)
from tests.test_reports import AS_OF, COLUMNS, EXPECTED, DATE_RANGE, ROWS
from wardlight.cli import BATCH_JOBS
from wardlight.reports.age_requests import (
    answer_age_group_requests,
    answer_average_age_requests,
)
from wardlight.reports.catalog import REPORTS
from wardlight.reports.count_requests import (
    answer_common_disease_requests,
    answer_gender_requests,
)
from wardlight.reports.requests import RANGE_COLUMNS, validate_report_requests


def backlog(spark, *requests):
    """Build a requests DataFrame with sequential IDs from (report, start, end[, UTC request time]) tuples."""

    def make_row(request_id, report, start, end, requested_at=AS_OF):
        return (
            request_id,
            datetime.fromisoformat(requested_at).replace(tzinfo=timezone.utc),
            report,
            start,
            end,
        )

    schema = "request_id bigint, requested_at timestamp, report string, startdate string, enddate string"
    return make_df(
        spark,
        [make_row(request_id, *request) for request_id, request in enumerate(requests)],
        schema,
    )


@pytest.fixture(scope="module")
def table(spark):
    return encounters(
        spark,
        [
            encounter(encounter_date, **dict(zip(COLUMNS, values)))
            for encounter_date, *values in ROWS
        ],
    )


def test_request_validation_returns_expected_verdicts(spark, table):
    expected_verdicts = {
        ("Total_Patients", None, None): "unknown_report",
        ("service_counts", "2023-02-29", ""): "bad_start",
        ("service_counts", "2024-1-1", "2024-01-02 "): "bad_end",
        ("service_counts", "2024-01-02", "2024-1-1"): "reversed",
        ("service_counts", "2024-01-04", "9999-12-31"): "no_data",
        ("total_patients", "2024-01-04", "9999-12-31"): "ok",
        ("service_counts", "2024-01-03", "2024-01-03"): "ok",
    }
    validated_df = validate_report_requests(backlog(spark, *expected_verdicts), table)
    assert collect_row_counts(validated_df, "request_id", "verdict") == multiset(
        *enumerate(expected_verdicts.values())
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name != "service_by_gender"]
)
def test_request_result_matches_standalone_report(spark, table, name):
    wide_range = ("0001-01-01", "2024-01-01")
    requests = [
        (name, *DATE_RANGE),
        (name, *DATE_RANGE),
        (name, *wide_range),
        (name, *DATE_RANGE[::-1]),
        (name, "soon", None),
        ("other", *DATE_RANGE),
    ]
    expected = [
        EXPECTED[name],
        EXPECTED[name],
        REPORTS[name].run(table, *wide_range, AS_OF).collect(),
    ]
    result_df = BATCH_JOBS[name](backlog(spark, *requests), table).drop(*RANGE_COLUMNS)
    assert collect_row_counts(result_df) == multiset(
        *(
            (request_id, *row)
            for request_id, rows in enumerate(expected)
            for row in rows
        )
    )


def test_crosstab_includes_only_genders_in_requested_range(spark, table):
    requests_df = backlog(
        spark,
        ("service_by_gender", "2023-12-30", "2023-12-31"),
        ("service_by_gender", "2024-1-3", "2024-1-9"),
    )
    assert {
        row[:2]: row.totals
        for row in answer_gender_requests(requests_df, table).collect()
    } == {
        (0, "ECG"): {"female": 2, "male": 1},
        (0, "Xray"): {"female": 0, "male": 1},
        (1, "MRI"): {"male": 1},
    }


def test_ages_are_computed_as_of_request_time(spark):
    birth_dates = ["29-02-2008", "1-3-1826", "17", "2030", "2008-02-29"]
    encounters_df = encounters(
        spark,
        [
            encounter(birth_date=birth_date, diagnosis="Flu")
            for birth_date in birth_dates
        ],
    )
    request_times = ["2026-02-28T23:59:59", "2026-03-01T00:00:00"]
    age_group_requests_df, average_age_requests_df = (
        backlog(
            spark,
            *(
                (report, "2024-01-01", "2024-01-01", requested_at)
                for requested_at in request_times
            )
        )
        for report in ("age_group_counts", "average_age_by_diagnosis")
    )
    # The ages are 17, 199, 17 and -4 at the first request, and 18, null, 17 and -4 one second later.
    assert collect_row_counts(
        answer_age_group_requests(age_group_requests_df, encounters_df)
    ) == multiset((0, 3, 0, 1), (1, 2, 1, 0))
    assert collect_row_counts(
        answer_average_age_requests(average_age_requests_df, encounters_df)
    ) == multiset((0, "Flu", 57), (1, "Flu", 10))


def test_top_diagnosis_for_range_can_differ_from_daily_top_diagnoses(spark):
    daily_counts = [
        (0, "A", 3),
        (0, "steady", 2),
        (1, "B", 3),
        (1, "steady", 2),
        (50, "overall", 9),
    ]
    rows = [
        encounter(day(offset), faculty="ER", diagnosis=name)
        for offset, name, count in daily_counts
        for _ in range(count)
    ]
    requests_df = backlog(
        spark,
        *(
            ("most_common_disease", "2024-01-01", end)
            for end in ("2024-1-1", "2024-1-2", "2024-3-1")
        )
    )
    assert collect_row_counts(
        answer_common_disease_requests(requests_df, encounters(spark, rows))
    ) == multiset((0, "ER", "A", 3), (1, "ER", "steady", 4), (2, "ER", "overall", 9))
