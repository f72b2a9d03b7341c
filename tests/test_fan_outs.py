"""Tests that fan-out joins (small inputs, large outputs) avoid partition skew with broadcast joins enabled."""

import pytest

from tests.building import (
    day,
    document,
    encounter,
    encounters,
    make_line,
    line_log,
    resources,
)
from tests.test_plans import max_partition_share
from tests.test_requests import backlog
from wardlight.networks import duplicates
from wardlight.plans.joins import fan_out
from wardlight.reports import count_requests, requests
from wardlight.streaming import alerts
from wardlight.streaming.replay import replay


@pytest.fixture
def shares(monkeypatch):
    """Record the fraction of output rows in the largest partition of each large fan-out join."""
    partition_shares = []

    def fan_out_spy(*args, **kwargs):
        joined_df = fan_out(*args, **kwargs)
        if joined_df.count() > 10_000:
            partition_shares.append(max_partition_share(joined_df))
        return joined_df

    for module in (duplicates, count_requests, requests, alerts):
        monkeypatch.setattr(module, "fan_out", fan_out_spy)
    return partition_shares


def test_service_requests_avoid_skew_with_many_ranges_and_one_hot_range(spark, shares):
    encounters_df = encounters(
        spark,
        [
            encounter(day(offset), services=list(map(str, range(40))))
            for offset in range(300)
        ],
    )
    ranges = [(0, end) for end in range(300)] + [(5, 9)] * 300
    requests_df = backlog(
        spark,
        *(("service_counts", str(day(start)), str(day(end))) for start, end in ranges),
    )
    result = count_requests.answer_service_requests(
        requests_df.coalesce(1), encounters_df
    ).collect()
    assert len(result) == 600 * 40
    assert all(
        row.total == ranges[row.request_id][1] - ranges[row.request_id][0] + 1
        for row in result
    )
    assert len(shares) == 2 and max(shares) < 0.25


def test_duplicate_candidates_avoid_skew_with_shared_placeholder_name(spark, shares):
    rows = [
        encounter(patient_id=f"P{i}", patient_name="Unknown", birth_date="1900")
        for i in range(500)
    ]
    rows += [
        encounter(
            patient_id=f"long {length}", patient_name="x" * length, birth_date="1900"
        )
        for length in (20_000, 20_001)
    ]
    pairs_df = duplicates.duplicate_patient_candidates(encounters(spark, rows))
    assert dict(pairs_df.groupBy("name_distance").count().collect()) == {
        0: 500 * 499 // 2,
        1: 1,
    }
    assert shares and max(shares) < 0.25


def test_diagnosis_corrections_avoid_skew_with_repeatedly_corrected_visit(
    spark, tmp_path, shares
):
    lines = [
        make_line(i, document(resources(diagnosis="AB"[i % 2])), i / 10)
        for i in range(400)
    ]
    assert (
        replay(
            alerts.DiagnosisCorrections(spark, str(tmp_path)), line_log(spark, lines), 1
        ).count()
        == 200 * 200
    )
    assert shares and max(shares) < 0.25
