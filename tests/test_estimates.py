"""Tests for the accuracy of approximate aggregations and the properties of the audit sample."""

import math
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.building import multiset, day, encounter, encounters, collect_row_counts
from tests.comparing import run_sql
from wardlight.estimates import patients, queries
from wardlight.estimates.sampling import audit_sample
from wardlight.operators.bundles import stamp_ingest_date
from wardlight.sources.datasets import load
from wardlight.sources.encounter_table import EncounterTable


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_dated_rows(data_dir):
    return run_sql(
        data_dir, "SELECT *, make_date(year, month, day) AS date FROM encounters"
    ).to_pylist()


def assert_estimates(result_df, ids_by_key):
    actual = {tuple(row[:-2]): row[-2:] for row in result_df.collect()}
    assert actual.keys() == ids_by_key.keys()
    for key, ids in ids_by_key.items():
        assert actual[key] == (
            len(ids),
            pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2),
        )


def test_approx_monthly_patients_matches_exact_counts(spark, data_dir):
    ids_by_key = defaultdict(list)
    for row in load_dated_rows(data_dir):
        ids_by_key[row["diagnosis"], row["date"].replace(day=1)].append(
            row["patient_id"]
        )
    assert_estimates(queries.approx_distinct_patients(spark, data_dir), ids_by_key)


def test_approx_distinct_patients_is_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).select(
        F.col("id").cast("string").alias("patient_id"), F.lit("Flu").alias("diagnosis")
    )
    estimate = (
        patients.approx_distinct_patients(stamp_ingest_date(df.union(df), day(0)))
        .first()
        .patients_estimate
    )
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_approx_rolling_patients_matches_exact_counts(spark, data_dir):
    visits_by_hospital = defaultdict(list)
    for row in load_dated_rows(data_dir):
        if None not in (row["hospital_name"], row["patient_id"]):
            visits_by_hospital[row["hospital_name"]].append(
                (row["date"], row["patient_id"])
            )
    ids_by_key = {
        (hospital, window_end): [
            patient
            for visit_date, patient in visits
            if 0 <= (window_end - visit_date).days < 30
        ]
        for hospital, visits in visits_by_hospital.items()
        for window_end in {visit_date for visit_date, _ in visits}
    }
    assert_estimates(queries.approx_rolling_patients(spark, data_dir), ids_by_key)


def test_daily_sketches_load_idempotently_and_merge_over_date_ranges(
    spark, tmp_path, monkeypatch
):
    batches = {
        "first": [(0, "a"), (1, "a"), (1, "")],
        "second": [(1, "a"), (1, "b"), (9, "c")],
    }

    def store_batch(name):
        rows = [
            encounter(day(offset), hospital_name="H", patient_id=patient)
            for offset, patient in batches[name]
        ]
        patients.store_daily_sketches(encounters(spark, rows), str(tmp_path), name)

    store_batch("first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(EncounterTable, "_overwrite", Mock(side_effect=OSError))
        store_batch("second")
    store_batch("second")
    store_batch("first")
    sketches_df = patients.read_daily_sketches(spark, str(tmp_path))
    assert collect_row_counts(
        sketches_df, "ingest_date", "encounter_count"
    ) == multiset((day(0), 1), (day(1), 4), (day(9), 1))
    assert collect_row_counts(
        patients.approx_patients_in_range(sketches_df, day(0), day(1))
    ) == multiset(("H", 5, 3))
    assert collect_row_counts(
        patients.approx_rolling_patients(sketches_df, 9)
    ) == multiset(("H", day(0), 1, 1), ("H", day(1), 5, 3), ("H", day(9), 5, 4))


def test_approx_feed_delay_percentiles_are_within_tolerance(spark, data_dir):
    delays_by_sender = defaultdict(list)
    for row in run_sql(
        data_dir, "SELECT sender, sent_at, arrived_at FROM bundle_lines"
    ).to_pylist():
        delays_by_sender[row["sender"]].append(
            row["sent_at"] and (row["arrived_at"] - row["sent_at"]).total_seconds()
        )
    result = queries.approx_feed_delay(spark, data_dir).collect()
    assert sorted(row.sender for row in result) == sorted(delays_by_sender)
    for sender, line_count, timed_count, late_count, *estimates in result:
        delays = sorted(
            delay for delay in delays_by_sender[sender] if delay is not None
        )
        assert (line_count, timed_count, late_count) == (
            len(delays_by_sender[sender]),
            len(delays),
            sum(delay > 86_400 for delay in delays),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * timed_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * timed_count), timed_count)
            assert (
                delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
                if delays
                else estimate is None
            )


def test_audit_sample_has_exact_size_and_correct_metadata(spark, data_dir):
    records_by_hospital = defaultdict(lambda: defaultdict(list))
    for row in load_dated_rows(data_dir):
        if None not in (row["hospital_name"], row["medical_record_id"]):
            records_by_hospital[row["hospital_name"]][row["medical_record_id"]].append(
                row["date"]
            )
    sample = sorted(queries.audit_sample(spark, data_dir).collect())
    sampled_ids = {
        name: {row.medical_record_id for row in sample if row.hospital_name == name}
        for name in records_by_hospital
    }
    expected = [
        (
            hospital,
            draw_no,
            record_id,
            len(records),
            len(records[record_id]),
            min(records[record_id]),
        )
        for hospital, records in sorted(records_by_hospital.items())
        for draw_no, record_id in enumerate(sorted(sampled_ids[hospital]), 1)
    ]
    assert sample == expected
    assert all(
        len(sampled_ids[name]) == math.ceil(len(records) / 50)
        for name, records in records_by_hospital.items()
    )


def test_audit_sample_depends_only_on_distinct_records_and_seed(
    spark, small_dir, configure
):
    df = load(spark, small_dir, "encounters")
    key_cols = ["hospital_name", "draw_no", "medical_record_id"]
    sample = collect_row_counts(audit_sample(df, 7), *key_cols)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_row_counts(
            audit_sample(df.union(df.filter("month = 1")).repartition(5), 7), *key_cols
        )
        == sample
    )
    assert collect_row_counts(audit_sample(df, 8), *key_cols) != sample


def test_audit_sample_is_uniform_within_hospital(spark):
    key_cols = {
        "hospital_name": F.lit("H"),
        "medical_record_id": F.format_string("%06d", "id"),
    }
    decile_date = F.date_add(F.lit(day(0)), (F.col("id") / 10_000).cast("int"))
    sample_df = audit_sample(
        stamp_ingest_date(spark.range(100_000).withColumns(key_cols), decile_date), 7
    )
    counts = collect_row_counts(sample_df, "first_date").values()
    assert len(counts) == 10 and all(
        abs(count - 200) < 4 * math.sqrt(200) for count in counts
    )
