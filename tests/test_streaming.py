"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import os
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import (
    multiset,
    list_data_files,
    document,
    encounter,
    encounters,
    timestamp_at_hour,
    write_landing_file,
    make_line,
    line_log,
    resources,
    collect_row_counts,
)
from wardlight.maintenance.compaction import compact_encounter_table
from wardlight.schema import DATE_COLUMNS
from wardlight.sources.encounter_table import append_encounters, scan_encounters
from wardlight.sources.landing import stream_line_log
from wardlight.streaming.alerts import DiagnosisCorrections, ReturningPatients
from wardlight.streaming.clinical import (
    DailyServiceCounts,
    LeadingDiagnoses,
    PatientRegister,
)
from wardlight.streaming.ingest import (
    ingest_into_existing_table,
    start_ingest_stream,
    resume_ingest,
)
from wardlight.streaming.senders import SenderSessions, SenderVolume


def crash(_):
    raise RuntimeError("stopped before the batch was recorded")


def drop(tmp_path, *doc_ids):
    write_landing_file(
        tmp_path / "landing",
        f"{uuid.uuid4().hex}.json",
        *(document(resources(), id=doc_id) for doc_id in doc_ids),
    )


@pytest.fixture
def paths(tmp_path):
    return [str(tmp_path / name) for name in ("landing", "table", "checkpoint")]


@pytest.mark.parametrize("kind", ["folder", "new in the catalog", "orc"])
def test_ingest_is_exactly_once_across_restarts_and_crash(spark, tmp_path, paths, kind):
    if kind != "folder":
        paths[1] = f"encounters_{uuid.uuid4().hex}"
    if kind == "orc":
        append_encounters(encounters(spark, []), paths[1], format="orc")
    drop(tmp_path, "a", "a")
    assert collect_row_counts(
        resume_ingest(spark, *paths, "2024-06-01"), "id", "day"
    ) == multiset(("a", 1), ("a", 1))

    drop(tmp_path, "b")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        start_ingest_stream(
            spark, *paths, "2024-06-02", available_now=True, after_batch=crash
        ).awaitTermination()
    drop(tmp_path, "c")
    for ingest_date in ("2024-06-03", "2024-06-04"):
        assert collect_row_counts(
            resume_ingest(spark, *paths, ingest_date), "id", "day"
        ) == multiset(("a", 1), ("a", 1), ("b", 2), ("c", 3))


def test_ingest_into_existing_table_uses_schema_inferred_from_first_files(
    spark, tmp_path, paths
):
    landing_dir, table_dir, checkpoint_dir = paths
    table_name = f"encounters_{uuid.uuid4().hex}"
    existing_df = encounters(spark, [encounter(id="stored", gender="other")])
    with pytest.raises(ValueError, match="has no table"):
        ingest_into_existing_table(spark, landing_dir, table_name, checkpoint_dir)
    existing_df.select(*reversed(existing_df.columns)).write.saveAsTable(
        table_name, "orc", partitionBy=list(DATE_COLUMNS), path=table_dir
    )
    original_files = list_data_files(Path(table_dir))

    resources_without_gender = [
        {key: value for key, value in resource.items() if key != "gender"}
        for resource in resources()
    ]
    batches = [
        [
            document(resources_without_gender, id="early"),
            document([{"address": {}}], id="odd"),
        ],
        [document(resources(), id="late")],
    ]
    for i, payloads in enumerate(batches):
        write_landing_file(Path(landing_dir), f"{i}.json", *payloads)
        ingest_into_existing_table(
            spark,
            landing_dir,
            table_name,
            checkpoint_dir,
            "2024-1-1",
            available_now=True,
        ).awaitTermination()
    assert collect_row_counts(
        scan_encounters(spark, table_name), "id", "gender", "address"
    ) == multiset(
        ("stored", "other", None),
        ("early", None, "1 Test Road"),
        ("odd", None, None),
        ("late", None, "1 Test Road"),
    )
    assert original_files < list_data_files(Path(table_dir)) and {
        path.suffix for path in list_data_files(Path(table_dir))
    } == {".orc"}
    assert not spark.catalog.listTables(pattern="staged_*")


def test_resends_are_deduplicated_before_single_stateful_operator(
    spark, tmp_path, paths
):
    drop(tmp_path, *["flood"] * 3000, "other")
    query = start_ingest_stream(spark, *paths, available_now=True, drop_resends=True)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (2, 0)


def test_running_ingest_picks_up_new_files_and_retains_one_commit_marker(
    spark, tmp_path, paths
):
    drop(tmp_path, "a")
    drop(tmp_path, "b")
    query = start_ingest_stream(spark, *paths, batch_bytes=1)
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path, "c.json", document(resources(), id="c"))
        (tmp_path / "c.json").rename(tmp_path / "landing/c.json")
        query.processAllAvailable()
    finally:
        query.stop()
    encounters_df = scan_encounters(spark, paths[1])
    days_since_ingest = F.datediff(
        F.current_date(), F.make_date("year", "month", "day")
    )
    assert collect_row_counts(
        encounters_df.filter(days_since_ingest.between(0, 1)), "id"
    ) == multiset(("a",), ("b",), ("c",))
    assert len(list(tmp_path.glob("table/_appends/*"))) == 1


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, paths):
    drop(tmp_path, "prompt")
    resume_ingest(spark, *paths)
    write_landing_file(
        tmp_path / "landing", "late.json", document(resources(), id="late")
    )
    os.utime(tmp_path / "landing/late.json", (0, timestamp_at_hour(0).timestamp()))
    assert collect_row_counts(resume_ingest(spark, *paths), "id") == multiset(
        ("prompt",), ("late",)
    )


def test_streams_and_batch_jobs_share_one_table(spark, tmp_path, paths):
    landing_dir, table_dir, checkpoint_dir = paths
    drop(tmp_path, "streamed")
    resume_ingest(spark, landing_dir, table_dir, checkpoint_dir, "2024-01-01")
    append_encounters(encounters(spark, [encounter(id="loaded")]), table_dir)
    assert compact_encounter_table(spark, table_dir) == [date(2024, 1, 1)]
    result_df = resume_ingest(
        spark, landing_dir, table_dir, checkpoint_dir + "-second", "2024-01-01"
    )
    assert collect_row_counts(result_df, "id") == multiset(
        ("streamed",), ("loaded",), ("streamed",)
    )


def test_deduplication_state_survives_crash(spark, tmp_path, paths):
    def run_ingest(**options):
        start_ingest_stream(
            spark, *paths, available_now=True, drop_resends=True, **options
        ).awaitTermination()

    drop(tmp_path, "a", "a")
    drop(tmp_path, "a", "b")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_ingest(after_batch=crash)
    drop(tmp_path, "b", "c", "a")
    run_ingest()
    assert collect_row_counts(scan_encounters(spark, paths[1]), "id") == multiset(
        ("a",), ("b",), ("c",)
    )


@pytest.fixture
def follow(spark, tmp_path):
    """Return a runner that restarts a job for each batch. The last batch crashes after its write and is replayed."""

    def run_batches(job_cls, *input_batches, **options):
        def run_job(job):
            lines_df = stream_line_log(spark, str(tmp_path / "log"))
            job.start(
                lines_df, str(tmp_path / "checkpoint"), available_now=True
            ).awaitTermination()

        class CrashingJob(job_cls):
            def write_batch(self, batch_df, batch_id):
                crash(super().write_batch(batch_df, batch_id))

        output_dir = str(tmp_path / "output")
        for input_batch in input_batches:
            line_log(spark, input_batch).write.parquet(
                str(tmp_path / "log"), mode="append"
            )
            if input_batch is input_batches[-1]:
                with pytest.raises(StreamingQueryException, match="stopped before"):
                    run_job(CrashingJob(spark, output_dir, **options))
            run_job(job_cls(spark, output_dir, **options))
        result_df = job_cls(spark, output_dir, **options).result()
        timestamp_cols = [
            name for name, dtype in result_df.dtypes if dtype == "timestamp"
        ]
        hour_offsets = {
            name: (F.unix_seconds(name) - timestamp_at_hour(0).timestamp()) / 3600
            for name in timestamp_cols
        }
        return collect_row_counts(result_df.withColumns(hour_offsets))

    return run_batches


def make_diagnosis_line(line_id, *diagnoses, arrived=0, **resource_fields):
    return make_line(
        line_id,
        document(*(resources(diagnosis=name, **resource_fields) for name in diagnoses)),
        arrived,
    )


def test_top_diagnoses_are_updated_across_batches(follow):
    first_batch = [
        make_diagnosis_line(1, "Flu", "Flu", None),
        make_diagnosis_line(2, "Cold", "Cold", faculty="Peds"),
        make_diagnosis_line(3, "Cut", faculty="ER"),
    ]
    second_batch = [
        make_diagnosis_line(4, None, None),
        make_diagnosis_line(5, "Asthma", faculty="Peds"),
    ]
    assert follow(LeadingDiagnoses, first_batch, second_batch) == multiset(
        ("Cardio", None, 3, 5, 3 / 5),
        ("Peds", "Cold", 2, 3, 2 / 3),
        ("ER", "Cut", 1, 1, 1.0),
    )


def test_late_data_updates_service_counts_for_sent_date(follow):
    payload = document(resources(services=["ECG", None]))
    first_batch = [
        make_line(1, payload, arrived=25, sent=1),
        make_line(2, payload, arrived=500),
    ]
    second_batch = [make_line(3, payload, arrived=600, sent=2)]
    assert follow(DailyServiceCounts, first_batch, second_batch) == multiset(
        (date(2024, 6, 1), "ECG", 2, 1), (date(2024, 6, 21), "ECG", 1, 0)
    )


def test_patient_register_keeps_latest_values_for_out_of_order_lines(follow):
    first_batch = [make_diagnosis_line(1, "Flu", None, arrived=9)]
    second_batch = [make_diagnosis_line(2, "Cold", arrived=3, faculty="Peds")]
    assert follow(PatientRegister, first_batch, second_batch) == multiset(
        ("P1", 3, 3, 9, "Cardio", None)
    )


def test_sender_volume_counts_each_line_in_three_sliding_windows(follow):
    first_batch = [make_line(1, document([], []), sent=6)]
    second_batch = [make_line(2, "", arrived=5.5)]
    assert follow(SenderVolume, first_batch, second_batch) == multiset(
        ("site", 0, 1, 1, 0),
        ("site", 2, 2, 1, 2),
        ("site", 4, 2, 1, 2),
        ("site", 6, 1, 0, 2),
    )


def test_late_line_merges_two_sessions(follow):
    first_batch = [
        *(
            make_line(n, "", 20, sent)
            for n, sent in enumerate([0, 4, 5, 7, 9, 11.5, None])
        ),
        make_line(8, "", 1, 1, "quiet"),
    ]
    second_batch = [
        make_line(9, "", arrived=900, sent=2),
        make_line(10, "", arrived=30, sent=4.5),
        make_line(11, "", arrived=30, sent=8.5),
    ]
    assert follow(SenderSessions, first_batch, second_batch) == multiset(
        ("site", 0, 9, 8, 900), ("site", 11.5, 11.5, 1, 20), ("quiet", 1, 1, 1, 1)
    )


def test_new_line_rewrites_only_adjacent_sessions(spark, follow, tmp_path):
    first_batch = [make_line(line_id, "", sent=3 * line_id) for line_id in range(100)]
    sessions = follow(
        SenderSessions,
        first_batch,
        [make_line(100, "", sent=31)],
        [make_line(101, "", sent=28.5)],
    )
    assert sessions.total() == 98 and ("site", 27, 33, 5, 0) in sessions
    for version in (1, 2):
        (changes_dir,) = tmp_path.glob(f"output/{version}-changes-*")
        assert spark.read.parquet(str(changes_dir)).count() == 2


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_returning_patients_lookback_is_one_to_thirty_days(
    spark, follow, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "wardlight.streaming.alerts._BROADCAST_ID_BYTES", broadcast_bytes
    )
    encounter_dates = [
        "2024-05-01",
        "2024-05-02",
        "2024-05-31",
        "2024-05-31",
        "2024-06-01",
    ]
    history_df = encounters(
        spark,
        [
            encounter(encounter_date, patient_id="P1")
            for encounter_date in encounter_dates
        ],
    )
    batches = (
        [make_line(0, "")],
        [make_diagnosis_line(1, "Flu"), make_diagnosis_line(2, "Flu", patient="P2")],
        [make_diagnosis_line(3, "Flu", arrived=720)],
    )
    assert follow(
        ReturningPatients, *batches, read_history=lambda: history_df
    ) == multiset(
        (1, 1, "P1", date(2024, 6, 1), date(2024, 5, 31), 2),
        (3, 1, "P1", date(2024, 7, 1), date(2024, 6, 1), 1),
    )


def test_diagnosis_corrections_match_earlier_and_later_lines_without_duplicates(
    follow, monkeypatch
):
    monkeypatch.setattr("wardlight.streaming.alerts._BROADCAST_ID_BYTES", 0)
    first_batch = [
        make_diagnosis_line(1, "B", arrived=72),
        make_diagnosis_line(2, "far", arrived=300),
    ]
    second_batch = [
        make_diagnosis_line(3, "A", arrived=0),
        make_diagnosis_line(4, "B", arrived=72),
    ]
    second_batch += [
        make_diagnosis_line(5, None, arrived=144),
        make_diagnosis_line(6, None, arrived=145),
    ]
    assert follow(
        DiagnosisCorrections, [make_line(0, "")], first_batch, second_batch
    ) == multiset(("D1", "MR1", 0, 72, "A", "B"), ("D1", "MR1", 72, 144, "B", None))
