"""Tests for loads, merges, compaction and rebuilds: correctness, partition isolation and failure recovery."""

import shutil
from collections import Counter
from datetime import date
from random import Random
from unittest.mock import Mock

import pytest

from tests.building import (
    multiset,
    list_data_files,
    day,
    document,
    encounter,
    encounters,
    write_landing_file,
    make_line,
    line_log,
    resources,
    collect_row_counts,
)
from wardlight.files import HadoopFileSystem
from wardlight.maintenance import loads, mart, merges, rebuilds, retention
from wardlight.maintenance.compaction import compact_encounter_table, data_files
from wardlight.maintenance.summaries import DailySummary
from wardlight.operators.lines import delivered_encounters
from wardlight.sources.encounter_table import (
    EncounterTable,
    append_encounters,
    scan_encounters,
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "table"


def stored(spark, folder, *columns):
    return collect_row_counts(scan_encounters(spark, str(folder)), *columns)


def test_backfill_appends_to_partition_and_reload_overwrites_it(
    spark, tmp_path, folder
):
    append_encounters(
        encounters(spark, [encounter(day(0), id="other"), encounter(day(1), id="old")]),
        str(folder),
    )
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir, "arrival_date=2024-01-01/a.json", "no document on this day"
    )
    write_landing_file(
        landing_dir,
        "arrival_date=2024-01-02/b.json",
        document(resources(), id="new"),
        "{",
    )
    unaffected_files = {
        path for path in list_data_files(folder) if path.parent.name == "day=1"
    }

    loads.backfill_encounters(spark, str(landing_dir), str(folder))
    assert stored(spark, folder, "id", "day") == multiset(
        ("other", 1), ("old", 2), ("new", 2)
    )
    for _ in range(2):
        assert loads.reload_days(spark, str(landing_dir), str(folder)) == [day(1)]
        assert stored(spark, folder, "id", "day") == multiset(("other", 1), ("new", 2))
    assert unaffected_files < list_data_files(folder)


def test_load_and_report_is_idempotent_across_reruns_and_failures(
    spark, tmp_path, folder, monkeypatch
):
    def run_job(**kwargs):
        args = (
            str(tmp_path / "landing"),
            str(folder),
            day(0),
            day(0),
            str(tmp_path / "rates"),
        )
        return collect_row_counts(loads.landing_to_disease_rate(spark, *args, **kwargs))

    write_landing_file(
        tmp_path / "landing", "arrival_date=2024-01-01/a.json", document(resources())
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "move", Mock(side_effect=OSError))
        run_job()
    assert run_job() == run_job() == multiset(("Cardio", "Flu", 1, 1, 1.0))
    assert run_job(name="on purpose") == multiset(("Cardio", "Flu", 2, 2, 1.0))
    assert not loads.backfill_encounters(
        spark, str(tmp_path / "landing"), str(folder), "on purpose"
    )


def test_reload_without_valid_documents_is_noop(spark, tmp_path, folder):
    append_encounters(encounters(spark, [encounter(id="kept")]), str(folder))
    (tmp_path / "landing").mkdir()
    assert loads.reload_days(spark, str(tmp_path / "landing"), str(folder)) == []
    write_landing_file(tmp_path / "landing", "a.json", "no document")
    assert loads.reload_days(spark, str(tmp_path / "landing"), str(folder)) == []
    assert stored(spark, folder, "id") == multiset(("kept",))


def test_load_and_report_validates_date_range_before_loading(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="before the start"):
        loads.landing_to_disease_rate(
            spark, str(tmp_path), str(folder), day(1), day(0), str(tmp_path / "out")
        )
    assert not folder.exists()


def test_upsert_moves_updated_visits_and_preserves_other_partitions(
    spark, tmp_path, folder
):
    visit = {"id": "D1", "medical_record_id": "MR1", "diagnosis": "old"}
    rows = [
        *(encounter(day(offset), **visit) for offset in (0, 0, 1)),
        encounter(day(1), medical_record_id="MR1", diagnosis="keyless"),
        encounter(day(2), id="D1", medical_record_id="MR7", diagnosis="apart"),
    ]
    append_encounters(encounters(spark, rows), str(folder))
    unaffected_files = {
        path for path in list_data_files(folder) if path.parent.name == "day=3"
    }
    log_df = line_log(
        spark,
        [
            make_line(9, document(resources(diagnosis="earlier")), arrived=1),
            make_line(1, document(resources(diagnosis="lower line")), arrived=2),
            make_line(
                2,
                document(
                    resources(diagnosis="first in line"), resources(diagnosis=None)
                ),
                arrived=2,
            ),
            make_line(
                3,
                document(
                    resources(record="MR2", diagnosis="new"), resources(record=None)
                ),
            ),
            make_line(4, document(resources(), id=None)),
        ],
    )
    rejects_path = str(tmp_path / "rejects")
    for expected_action in ("inserted", "updated"):
        actions_df = merges.upsert_encounters(log_df, str(folder), rejects_path)
        assert collect_row_counts(actions_df) == multiset(
            ("D1", "MR1", "updated"), ("D1", "MR2", expected_action)
        )
        assert stored(spark, folder, "diagnosis", "month") == multiset(
            (None, 6), ("new", 6), ("keyless", 1), ("apart", 1)
        )
        assert collect_row_counts(
            spark.read.parquet(rejects_path), "line_id", "bundle_no"
        ) == multiset((3, 2), (4, 1))
    assert unaffected_files < list_data_files(folder)


def test_reconcile_classifies_visits_as_new_same_or_changed(spark):
    def make_log(*bundles):
        return line_log(
            spark,
            [
                make_line(line_id, document(bundle))
                for line_id, bundle in enumerate(bundles)
            ],
        )

    history_df = make_log(
        *(
            resources(record="same", diagnosis=diagnosis)
            for diagnosis in ("Flu", "Cold")
        ),
        resources(record="changed", diagnosis=None),
        resources(record="changed", services=["ECG", None]),
    )
    incoming_df = make_log(
        *(
            resources(record=record_id)
            for record_id in ("new", "new", "same", "changed")
        )
    )
    assert collect_row_counts(
        merges.reconcile_landing(incoming_df, delivered_encounters(history_df)).drop(
            "id"
        )
    ) == multiset(
        ("new", 2, 0, "new", None),
        ("same", 1, 2, "same", None),
        ("changed", 1, 2, "changed", "diagnosis,services"),
    )


@pytest.fixture
def fragmented(spark, folder):
    """Write small files: four appends of seven duplicate rows on Jan 1 and one row on Jan 2, then one row on Jan 3."""
    for i in range(4):
        rows = [encounter(day(0), services=["b", None, "a"])] * 7 + [
            encounter(day(1), id=str(i))
        ]
        append_encounters(encounters(spark, rows), str(folder))
    append_encounters(encounters(spark, [encounter(day(2))]), str(folder))
    return stored(spark, folder)


def test_compaction_minimizes_file_count_and_preserves_rows(spark, folder, fragmented):
    assert compact_encounter_table(
        spark, str(folder), through=day(0), rows_per_file=10
    ) == [day(0)]
    assert compact_encounter_table(spark, str(folder), rows_per_file=10) == [day(1)]
    assert compact_encounter_table(spark, str(folder), rows_per_file=10) == []
    files_df = data_files(scan_encounters(spark, str(folder)))
    assert collect_row_counts(files_df, "day", "file_rows") == multiset(
        (1, 10), (1, 10), (1, 8), (2, 4), (3, 1)
    )
    assert stored(spark, folder) == fragmented
    assert not any(folder.glob("_rewrites/*"))


@pytest.mark.parametrize("next_job", ["compact", "append"])
def test_interrupted_compaction_recovers_without_data_loss(
    spark, folder, fragmented, monkeypatch, next_job
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(folder / "year=2024/month=1/day=1")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(EncounterTable, "_overwrite", delete_partition_and_fail)
        compact_encounter_table(spark, str(folder))
    assert stored(spark, folder) == fragmented

    incoming_df = encounters(
        spark, [encounter(day(0), id="later")] if next_job == "append" else []
    )
    if next_job == "append":
        append_encounters(incoming_df, str(folder))
    compact_encounter_table(spark, str(folder))
    assert stored(spark, folder) == fragmented + collect_row_counts(incoming_df)
    assert set(Counter(path.parent for path in list_data_files(folder)).values()) == {1}


def test_stream_can_append_to_another_partition_during_compaction(
    spark, folder, fragmented, monkeypatch
):
    original_overwrite = EncounterTable._overwrite
    overwrite_calls = []
    incoming_df = encounters(spark, [encounter(day(9))])

    def append_then_overwrite(table, *args):
        overwrite_calls.append(table)
        EncounterTable(spark, str(folder)).append_batch(incoming_df, "batch")
        original_overwrite(table, *args)

    monkeypatch.setattr(EncounterTable, "_overwrite", append_then_overwrite)
    compact_encounter_table(spark, str(folder), through=day(2))
    assert len(overwrite_calls) == 1
    assert stored(spark, folder) == fragmented + collect_row_counts(incoming_df)


def test_rebuild_rejects_non_empty_target_table(spark, folder):
    df = encounters(
        spark,
        [encounter(services=[]), encounter(services=[]), encounter(services=None)],
    )
    deduplicated_df = rebuilds.drop_replayed_encounters(df, str(folder))
    assert collect_row_counts(deduplicated_df, "services", "copies") == multiset(
        ((), 2), (None, 1)
    )
    with pytest.raises(ValueError, match="already holds rows"):
        rebuilds.drop_replayed_encounters(df, str(folder))


def test_row_count_check_detects_row_in_wrong_partition(spark):
    before_df, after_df = (
        encounters(spark, [encounter(day(0)), encounter(day(offset))])
        for offset in (1, 2)
    )
    with pytest.raises(
        rebuilds.RowCountMismatch, match=r"2024-01-02: -1 rows, 2024-01-03: \+1 rows"
    ):
        rebuilds.check_rows_per_day(before_df, after_df)


def test_summary_applies_delivery_once_across_runs(spark, folder):
    delivery_df = line_log(
        spark, [make_line(1, document(resources(), resources(diagnosis=None)))]
    )
    summary = DailySummary(spark, str(folder))
    history = [encounter("2024-06-01", faculty="Cardio", diagnosis="Flu"), encounter()]
    assert summary.add_history(encounters(spark, history))
    assert summary.add_delivery(delivery_df, "history")

    reopened = DailySummary(spark, str(folder))
    assert not reopened.add_delivery(delivery_df, "history")
    assert reopened.deliveries() == ["history"]
    delivery_date = date(2024, 6, 1)
    assert collect_row_counts(reopened.read()) == multiset(
        (delivery_date, "Cardio", "Flu", 2),
        (delivery_date, "Cardio", None, 1),
        (day(0), None, None, 1),
    )


def test_repairs_shifted_location_columns_unless_ambiguous(spark, folder):
    unshifted = [("General", "Cardio", "R1")] * 3 + [
        ("tie", "Cardio", "R1"),
        ("General", "tie", None),
        (None, None, None),
    ]
    shifted = [
        ("Cardio", "R1", None),
        ("a name list", "General", "Cardio"),
        ("Cardio", "General", "R1"),
    ]
    rows = [
        encounter(hospital_name=hospital, faculty=faculty, room=room)
        for hospital, faculty, room in unshifted + shifted
    ]
    repaired_df = rebuilds.repair_shifted_roles(encounters(spark, rows), str(folder))
    assert collect_row_counts(
        repaired_df, "hospital_name", "faculty", "room", "shift"
    ) == multiset(
        *((*location, "none") for location in unshifted),
        (None, "Cardio", "R1", "left"),
        ("General", "Cardio", None, "right"),
        (None, "Cardio", "General", "left"),
    )


def test_surrogate_keys_follow_first_seen_order_and_stay_stable_with_newer_data(
    spark, tmp_path
):
    rows = [
        encounter(
            day(0),
            id="a",
            patient_id="Z",
            doctor_name="Dr B",
            requester="Dr A",
            services=["x", None, "", "x"],
        ),
        encounter(day(0), id="b", hospital_name="H", diagnosis="", services=[]),
        encounter(
            day(1), id="c", patient_id="A", doctor_name="Dr A", hospital_name="A"
        ),
    ]
    expected = [
        ("a", 1, 2, 1, 0, 2, (2, 0, 1, 2)),
        ("b", 0, 0, 0, 1, 1, ()),
        ("c", 2, 1, 0, 0, 3, None),
    ]
    for count in (2, 3):
        fact_df = mart.build_star_schema(
            encounters(spark, rows[:count] * 2), str(tmp_path / str(count))
        )
        assert collect_row_counts(
            fact_df.drop("medical_record_id", "ingest_date")
        ) == multiset(*expected[:count] * 2)
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "3/dim_patient"))
    ) == multiset((1, "Z", day(0)), (2, "A", day(1)))


@pytest.mark.parametrize(
    "failing", ["_register_partitions", "rewrite_days", "_overwrite"]
)
def test_archive_moves_full_patient_histories_and_recovers_from_failure(
    spark, tmp_path, folder, monkeypatch, failing
):
    retained = [
        ("back", 1),
        ("back", 3),
        ("back", 10),
        ("P-WALKIN", 10),
        (None, 10),
        ("", 10),
    ]
    archived = [
        ("gone", 1),
        ("gone", 1),
        ("gone", 9),
        ("P-WALKIN", 1),
        (None, 1),
        ("", 1),
    ]
    rows = [
        encounter(day(day_of_month - 1), patient_id=patient)
        for patient, day_of_month in retained + archived
    ]
    append_encounters(encounters(spark, rows), str(folder))
    unaffected_files = {
        path
        for path in list_data_files(folder)
        if path.parent.name in ("day=3", "day=10")
    }
    args = spark, str(folder), str(tmp_path / "archive"), day(9)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(EncounterTable, failing, Mock(side_effect=OSError))
        retention.archive_inactive_patients(*args)
    assert retention.archive_inactive_patients(*args) == len(archived)
    files = list_data_files(folder)
    assert retention.archive_inactive_patients(*args) == 0
    assert unaffected_files < files == list_data_files(folder)
    assert stored(spark, folder, "patient_id", "day") == multiset(*retained)
    assert stored(spark, tmp_path / "archive", "patient_id", "day") == multiset(
        *archived
    )


def append_large_visits(spark, folder):
    """Append two days of visits, with P0 only on the first. Return the total size of the random addresses in bytes."""
    rng = Random(0)
    rows = [
        encounter(
            day(n % 2),
            id=f"D{n}",
            medical_record_id="MR1",
            patient_id=f"P{(n + 1) // 2}",
        )
        for n in range(1000)
    ]
    append_encounters(
        encounters(
            spark, [row | {"address": rng.randbytes(2000).hex()} for row in rows]
        ),
        str(folder),
    )
    return 4000 * len(rows)
