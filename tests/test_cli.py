"""End-to-end CLI tests, from landing files to exported reports."""

import json
import uuid

import pytest

from tests.building import (
    document,
    encounter,
    encounters,
    write_landing_file,
    make_line,
    line_log,
    resources,
)
from wardlight.cli import main
from wardlight.sources.encounter_table import append_encounters


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `@name` to a path under `tmp_path` and returns the captured stdout."""

    def run_command(command):
        main(
            [
                str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_ingest_backfill_compact_and_report(run, tmp_path):
    write_landing_file(
        tmp_path / "landing", "arrival_date=2024-06-01/a.json", document(resources())
    )
    run(
        "ingest --landing @landing --table @table --checkpoint @checkpoint --run-date 2024-06-01 --once"
    )
    run("backfill --landing @landing --table @table")
    assert run("compact --table @table") == "compacted: 2024-06-01\n"
    run(
        "report patients_by_faculty --table @table --start 2024-6-1 --end 2024-6-1 --save-to @out"
    )
    (part_file,) = tmp_path.glob("out/part-*")
    assert json.loads(part_file.read_text()) == {
        "faculty": "Cardio",
        "patient_count": 2,
    }


def test_migrate_upsert_and_export(run, tmp_path, awkward_dir):
    log_args = f"--line-log {awkward_dir}/bundle_lines.parquet"
    date_args = "--start 2024-01-01 --end 2024-06-30"
    run(f"migrate --text-table {awkward_dir}/encounter_text.parquet --new-table @table")
    assert "changed" in run(f"reconcile {log_args} --table @table")
    assert "updated" in run(f"upsert {log_args} --table @table --set-aside @rejects")
    run("deduplicate --table @table --new-table @clean")
    run(f"export-reports --table @clean {date_args} --output @reports")
    run(f"export-encounters --table @clean {date_args} --output @reports/encounters")
    run(f"crosstab --table @clean {date_args} --save-to @reports/genders")
    assert len(list(tmp_path.glob("reports/*/_SUCCESS"))) == 12
    assert "reversed" in run(
        f"backlog validate --requests {awkward_dir}/report_requests.parquet --table @clean"
    )


def test_load_and_report_then_reload(run, tmp_path):
    write_landing_file(
        tmp_path / "landing", "arrival_date=2024-06-01/a.json", document(resources())
    )
    run(
        "load-and-report --landing @landing --table @table --start 2024-6-1 --end 2024-6-1 --output @rates"
    )
    (part_file,) = tmp_path.glob("rates/part-*")
    assert json.loads(part_file.read_text())["disease_rate"] == 1
    assert run("reload --landing @landing --table @table") == "rebuilt: 2024-06-01\n"


def test_validate_lines_refresh_summary_and_flag_returns(spark, run, tmp_path):
    line_log(
        spark, [make_line(1, document(resources())), make_line(2, "")]
    ).write.parquet(str(tmp_path / "log"))
    append_encounters(
        encounters(spark, [encounter("2024-05-31", patient_id="P1")]),
        str(tmp_path / "table"),
    )
    assert "blank" in run("validate-lines --line-log @log --set-aside @quarantine")
    assert "resource.name" in run("infer-schema --line-log @log --output @schema.json")
    assert run("build-summary --table @table --output @summary") == "built\n"
    refresh_command = (
        "refresh-summary --line-log @log --delivery first --output @summary"
    )
    assert [run(refresh_command), run(refresh_command)] == [
        "applied\n",
        "already applied\n",
    ]
    run(
        "flag-returns --line-log @log --table @table --output @alerts --checkpoint @checkpoint --once"
    )
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == 1


def test_take_over_repair_build_mart_and_archive(spark, run, tmp_path):
    table = f"encounters_{uuid.uuid4().hex}"
    append_encounters(
        encounters(spark, [encounter("2020-01-01", patient_id="gone")]), table
    )
    write_landing_file(tmp_path / "landing", "a.json", document(resources()))
    run(
        f"take-over --landing @landing --table {table} --checkpoint @checkpoint --run-date 2024-06-01 --once"
    )
    assert "none" in run(f"repair-roles --table {table} --new-table @repaired")
    run("build-mart --table @repaired --output @mart")
    assert spark.read.parquet(str(tmp_path / "mart/fact_encounter")).count() == 2
    assert (
        run(f"archive --table {table} --archive @archive --cutoff 2024-01-01")
        == "archived: 1\n"
    )


def test_watch_and_show_live(spark, run, tmp_path):
    line_log(
        spark, [make_line(1, document(resources()), sent=1, sender="north")]
    ).write.parquet(str(tmp_path / "log"))
    run(
        "watch sender-sessions --line-log @log --output @live --checkpoint @checkpoint --once"
    )
    assert "north" in run("show-live sender-sessions --output @live")


def test_predefined_query_runs_on_data_dir(run, awkward_dir):
    assert "Cardio" in run(f"query patients_by_faculty --data {awkward_dir}")


@pytest.mark.parametrize(
    "dates",
    [
        "--start 2024-01-02 --end 2024-01-01",
        "--start soon --end 2024-01-01",
        "--start 2024-01-01",
    ],
)
def test_invalid_date_range_exits_with_usage_error(run, dates):
    with pytest.raises(SystemExit) as exc_info:
        run(f"report total_patients --table @table {dates}")
    assert exc_info.value.code == 2
