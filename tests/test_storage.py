"""Tests for the encounter table, idempotent appends and keyed tables."""

import uuid
from datetime import date

import pytest

from tests.building import (
    multiset,
    list_data_files,
    day,
    encounter,
    encounters,
    make_df,
    collect_row_counts,
)
from wardlight.files import HadoopFileSystem
from wardlight.sources.appends import IdempotentAppender
from wardlight.sources.encounter_table import (
    EncounterTable,
    append_encounters,
    scan_encounters,
)
from wardlight.sources.keyed_table import KeyedTable

ROWS = [
    encounter(day(0), id="a", diagnosis="", services=["x", None, "x"]),
    encounter(day(0), id="b", services=[]),
    encounter(day(31), id=None, diagnosis='say "hi",\n'),
]


@pytest.fixture(params=["folder", "catalog"])
def table(request, tmp_path):
    return (
        str(tmp_path / "the table")
        if request.param == "folder"
        else f"encounters_{uuid.uuid4().hex}"
    )


def test_append_creates_table_and_preserves_values(spark, table):
    for _ in range(2):
        append_encounters(encounters(spark, ROWS), table)
    assert collect_row_counts(scan_encounters(spark, table)) == collect_row_counts(
        encounters(spark, ROWS * 2)
    )
    assert scan_encounters(spark, table, ["day", "id"]).columns == ["day", "id"]
    assert scan_encounters(spark, table, {"id": "patient"}).columns == ["patient"]


def test_append_writes_one_file_per_date_partition(spark, tmp_path):
    append_encounters(encounters(spark, ROWS).repartition(3), str(tmp_path))
    partition_dirs = sorted(
        str(path.parent.relative_to(tmp_path)) for path in list_data_files(tmp_path)
    )
    assert partition_dirs == ["year=2024/month=1/day=1", "year=2024/month=2/day=1"]


def test_only_catalog_tables_support_non_parquet_appends(spark, tmp_path):
    table_name = f"encounters_{uuid.uuid4().hex}"
    append_encounters(encounters(spark, ROWS), table_name, format="orc")
    assert collect_row_counts(scan_encounters(spark, table_name)) == collect_row_counts(
        encounters(spark, ROWS)
    )
    with pytest.raises(ValueError, match="needs Parquet"):
        EncounterTable(spark, table_name).replace_days(encounters(spark, ROWS))
    with pytest.raises(ValueError, match="always Parquet"):
        append_encounters(encounters(spark, ROWS), str(tmp_path), format="orc")


def test_rewrite_days_can_move_all_rows_out_of_source_partition(spark, table):
    target = EncounterTable(spark, table)
    target.append(encounters(spark, ROWS))
    moved_df = target.read().filter("month = 1").replace(1, 5, "day")
    target.rewrite_days(moved_df, [day(0), date(2024, 1, 5)])
    assert collect_row_counts(target.read(), "id", "month", "day") == multiset(
        ("a", 1, 5), ("b", 1, 5), (None, 2, 1)
    )


def test_retry_completes_partial_append(spark, tmp_path, monkeypatch):
    df = make_df(spark, [(1, 1), (2, 2), (3, 3)], "value int, part int")
    original_move = HadoopFileSystem.move
    completed_moves = []

    def fail_after_first_move(fs, source, target):
        if completed_moves:
            raise OSError("stopped")
        completed_moves.append(original_move(fs, source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "move", fail_after_first_move)
        IdempotentAppender(spark, str(tmp_path), ["part"]).append(df, "a/b*")

    appender = IdempotentAppender(spark, str(tmp_path), ["part"])
    assert appender.append(df, "a/b*") is False
    assert collect_row_counts(
        appender.read("value int, part int")
    ) == collect_row_counts(df)
    assert appender.append(df, "a") is True
    assert sorted(appender.names()) == ["a", "a/b*"]


def test_keyed_table_upsert_keeps_latest_rows_per_key(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path / "live"), schema, ["key"], fold_every=2)
    assert collect_row_counts(table.read()) == multiset()
    changes = [
        [("a", 1), ("a", 2), (None, 1)],
        [("b", 1)],
        [("a", 3)],
        [(None, 2)],
        [(None, 2)],
    ]
    for version, rows in zip([0, 1, 2, 3, 3], changes):
        table.upsert(make_df(spark, rows, schema), version, "one-stream")

    assert collect_row_counts(table.read()) == multiset(("a", 3), ("b", 1), (None, 2))
    assert collect_row_counts(table.read(before=2)) == multiset(
        ("a", 1), ("a", 2), ("b", 1), (None, 1)
    )
    assert not any("/1-changes" in path for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(make_df(spark, [], schema), 3, "another-stream")

    table.upsert(make_df(spark, [], schema), 4, "one-stream")
    assert collect_row_counts(table.read()) == multiset(("a", 3), ("b", 1), (None, 2))
    assert sorted(path.name[0] for path in tmp_path.glob("live/*")) == [
        "1",
        "2",
        "3",
        "4",
    ]
