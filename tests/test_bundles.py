"""Tests for parsing JSON lines and landing files into encounter rows."""

import json
import os
from datetime import date

from pyspark.sql import functions as F

from tests.building import (
    multiset,
    document,
    make_df,
    timestamp_at_hour,
    write_landing_file,
    resources,
    collect_row_counts,
)
from wardlight.operators.bundles import flatten_encounters, stamp_ingest_date
from wardlight.operators.lines import flatten_lines, parse_lines
from wardlight.operators.resources import list_bundle_resources
from wardlight.quality.schema_discovery import infer_bundle_schema, load_schema
from wardlight.schema import DATA_COLUMNS, DOCUMENT_SCHEMA
from wardlight.sources.datasets import load
from wardlight.sources.landing import read_bundles, read_landed_lines
from wardlight.sources.working_copies import create_landing_dir

DEFAULT_ROW = dict(
    zip(
        DATA_COLUMNS,
        [
            *(
                "D1",
                "INS1",
                "P1",
                "MR1",
                "Pat Example",
                "male",
                "15-06-2006",
                "1 Test Road",
                "Dr A",
            ),
            *("Cardio", "R1", "General", "Flu", "Dr B", ["ECG"]),
        ],
    )
)


def make_lines_df(spark, *lines):
    return make_df(spark, [(line,) for line in lines], "json_text string")


def collect_flattened(spark, *lines):
    return [
        row.asDict() for row in flatten_lines(make_lines_df(spark, *lines)).collect()
    ]


def resources_without(resource_type):
    return [
        resource
        for resource in resources()
        if resource["resourceType"] != resource_type
    ]


def test_returns_one_row_per_bundle(spark):
    assert collect_flattened(spark, document(resources(), resources())) == [
        DEFAULT_ROW,
        DEFAULT_ROW,
    ]


def test_each_column_can_be_parsed_independently(spark):
    for name, value in DEFAULT_ROW.items():
        assert flatten_lines(
            make_lines_df(spark, document(resources())), columns=[name]
        ).collect() == [(value,)]


def test_missing_name_shifts_subsequent_roles(spark):
    shifted = {
        "doctor_name": None,
        "hospital_name": "Cardio",
        "faculty": "R1",
        "room": None,
    }
    assert collect_flattened(spark, document(resources_without("Practitioner"))) == [
        DEFAULT_ROW | shifted
    ]


def test_extra_practitioner_shifts_raw_json_into_hospital_name(spark):
    default_resources = resources()
    shifted = {
        "hospital_name": '[{"text":"Dr A"}]',
        "faculty": "General",
        "room": "Cardio",
    }
    assert collect_flattened(
        spark, document([*default_resources[:4], *default_resources[3:]])
    ) == [DEFAULT_ROW | shifted]


def test_services_preserve_order_duplicates_and_nulls(spark):
    rows = collect_flattened(
        spark,
        document(
            resources(services=["Xray", None, "ECG", "Xray"]),
            resources_without("ServiceRequest"),
        ),
    )
    assert [row["services"] for row in rows] == [["Xray", None, "ECG", "Xray"], []]
    assert [row["requester"] for row in rows] == ["Dr B", None]


def test_empty_bundle_returns_one_row(spark):
    line = json.dumps(
        {"id": "D1", "transactions": {"entry": [{"entry": []}, {}, None]}}
    )
    null_row = dict.fromkeys(DATA_COLUMNS) | {"id": "D1"}
    assert collect_flattened(spark, line) == [
        null_row | {"services": []},
        null_row,
        null_row,
    ]


def test_only_well_formed_json_objects_produce_rows(spark):
    # These lines are intentionally malformed.
    valid_line = document(resources(), resources())
    truncated = [
        fragment
        for length in range(1, len(valid_line))
        for fragment in (valid_line[:length], valid_line[length:])
    ]
    invalid_documents = [
        valid_line + " x",
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
        valid_line + "]}",
        valid_line.replace('"', "'"),
    ]
    syntax_errors = [
        valid_line.replace('"male"', token)
        for token in ("male", "NaN", '"ma\tle"', '"\\q"', '"male",', "01")
    ]
    assert (
        collect_flattened(
            spark,
            "",
            "null",
            document(),
            *truncated,
            *invalid_documents,
            *syntax_errors,
        )
        == []
    )


def test_schema_mismatch_nulls_only_affected_field(spark):
    valid_line = document(resources())
    rows = collect_flattened(
        spark,
        valid_line.replace('[{"text": "1 Test Road"}]', '{"text": "1 Test Road"}'),
        valid_line.replace('"entry": [{"resource"', '"entry": [7, "x", {"resource"'),
        "  "
        + valid_line.replace('"gender"', '"unknown": [{"deep": 1}], "gender"')
        + "\t",
    )
    assert rows == [DEFAULT_ROW | {"address": None}, DEFAULT_ROW, DEFAULT_ROW]


def test_malformed_line_cannot_escape_json_wrapper(spark):
    # These lines are intentionally malformed.
    valid_line = document(resources())
    mismatched_line = valid_line.replace('[{"text": "1 Test Road"}]', "{}")
    suffixes = [
        '],"x":[1',
        '],"frame_closed":true} junk',
        ",{}]} junk",
        f'],"values":[{valid_line}',
        ',{"x":[1',
        ",1]}",
    ]
    assert (
        collect_flattened(
            spark,
            *(
                line + suffix
                for line in (valid_line, mismatched_line)
                for suffix in suffixes
            ),
        )
        == []
    )


def test_reparsed_lines_preserve_rows_and_text_with_or_without_column_pruning(spark):
    bundle_resources = resources(
        faculty=[{"use": "official", "text": "[Dr] Y"}],
        diagnosis='{"not": "an object"}',
    )
    valid_line = document(bundle_resources).replace(
        '"gender"', '"unknown": 1, "unknown": 2, "gender"'
    )
    addresses = ['{"text": "1 Test Road"}', json.dumps('[{"text": "only a string"}]')]
    lines = [
        valid_line,
        *(
            valid_line.replace('[{"text": "1 Test Road"}]', address)
            for address in addresses
        ),
    ]
    expected = DEFAULT_ROW | {
        "faculty": '[{"use":"official","text":"[Dr] Y"}]',
        "diagnosis": '{"not": "an object"}',
    }
    assert collect_flattened(spark, *lines) == [
        expected,
        *[expected | {"address": None}] * 2,
    ]
    assert (
        flatten_lines(make_lines_df(spark, *lines), columns=["faculty"]).collect()
        == [(expected["faculty"],)] * 3
    )


def test_resources_are_listed_with_position_and_role(spark):
    result = list_bundle_resources(
        parse_lines(
            make_lines_df(spark, document([None, *resources()[1:], {"name": "Annex"}]))
        )
    )
    assert collect_row_counts(
        result, "entry_no", "role", "display_name", "identifier", "service"
    ) == multiset(
        (2, "patient", "Pat Example", "P1", None),
        (3, None, None, "MR1", None),
        (4, "doctor", "Dr A", None, None),
        (5, "hospital", "General", None, None),
        (6, "faculty", "Cardio", None, None),
        (7, "room", "R1", None, None),
        (8, None, None, None, "ECG"),
        (9, None, "Annex", None, None),
    )


def test_ingest_date_uses_given_date_or_defaults_to_today(spark):
    assert collect_row_counts(
        stamp_ingest_date(spark.range(1), "2024-2-9")
    ) == multiset((0, 2024, 2, 9))
    assert (
        stamp_ingest_date(spark.range(1))
        .filter(F.make_date("year", "month", "day") == F.current_date())
        .count()
        == 1
    )


def test_reads_files_with_declared_or_inferred_schema(spark, tmp_path):
    write_landing_file(tmp_path, "north/a.json", document(resources()), "not json")
    write_landing_file(tmp_path, "south/deep/b.json", document(resources()))
    for landing_path, schema in ((tmp_path, None), (tmp_path / "*", DOCUMENT_SCHEMA)):
        rows = flatten_encounters(
            read_bundles(spark, str(landing_path), schema)
        ).collect()
        assert [row.asDict() for row in rows] == [DEFAULT_ROW, DEFAULT_ROW]


def test_declared_inferred_and_saved_schemas_produce_same_rows(
    spark, medium_dir, tmp_path
):
    landing_dir = create_landing_dir(spark, medium_dir)
    infer_bundle_schema(
        load(spark, medium_dir, "bundle_lines"), str(tmp_path / "schema")
    )
    declared, inferred, saved = (
        collect_row_counts(flatten_encounters(read_bundles(spark, landing_dir, schema)))
        for schema in (
            DOCUMENT_SCHEMA,
            None,
            load_schema(spark, str(tmp_path / "schema")),
        )
    )
    assert declared == inferred == saved


def test_flattens_inferred_schema_with_type_conflicts_and_missing_fields(
    spark, tmp_path
):
    edge_case_resources = [
        {
            "address": [],
            "code": {"text": "no coding"},
            "name": [{"text": "Only"}],
            "birthDate": 1980,
        }
    ]
    cases = [
        [document(edge_case_resources, id=7)],
        [document(resources()), '{"transactions": {"entry": 1}}'],
        ["{}"],
    ]
    for i, lines in enumerate(cases):
        write_landing_file(tmp_path / str(i), "a.json", *lines)
        inferred = flatten_encounters(read_bundles(spark, str(tmp_path / str(i))))
        assert [row.asDict() for row in inferred.collect()] == collect_flattened(
            spark, *lines
        )


def test_arrival_date_uses_partition_or_falls_back_to_modification_time(
    spark, tmp_path
):
    write_landing_file(tmp_path, "arrival_date=2024-03-04/a.json", "a")
    write_landing_file(tmp_path, "b.json", "b")
    os.utime(tmp_path / "b.json", (0, timestamp_at_hour(30).timestamp()))
    assert collect_row_counts(read_landed_lines(spark, str(tmp_path))) == multiset(
        ("a", date(2024, 3, 4)), ("b", date(2024, 6, 2))
    )
