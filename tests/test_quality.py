"""Tests for data quality checks and their side outputs: quarantined lines and inferred schemas."""

import json

from pyspark.sql.types import StructType

from tests.building import (
    multiset,
    document,
    make_line,
    line_log,
    resources,
    collect_row_counts,
)
from wardlight.quality.lines import validate_bundle_lines
from wardlight.quality.schema_discovery import infer_bundle_schema, load_schema


def make_line_log(spark, *payloads):
    return line_log(
        spark, [make_line(line_id, payload) for line_id, payload in enumerate(payloads)]
    )


def test_quarantine_is_idempotent_and_preserves_raw_text(spark, tmp_path):
    # The second line is intentionally malformed.
    payloads = [
        " \t",
        '{"id":',
        document(),
        document(resources(), id=None),
        document(resources(), []),
    ]
    for _ in range(2):
        validated_df = validate_bundle_lines(
            make_line_log(spark, *payloads), str(tmp_path)
        )
    assert collect_row_counts(
        validated_df, "status", "id", "bundle_count", "entry_count"
    ) == multiset(
        ("blank", None, 0, 0),
        ("malformed", None, 0, 0),
        ("no_bundles", "D1", 0, 0),
        ("no_id", None, 1, 8),
        ("ok", "D1", 2, 8),
    )
    quarantined_df = spark.read.parquet(str(tmp_path))
    assert collect_row_counts(quarantined_df, "json_text", "status") == multiset(
        *zip(payloads, ["blank", "malformed", "no_bundles"])
    )
    assert "file_name" in quarantined_df.columns


def test_saved_schema_falls_back_to_string_for_conflicting_types(spark, tmp_path):
    lines_df = make_line_log(
        spark,
        '{"mixed": [{"text": "a"}], "whole": 1, "part": 1, "list": [{"on": true}], "none": null, "a.b": {}}',
        '{"mixed": "plain", "whole": null, "part": 0.5, "list": [{"more": []}]}',
        '{"cut": ',
    )
    paths_df = infer_bundle_schema(lines_df, str(tmp_path / "schema"))
    assert collect_row_counts(
        paths_df.filter("conflicting"), "path", "json_type"
    ) == multiset(("mixed", "array"), ("mixed", "string"))
    assert load_schema(spark, str(tmp_path / "schema")) == StructType.fromDDL(
        "`a.b` string, list array<struct<more: array<string>, on: boolean>>, mixed string, none string, "
        "part double, whole bigint"
    )


def test_schema_inference_handles_unpaired_surrogate_in_key(spark):
    assert collect_row_counts(
        infer_bundle_schema(make_line_log(spark, '{"a\\ud800": 1}', '{"b": NaN}')),
        "path",
    ) == multiset(("a?",))


def test_schema_inference_finds_deeply_nested_fields(spark):
    paths_df = infer_bundle_schema(
        make_line_log(spark, '{"a":[' * 60 + "1" + "]}" * 60)
    )
    assert collect_row_counts(
        paths_df.filter("json_type = 'number'"), "path"
    ) == multiset((".".join(["a[]"] * 60),))


def test_schema_inference_handles_high_cardinality_keys(spark, tmp_path):
    payloads = [
        json.dumps({"seen": {f"{line_id}-{i}": 1 for i in range(10_000)}})
        for line_id in range(11)
    ]
    assert (
        infer_bundle_schema(
            make_line_log(spark, *payloads), str(tmp_path / "schema")
        ).count()
        == 110_001
    )
    assert len(load_schema(spark, str(tmp_path / "schema"))["seen"].dataType) == 110_000
