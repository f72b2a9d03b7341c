"""Tests for the five corpus pipeline stages. The email address and benchmark item are synthetic."""

from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import multiset, make_df, collect_row_counts
from tests.llm.texts import (
    preserves_colliding_columns,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_input_datasets(spark, data_dir, docs, benchmark_text):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, [(0, benchmark_text)], "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    rng = Random(0)
    benchmark_text = random_text(rng, 20, "south")
    original = random_text(rng, 1500, "south")
    pii_prefix = random_text(rng, 50, "south")
    cases = [
        (1, original),
        (2, original),
        (3, f"{original} bi"),
        (4, f"{random_text(rng, 50, 'south')} {benchmark_text}"),
        (5, f"{pii_prefix} pat@clinic.test"),
        (6, "12345 !!!"),
    ]
    rows = [(*row, "south", "web", len(row[1])) for row in cases]
    rows += [
        (doc_id, text, "north" if doc_id == 903 else None, None, None)
        for doc_id, text in edge_case_rows()
    ]
    docs = with_colliding_columns(make_df(spark, rows, DOCUMENT_SCHEMA)).withColumns(
        dict.fromkeys(["score", "spans", "length"], F.lit(7))
    )
    write_input_datasets(spark, tmp_path, docs, benchmark_text)

    retained_edge_case_ids = [903, 904, 904, None, -(2**63)]
    expected_ids_by_stage = [[1, 2, 3, 4, 5, 904], [1, 4, 5], [1, 5], [1, 5]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, expected_ids_by_stage
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_docs = docs
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes and preserves_colliding_columns(
            docs.collect()
        )
        assert collect_row_counts(docs, "doc_id", "score", "spans") == multiset(
            *((doc_id, 7, 7) for doc_id in expected_ids + retained_edge_case_ids)
        )
    masked = f"{pii_prefix} [EMAIL]"
    assert collect_row_counts(
        docs.filter("doc_id IN (1, 5)"), "text", "n_chars"
    ) == multiset((original, len(original)), (masked, len(masked)))

    columns = ["doc_id", "piece", "length", "ids_crc32"]
    packed = collect_row_counts(corpus_pipeline.run(spark, str(tmp_path)), *columns)
    assert packed == collect_row_counts(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)), *columns
    )
    assert {row[0] for row in packed} == {1, 5, *retained_edge_case_ids}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_input_datasets(
        spark, tmp_path, make_df(spark, [], DOCUMENT_SCHEMA), "an item"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
