"""Tests for the CRF against brute-force enumeration, and the tagger on held-out texts. Toxic words are synthetic."""

from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import multiset, make_df, collect_row_counts
from tests.llm.texts import (
    documents,
    preserves_colliding_columns,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from wardlight.llm.crf import forward_backward
from wardlight.llm.queries import load, toxicity_scores
from wardlight.llm.toxicity import (
    fit_span_tagger,
    fit_toxicity,
    mark_toxic_words,
    score_toxicity,
)


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 9.0])
def test_marginals_match_brute_force_enumeration(coupling):
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 9, 70)
    emissions = rng.normal(-2, 4, lengths.sum())
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for scores in np.split(emissions, np.cumsum(lengths)[:-1]):
        tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
        adjacent_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ scores + coupling * adjacent_pairs)
        marginals.extend(weights @ tag_sequences / weights.sum())
        expected_pairs = expected_pairs + weights @ adjacent_pairs / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    actual = forward_backward(emissions, lengths, coupling)
    assert actual.inside == pytest.approx(marginals)
    assert (actual.inside_pairs, actual.log_partition) == pytest.approx(
        (expected_pairs, log_partition)
    )


def test_tags_toxic_phrase_but_not_its_words_in_isolation(spark):
    rng, toxic_phrase = Random(0), "Blorp snarf"

    def make_example(phrase):
        prefix = random_text(rng, 15, "east") + " "
        spans = [{"start": len(prefix), "end": len(prefix + phrase)}] * (
            phrase == toxic_phrase
        )
        return f"{prefix}{phrase} {random_text(rng, 15)}", spans

    train_rows = [
        make_example(phrase)
        for phrase in (toxic_phrase, "blorp", "snarf")
        for _ in range(60)
    ]
    train_rows += [
        (None, []),
        ("unmarked", None),
        ("", [{"start": 5, "end": None}, {"start": 3, "end": 99}, None]),
    ]
    model = fit_span_tagger(
        make_df(
            spark, train_rows, "text string, spans array<struct<start: int, end: int>>"
        )
    )

    test_texts = [
        make_example(phrase)[0] for phrase in (toxic_phrase, "blorp", "snarf")
    ]
    test_texts.append(f"{random_text(rng, 90_000)} \U0001f600{toxic_phrase}")
    scored = score_toxicity(
        with_colliding_columns(
            documents(spark, [*enumerate(test_texts), *edge_case_rows()])
        ),
        model,
    ).collect()
    flagged = {
        row.doc_id: [row.text[start:end] for start, end in row.spans]
        for row in scored
        if row.score >= 0.5 or row.spans
    }
    assert flagged == {0: [toxic_phrase], 3: [toxic_phrase]}
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == bool(row.spans) for row in scored
    )
    assert len(scored) == len(test_texts) + len(
        edge_case_rows()
    ) and preserves_colliding_columns(scored)


def test_document_labels_mark_only_toxic_words_despite_near_duplicates(spark):
    rng = Random(0)
    duplicate_text = f"{random_text(rng, 9)} rarity {random_text(rng, 9)} blorp"
    rows = [
        (f"{random_text(rng, 20)} Blorp {random_text(rng, 20)}", True)
        for _ in range(30)
    ]
    rows += [(f"{duplicate_text} {random_text(rng, 1)}", True) for _ in range(30)]
    rows += [(random_text(rng, 40), False) for _ in range(300)] + [
        (None, True),
        ("blorp", None),
    ]
    annotated = mark_toxic_words(
        make_df(spark, rows, "text string, toxic boolean")
    ).collect()
    assert multiset(
        *(row.text[start:end].lower() for row in annotated for start, end in row.spans)
    ) == {"blorp": 60}
    assert len(annotated) == 360


def test_model_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, ["some words", None])
    model = fit_toxicity(
        docs, make_df(spark, [(0, None), (None, 1)], "doc_id bigint, toxic int")
    )
    assert collect_row_counts(
        score_toxicity(docs, model).select(F.col("score") < 0.5)
    ) == multiset((True,), (True,))
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    labels = load(spark, str(data_root / "sf0.1"), "labels")
    held_out_labels = {
        doc_id: toxic
        for doc_id, _, toxic in labels.collect()
        if crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_label = F.when(
        F.col("doc_id").isin(*held_out_labels), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")

    scored = toxicity_scores(spark, str(tmp_path)).collect()
    assert len(scored) == load(spark, str(tmp_path), "documents").count()
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    toxic, non_toxic = (
        [row for row in scored if held_out_labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert all(row.held_out for row in toxic + non_toxic)
    assert (
        np.mean([row.predicted for row in toxic]) >= 0.9
        and np.mean([row.predicted for row in non_toxic]) <= 0.01
    )
