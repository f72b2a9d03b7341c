"""Tests for language identification: scoring, n-gram backoff and held-out accuracy."""

import math
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.building import multiset, make_df, collect_row_counts
from tests.llm.texts import (
    SYLLABLES,
    documents,
    preserves_colliding_columns,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from wardlight.llm.languages import (
    LanguageModel,
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from wardlight.llm.queries import document_languages, load

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def training():
    rng = Random(0)
    return [
        (random_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(3)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_languages(
        make_df(
            spark,
            [*training, (None, "north"), ("12", "digits"), ("bi bi bi", None)],
            LABELLED_SCHEMA,
        )
    )


def features(word, order):
    padded = word if order == 1 else f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def test_scores_back_off_from_words_to_character_ngrams(spark, training, model):
    counts = defaultdict(Counter)
    for text, language in training:
        for order in range(5):
            counts[language, order].update(
                feature for word in text.split() for feature in features(word, order)
            )

    def score_word(word, language):
        for order in (0, 4, 3, 2, 1):
            if in_vocab := [
                feature
                for feature in features(word, order)
                if any(feature in counts[lang, order] for lang in SYLLABLES)
            ]:
                freqs = counts[language, order]
                return sum(
                    math.log(max(1, freqs[feature] / freqs.total() * 1e6))
                    for feature in in_vocab
                ) / len(in_vocab)
        return 0

    rng = Random(1)
    texts = [
        random_text(rng, 4, lang) + suffix
        for lang in SYLLABLES
        for suffix in ("", " xñx", " www", " bi")
    ]
    for row in identify_languages(
        documents(spark, [text.upper() for text in texts]), model
    ).collect():
        words = texts[row.doc_id].split()
        odds = {
            lang: math.exp(sum(score_word(word, lang) for word in words) / len(words))
            for lang in SYLLABLES
        }
        assert (
            row.lang_pred == max(odds, key=odds.get) == list(SYLLABLES)[row.doc_id // 4]
        )
        assert row.score == pytest.approx(max(odds.values()) / (1 + sum(odds.values())))


def test_handles_edge_case_rows(spark, model):
    docs = with_colliding_columns(
        documents(spark, [*edge_case_rows(), (1, "12 ?\u0301"), (2, "ελληνικά")])
    )
    predictions = identify_languages(docs, model).collect()
    assert Counter(
        (row.doc_id, row.lang_pred, round(row.score, 2)) for row in predictions
    ) == multiset(
        *((doc_id, "und", 0) for doc_id in (900, 901, 902, 1)),
        *((doc_id, "north", 1) for doc_id in (903, 904, 904, 904, None)),
        (-(2**63), "south", 0.56),
        (2, "east", 0.25),
    )
    assert preserves_colliding_columns(predictions)
    assert collect_row_counts(
        filter_by_language_score(docs, model, 0.6), "doc_id"
    ) == multiset((903,), (904,), (904,), (904,), (None,))


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_languages(make_df(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["word", "1"])
    assert collect_row_counts(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == multiset(("und", 0), ("und", 0))
    assert collect_row_counts(filter_by_language_score(docs, empty_model)) == multiset(
        (0, "word")
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_large_model_join_matches_broadcast_result(spark, model, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(2)
    texts = [
        random_text(rng, 5, lang).title() + suffix
        for lang in SYLLABLES
        for suffix in ("", " xñx", " www", " bi bi")
    ]
    docs = with_colliding_columns(
        documents(
            spark, [*texts, "12 ?\u0301", "ελληνικά", "ka" * 5000, *edge_case_rows()]
        )
    )
    join_rows, broadcast_rows = (
        identify_languages(docs, model, broadcast_limit)
        .orderBy("doc_id", "text")
        .collect()
        for broadcast_limit in (10, 1_000_000)
    )
    assert [row[:-1] for row in join_rows] == [row[:-1] for row in broadcast_rows]
    assert [row.score for row in join_rows] == pytest.approx(
        [row.score for row in broadcast_rows], rel=1e-9
    )


def test_reloaded_model_gives_same_predictions(spark, training, model, tmp_path):
    model.entries.write.parquet(str(tmp_path / "model"))
    reloaded_model = LanguageModel(
        spark.read.parquet(str(tmp_path / "model")), model.longest_ngram
    )
    docs = make_df(spark, training, LABELLED_SCHEMA)
    assert collect_row_counts(
        identify_languages(docs, reloaded_model)
    ) == collect_row_counts(identify_languages(docs, model))


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = load(spark, medium_dir, "documents")
    labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 3 == 1]
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "secret").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = {
        row.doc_id: row for row in document_languages(spark, str(tmp_path)).collect()
    }
    assert (
        predictions.keys() == labels.keys()
        and [doc_id for doc_id in labels if predictions[doc_id].held_out]
        == held_out_ids
    )
    assert all(
        0 <= row.score <= 1 and row.lang_pred != "secret"
        for row in predictions.values()
    )
    assert sum(
        predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.99 * len(held_out_ids)
