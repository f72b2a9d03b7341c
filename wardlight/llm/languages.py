"""Word-based language identification, with backoff to progressively shorter character n-grams for unknown words.

Implements the method of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). The model is a DataFrame. A small model is broadcast and applied map-side; a larger one is
joined to the corpus vocabulary. Both strategies return the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    build_struct_lists,
    segment_ids,
    ranges,
    run_bounds,
    mix64,
)
from wardlight.llm.corpus import (
    map_batches,
    apply_text_udf,
    sanitize_text,
    row_key,
    settle,
    unique_column_name,
    text_batch_slices,
    with_lookup_columns,
)
from wardlight.llm.words import (
    SPACE_CODE_POINT,
    LETTERS,
    LETTERS_AND_MARKS,
    Words,
    folding,
    split_words,
)
from wardlight.plans.joins import salted_lookup_join

UNDETERMINED = "und"
_WHOLE_WORD_ORDER = 0
# About 40 MB in each Python worker.
_MAX_BROADCAST_ENTRIES = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A word and n-gram model. `entries` has one row per known (`feature`, `language`) pair and can be persisted.

    An entry's `gain` is the log ratio of the feature's frequency in that language to that of an unseen feature.
    """

    entries: DataFrame
    longest_ngram: int

    @property
    def backoff(self) -> tuple[int, ...]:
        """Feature orders in backoff sequence: the whole word, then n-grams from longest to shortest."""
        return _WHOLE_WORD_ORDER, *range(self.longest_ngram, 0, -1)


class _InMemoryModel:
    """An in-memory copy of a small model. The entries for feature n are at `bounds[n]:bounds[n + 1]`."""

    def __init__(self, model: LanguageModel):
        entries = model.entries.toArrow().sort_by("feature")
        languages = entries["language"].unique().sort()
        features = entries["feature"].to_numpy()
        self.backoff = model.backoff
        self.languages = languages.to_pylist()
        self.bounds = run_bounds(features).astype(np.int32)
        self.features = pd.Index(features[self.bounds[:-1]])
        self.entry_languages = pc.index_in(entries["language"], languages).to_numpy()
        self.entry_gains = entries["gain"].to_numpy()

    def mean_gains(
        self, features: np.ndarray, word_idx: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its known features, and a mask of words that have any."""
        feature_idx = self.features.get_indexer(features)
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        sizes = self.bounds[feature_idx + 1] - self.bounds[feature_idx]
        entry_idx = ranges(self.bounds[feature_idx], sizes)
        flat_idx = self.entry_languages[entry_idx].astype(
            np.int64
        ) * num_words + word_idx.repeat(sizes)
        gains = np.bincount(
            flat_idx, self.entry_gains[entry_idx], len(self.languages) * num_words
        )
        known_counts = np.bincount(word_idx, minlength=num_words)
        return (
            gains.reshape(len(self.languages), num_words) / np.maximum(known_counts, 1),
            known_counts > 0,
        )


def _extract_features(
    words: Words, word_idx: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' hashed n-grams and their indices into `word_idx`. Orders above 1 include word boundaries."""
    starts = words.starts[word_idx]
    ends = words.ends[word_idx]
    if order == _WHOLE_WORD_ORDER:
        sizes = np.ones(len(word_idx), np.int64)
    else:
        padding = int(order > 1)
        sizes = np.maximum(ends - starts + 2 * padding - order + 1, 0)
        starts = ranges(starts - padding, sizes)
        ends = starts + order
    return (mix64(words.substrings.between(starts, ends)) + np.uint64(order)).view(
        np.int64
    ), segment_ids(sizes)


def _distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct word, and the vocabulary id of every occurrence."""
    vocab_ids, unique_hashes = pd.factorize(words.hashes())
    unique_idx = np.empty(len(unique_hashes), np.int64)
    unique_idx[vocab_ids] = np.arange(len(vocab_ids))
    return unique_idx, vocab_ids


def _count_features(
    texts: pa.Array, language: pa.Scalar, longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    words = split_words(texts, LETTERS_AND_MARKS)
    unique_idx, vocab_ids = _distinct_words(words)
    word_counts = np.bincount(vocab_ids)
    for order in range(longest_ngram + 1):
        features, word_idx = _extract_features(words, unique_idx, order)
        feature_ids, unique_features = pd.factorize(features)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(unique_features)),
                "order": np.full(len(unique_features), order, np.int8),
                "feature": unique_features,
                "uses": np.bincount(feature_ids, word_counts[word_idx]).astype(
                    np.int64
                ),
            }
        )


def _compute_log_frequencies(labelled: DataFrame, longest_ngram: int) -> DataFrame:
    """Compute each feature's log relative frequency within its language and order, as `weight`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for batch_slice in text_batch_slices(texts, 1_000_000):
                    yield from _count_features(
                        texts[batch_slice], language, longest_ngram
                    )

    partial_counts = map_batches(
        labelled,
        count_partition,
        "language string, order tinyint, feature bigint, uses bigint",
    )
    counts = settle(
        partial_counts.groupBy("language", "order", "feature").agg(
            F.sum("uses").alias("uses")
        ),
        "features",
    )
    totals = settle(
        counts.groupBy("language", "order").agg(F.sum("uses").alias("total")),
        "feature_totals",
    )
    with_totals = salted_lookup_join(
        counts, totals, ["language", "order"], spread_by=["feature"]
    )
    return with_totals.select(
        "language", "feature", F.log(F.col("uses") / F.col("total")).alias("weight")
    )


def fit_languages(
    docs: DataFrame,
    label: str = "lang",
    longest_ngram: int = 4,
    unseen_frequency: float = 1e-6,
) -> LanguageModel:
    """Fit a model from word and character n-gram counts, ignoring rows where the `label` column is null.

    Unseen features are assumed to occur at `unseen_frequency`, so each language keeps only more frequent features.
    """
    labelled = docs.where(F.col(label).isNotNull()).select(
        F.col(label).cast("string").alias("language"), sanitize_text().alias("text")
    )
    gain = (F.col("weight") - math.log(unseen_frequency)).cast("float").alias("gain")
    entries = (
        _compute_log_frequencies(labelled, longest_ngram)
        .select("feature", "language", gain)
        .where(F.col("gain") > 0)
    )
    return LanguageModel(settle(entries, "language_model"), longest_ngram)


def _has_letter(words: Words) -> np.ndarray:
    return np.logical_or.reduceat(
        folding(LETTERS).take(words.symbols) != SPACE_CODE_POINT, words.text_starts
    )


def _word_gains(
    model: _InMemoryModel, words: Words, word_idx: np.ndarray
) -> np.ndarray:
    """Compute per-language gains for the selected words. Unknown words back off to their longest known n-grams."""
    gains = np.zeros((len(model.languages), len(word_idx)))
    unknown = np.arange(len(word_idx))
    for order in model.backoff:
        gains[:, unknown], is_known = model.mean_gains(
            *_extract_features(words, word_idx[unknown], order), len(unknown)
        )
        unknown = unknown[~is_known]
    return gains


def _predict(model: _InMemoryModel, texts: pa.Array) -> pa.Array:
    words = split_words(texts, LETTERS_AND_MARKS)
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        (unique_idx, vocab_ids), text_idx = _distinct_words(words), words.texts()
        gains = _word_gains(model, words, unique_idx)
        gain_sums = np.array(
            [
                np.bincount(text_idx, language_gains[vocab_ids], len(texts))
                for language_gains in gains
            ]
        )
        odds = np.exp(gain_sums / np.maximum(words.counts, 1))
        has_letter = _has_letter(words)
        labels[has_letter] = np.array(model.languages, object)[
            odds.argmax(axis=0)[has_letter]
        ]
        scores[has_letter] = (odds.max(axis=0) / (1 + odds.sum(axis=0)))[has_letter]
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences (`uses`) of each `word` per text, skipping texts with no letters."""
    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in text_batch_slices(batch["text"])
    ):
        words = split_words(rows["text"], LETTERS_AND_MARKS)
        (unique_idx, vocab_ids), normalized_text = _distinct_words(
            words
        ), words.symbols.tobytes().decode("utf-32-le")
        vocabulary = pa.array(
            [normalized_text[words.starts[i] : words.ends[i]] for i in unique_idx],
            pa.string(),
        )
        pair_keys, word_counts = np.unique(
            words.texts() * len(unique_idx) + vocab_ids, return_counts=True
        )
        text_idx, word_idx = np.divmod(pair_keys, len(unique_idx))
        counts = pa.record_batch(
            {
                "key": rows["key"].take(text_idx),
                "word": vocabulary.take(word_idx),
                "uses": word_counts,
            }
        )
        yield counts.filter(_has_letter(words)[text_idx])


def _extract_feature_lists(spellings: pa.Array, order: int) -> pa.Array:
    features, word_idx = _extract_features(
        split_words(spellings, LETTERS_AND_MARKS), np.arange(len(spellings)), order
    )
    return build_struct_lists(word_idx, len(spellings), feature=features)


def _vocabulary_gains(vocabulary: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the nonzero `gain` per `word` and `language`. Backoff stops at the first order with a known feature."""
    gains_per_order, unknown_words = [], vocabulary
    for order in model.backoff:
        unknown_words = settle(unknown_words, "unknown_words")
        feature_lists = apply_text_udf(
            partial(_extract_feature_lists, order=order),
            "array<struct<feature: bigint>>",
            F.col("word"),
        )
        features = unknown_words.select("word", F.posexplode(feature_lists)).select(
            "word", "pos", "col.feature"
        )
        matches = settle(
            salted_lookup_join(features, model.entries, ["feature"], ["word", "pos"]),
            "known_features",
        )
        known_counts = matches.groupBy("word").agg(
            F.count_distinct("pos").alias("known")
        )
        gain_sums = (
            matches.groupBy("word", "language")
            .agg(F.sum("gain").alias("sum"))
            .join(known_counts, "word")
        )
        gains_per_order.append(
            gain_sums.select(
                "word", "language", (F.col("sum") / F.col("known")).alias("gain")
            )
        )
        unknown_words = unknown_words.join(known_counts, "word", "left_anti")
    return settle(reduce(DataFrame.union, gains_per_order), "word_gains")


def _predict_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `lang_pred` and `score` by `key` for texts that contain a letter. Each distinct word is scored once."""
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, word string, uses bigint"
    )
    word_counts = settle(map_batches(texts, _count_words, schema), "word_uses")
    gains = salted_lookup_join(
        word_counts,
        _vocabulary_gains(word_counts.select("word").distinct(), model),
        ["word"],
        spread_by=["key"],
    )
    gain_sums = gains.groupBy("key", "language").agg(
        F.sum(F.col("uses") * F.col("gain")).alias("sum")
    )
    lengths = word_counts.groupBy("key").agg(F.sum("uses").alias("words"))

    # A language that matches none of a text's features has no row for that text, so its odds default to 1.
    num_languages, first_language = model.entries.agg(
        F.count_distinct("language"), F.min("language")
    ).first()
    odds = F.coalesce(F.exp(F.col("sum") / F.col("words")), F.lit(1.0))
    best_language = F.coalesce(
        F.min_by("language", F.struct(-odds, "language")), F.lit(first_language)
    )
    score = F.max(odds) / (1 + num_languages + F.sum(odds - 1))
    return (
        lengths.join(gain_sums, "key", "left")
        .groupBy("key")
        .agg(best_language.alias("lang_pred"), score.alias("score"))
    )


def _with_prediction(
    docs: DataFrame, output_col: str, model: LanguageModel, broadcast_entries: int
) -> DataFrame:
    if model.entries.count() <= broadcast_entries:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _InMemoryModel(model)
        )
        schema = "lang_pred string, score double"
        return docs.withColumn(
            output_col,
            apply_text_udf(
                lambda texts: _predict(broadcast_model.value, texts),
                schema,
                sanitize_text(),
            ),
        )

    def fill_undetermined(prediction: Column) -> Column:
        return F.coalesce(
            prediction,
            F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")),
        )

    return with_lookup_columns(
        docs,
        row_key(),
        settle(_predict_by_joins(docs, model), "languages"),
        **{output_col: fill_undetermined},
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_entries: int = _MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add each text's most likely language as `lang_pred`, with a confidence `score` from 0 to 1.

    The score is that language's probability for an average word of the text, normalized over all languages plus an
    "unknown" class. It is low for mixed-language texts and languages outside the model. Ties are broken by language
    name. Texts that are null or have no letters get `und` with score 0, as do all texts if the model is empty.
    Duplicate rows get the same prediction. A model with more than `broadcast_entries` entries is joined instead of
    broadcast, which changes only the query plan.
    """
    prediction_col = unique_column_name(docs, "prediction")
    predicted = _with_prediction(docs, prediction_col, model, broadcast_entries)
    return predicted.withColumns(
        {field: F.col(prediction_col)[field] for field in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    broadcast_entries: int = _MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return rows scoring above `min_score`, unchanged. If the model is empty, drop only texts with no letters."""
    if model.entries.isEmpty():
        return docs.where(F.col("text").rlike(LETTERS))
    prediction_col = unique_column_name(docs, "prediction")
    return (
        _with_prediction(docs, prediction_col, model, broadcast_entries)
        .where(F.col(prediction_col)["score"] > min_score)
        .drop(prediction_col)
    )
