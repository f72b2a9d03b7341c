"""Tags toxic spans with a conditional random field (CRF), and scores documents from its marginals.

The tagger is trained on span-annotated texts. When only document-level labels are available, `mark_toxic_words`
first infers span annotations from them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import build_struct_lists, offsets, mix64
from wardlight.llm.corpus import (
    map_batches,
    apply_text_udf,
    sanitize_text,
    settle,
    unique_column_name,
    text_batch_slices,
)
from wardlight.llm.crf import Marginals, forward_backward, minimize
from wardlight.llm.words import Words, split_words
from wardlight.plans.projections import with_computed
from wardlight.plans.scratch import cached

_FEATURE_BITS = 18
_BIAS, _COUPLING, _WEIGHTS = (1 << _FEATURE_BITS) + np.arange(3)
_STEM_LENGTHS = (4, 5, 7)
_MAX_TRAINING_TASKS = 32
_LIKELIHOOD_TERMS_SCHEMA = "loss double, sums binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights and the logistic calibration parameters that map a document's evidence to its score."""

    weights: np.ndarray
    slope: float = 8.0
    intercept: float = -4.0

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> Marginals:
        """Compute CRF marginals from per-word features and the word count of each text."""
        emissions = self.weights.take(features).sum(axis=0) + self.weights[_BIAS]
        return forward_backward(emissions, lengths, self.weights[_COUPLING])


def _hash_word_forms(words: Words) -> list[np.ndarray]:
    """Hash each word and its fixed-length prefixes, which act as stems shared by its inflections."""
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def hash_stem(stem_length: int) -> np.ndarray:
        prefix_hashes = words.substrings.between(
            words.starts, np.minimum(words.starts + stem_length, words.ends)
        )
        return mix64(
            np.where(lengths > stem_length, prefix_hashes, hashes)
            + np.uint64(stem_length)
        )

    return [hashes, *map(hash_stem, _STEM_LENGTHS)]


def _get_neighbour_hashes(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word's previous and next word, using 0 at text boundaries."""
    prev_hashes = np.roll(hashes, 1)
    next_hashes = np.roll(hashes, -1)
    text_offsets = offsets(words.counts[words.counts > 0])
    prev_hashes[text_offsets[:-1]] = next_hashes[text_offsets[1:] - 1] = 0
    return prev_hashes, next_hashes


def _extract_features(words: Words) -> np.ndarray:
    """Return hashed feature indices, with one row per word form and one each for the left and right bigrams."""
    forms = _hash_word_forms(words)
    prev_hashes, next_hashes = _get_neighbour_hashes(words, forms[0])
    bigrams = [
        prev_hashes * np.uint64(3) + forms[0],
        next_hashes * np.uint64(5) + forms[0],
    ]
    return np.array(
        [hashes >> (64 - _FEATURE_BITS) for hashes in forms + bigrams], np.int32
    )


def _tags_to_spans(words: Words, tags: np.ndarray) -> pa.Array:
    """Merge consecutive tagged words into spans of code point offsets within each text."""
    text_idx = words.texts()
    continues_span = tags[1:] & tags[:-1] & (text_idx[1:] == text_idx[:-1])
    first_word, last_word = (
        np.flatnonzero(tags & ~np.insert(continues_span, position, False))
        for position in (0, len(continues_span))
    )
    text_starts = words.text_starts[text_idx[first_word]]
    return build_struct_lists(
        text_idx[first_word],
        len(words.counts),
        start=words.starts[first_word] - text_starts,
        end=words.ends[last_word] - text_starts,
    )


def _spans_to_tags(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that overlap a span in their text."""
    text_idx = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    text_offsets = offsets(words.counts)
    start_idx = np.searchsorted(
        words.ends,
        flat_spans.field("start").to_numpy() + words.text_starts[text_idx],
        "right",
    )
    end_idx = np.searchsorted(
        words.starts, flat_spans.field("end").to_numpy() + words.text_starts[text_idx]
    )
    start_counts, end_counts = (
        np.bincount(
            word_idx.clip(text_offsets[text_idx], text_offsets[text_idx + 1]),
            minlength=text_offsets[-1] + 1,
        )
        for word_idx in (start_idx, end_idx)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for batch_slice in text_batch_slices(batch["text"]):
            yield batch[batch_slice], split_words(batch["text"][batch_slice])


def _count_form_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each form's `clean` count, plus a row per occurrence in toxic text with its context hash (`setting`)."""
    for batch, words in _tokenize_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False).repeat(words.counts)
        forms = _hash_word_forms(words)
        prev_hashes, next_hashes = _get_neighbour_hashes(words, forms[0])
        contexts = ((prev_hashes * np.uint64(3) + next_hashes) >> 40).astype(np.int32)[
            is_toxic
        ]
        for form in forms:
            codes, clean_forms = pd.factorize(form[~is_toxic])
            null_mask = np.arange(len(clean_forms) + len(contexts)) < len(clean_forms)
            yield pa.record_batch(
                {
                    "form": np.concatenate([clean_forms, form[is_toxic]]).view(
                        np.int64
                    ),
                    "setting": pa.array(
                        np.pad(contexts, (len(clean_forms), 0)), mask=null_mask
                    ),
                    "clean": np.bincount(codes, minlength=len(null_mask)),
                }
            )


def mark_toxic_words(
    examples: DataFrame, min_lift: float = 8.0, min_evidence: float = 10.0
) -> DataFrame:
    """Convert a bounded sample of documents (`text`, boolean `toxic`) into training texts with `spans`.

    A word or stem is a toxicity cue if it is at least `min_lift` times as frequent in toxic texts as in clean ones,
    with a log-likelihood ratio of at least `min_evidence`. Toxic occurrences count once per context (pair of
    neighbouring words), so duplicates of a toxic text do not turn its harmless words into cues. Cues are annotated
    in toxic texts only. Toxic texts with no cues provide no training signal and are dropped.
    """
    texts = examples.where(F.col("toxic").isNotNull()).select(
        sanitize_text().alias("text"), "toxic"
    )
    occurrences = map_batches(
        texts, _count_form_occurrences, "form bigint, setting int, clean bigint"
    )
    counts = occurrences.groupBy("form").agg(
        F.count_distinct("setting").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = settle(counts, "toxic_forms")
    toxic_total, clean_total = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )

    def compute_llr_term(count_column: str, total: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (
            total / (toxic_total + clean_total)
        )
        return F.coalesce(
            F.col(count_column) * F.log(F.col(count_column) / expected), F.lit(0.0)
        )

    meets_min_lift = (
        F.col("toxic") / toxic_total >= min_lift * F.col("clean") / clean_total
    )
    is_significant = (
        compute_llr_term("toxic", toxic_total) + compute_llr_term("clean", clean_total)
        >= min_evidence
    )
    cue_hashes = (
        counts.where(meets_min_lift & is_significant)
        .select("form")
        .toArrow()["form"]
        .to_numpy()
    )
    broadcast_cues = examples.sparkSession.sparkContext.broadcast(
        pd.Index(cue_hashes.view(np.uint64))
    )

    def find_cue_spans(text_batch: pa.Array) -> pa.Array:
        words = split_words(text_batch)
        return _tags_to_spans(
            words,
            np.any(
                [
                    broadcast_cues.value.get_indexer(form) >= 0
                    for form in _hash_word_forms(words)
                ],
                axis=0,
            ),
        )

    annotated = with_computed(
        texts.where("toxic"),
        "spans",
        apply_text_udf(find_cue_spans, _SPANS_TYPE, F.col("text")),
    )
    return annotated.where(F.size("spans") > 0).union(
        texts.where(~F.col("toxic")).withColumn("spans", F.array())
    )


def _encode_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words in _tokenize_batches(batches):
        arrays = {
            "features": _extract_features(words),
            "tags": _spans_to_tags(words, batch["spans"]),
            "lengths": words.counts,
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in arrays.items()}
        )


def _compute_likelihood_terms(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's negative log-likelihood, with its gradient and diagonal curvature."""
    loss, derivatives = 0.0, np.zeros((2, _WEIGHTS))
    for row in (row for batch in batches for row in batch.to_pylist() if row["tags"]):
        tags = np.frombuffer(row["tags"], bool)
        lengths = np.frombuffer(row["lengths"], np.int64)
        features = np.frombuffer(row["features"], np.int32).reshape(-1, len(tags))
        marginals = model.marginals(features, lengths)
        padded_tags = np.insert(tags, np.cumsum(lengths), False)
        toxic_pair_count = (padded_tags[1:] & padded_tags[:-1]).sum()
        loss += marginals.log_partition - model.weights[features[:, tags]].sum()
        loss -= (
            model.weights[_BIAS] * tags.sum()
            + model.weights[_COUPLING] * toxic_pair_count
        )
        for total, values in zip(
            derivatives,
            (marginals.inside - tags, marginals.inside * (1 - marginals.inside)),
        ):
            for feature_indices in features:
                np.add.at(total, feature_indices, values)
            total[_BIAS] += values.sum()
        derivatives[:, _COUPLING] += (
            marginals.inside_pairs - toxic_pair_count,
            marginals.inside_pairs,
        )
    yield pa.record_batch(
        {"loss": [loss], "sums": [derivatives.astype(np.float32).tobytes()]}
    )


def _sum_likelihood_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    loss = 0.0
    derivatives = np.zeros(2 * _WEIGHTS, np.float32)
    for row in (row for batch in batches for row in batch.to_pylist()):
        loss = loss + row["loss"]
        derivatives = derivatives + np.frombuffer(row["sums"], np.float32)
    yield pa.record_batch({"loss": [loss], "sums": [derivatives.tobytes()]})


def _fit_weights(encoded: DataFrame, penalty: float, passes: int) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior. Each pass is one job that sums fixed-size results from a few tasks."""
    prior = np.zeros(_WEIGHTS)
    prior[_BIAS] = -6.0

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        broadcast_model = encoded.sparkSession.sparkContext.broadcast(
            ToxicityModel(weights)
        )
        terms = map_batches(
            encoded,
            lambda batches: _compute_likelihood_terms(batches, broadcast_model.value),
            _LIKELIHOOD_TERMS_SCHEMA,
        )
        deviation = weights - prior
        loss = penalty / 2 * (deviation @ deviation)
        derivatives = penalty * np.array([deviation, np.ones(_WEIGHTS)])
        for row in map_batches(
            terms.repartition(1), _sum_likelihood_terms, _LIKELIHOOD_TERMS_SCHEMA
        ).collect():
            loss = loss + row.loss
            derivatives = derivatives + np.frombuffer(row.sums, np.float32).reshape(
                2, -1
            )
        broadcast_model.destroy()
        return loss, *derivatives

    return minimize(objective, prior, passes)


def _tag_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    """Return each text's evidence and toxic spans.

    Evidence is the sum of squared marginals, which approximates the toxic word count regardless of text length.
    """
    words = split_words(texts)
    toxic_probs = model.marginals(_extract_features(words), words.counts).inside
    evidence = np.bincount(words.texts(), toxic_probs**2, len(texts)).astype(np.float64)
    return pa.StructArray.from_arrays(
        [pa.array(evidence), _tags_to_spans(words, toxic_probs >= 0.5)],
        ["evidence", "spans"],
    )


def _build_tagging_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: _tag_texts(broadcast_model.value, texts),
        f"evidence double, spans {_SPANS_TYPE}",
        sanitize_text(),
    )


def _calibrate(model: ToxicityModel, annotated: DataFrame) -> ToxicityModel:
    """Fit Platt scaling on a training histogram of log(1 + evidence). Skipped unless both classes are present."""
    evidence_bin = F.round(
        F.log1p(_build_tagging_column(annotated, model)["evidence"]), 2
    )
    histogram = (
        annotated.select(
            evidence_bin.alias("level"), (F.size("spans") > 0).alias("toxic")
        )
        .groupBy("level", "toxic")
        .count()
    )
    bins, labels, counts = np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    if not positives or not negatives:
        return model
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.array([bins, np.ones(len(bins))])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        logits = coefficients @ inputs
        probs = np.exp(-np.logaddexp(0, -logits))
        loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return (
            loss,
            inputs @ (counts * (probs - targets)),
            inputs**2 @ (counts * probs * (1 - probs)) + 1e-6,
        )

    slope, intercept = minimize(
        objective, np.array([model.slope, model.intercept]), 100
    )
    return replace(model, slope=float(slope), intercept=float(intercept))


def fit_span_tagger(
    annotated: DataFrame, penalty: float = 0.1, passes: int = 20
) -> ToxicityModel:
    """Train on texts with toxic `spans` (`start`, exclusive `end`, in code points). Rows with null spans are ignored.

    With no training data, the model classifies every text as clean.
    """
    spans = F.filter(
        F.col("spans").cast(_SPANS_TYPE), lambda span: span["start"] < span["end"]
    )
    texts = annotated.where(F.col("spans").isNotNull()).select(
        sanitize_text().alias("text"), spans.alias("spans")
    )
    num_partitions = min(
        annotated.sparkSession.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS
    )
    texts = settle(texts, "marked_texts")
    with cached(
        map_batches(
            texts.repartition(num_partitions),
            _encode_examples,
            "features binary, tags binary, lengths binary",
        )
    ) as encoded:
        weights = _fit_weights(encoded, penalty, passes)
    return _calibrate(ToxicityModel(weights), texts)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_label: int = 5000
) -> ToxicityModel:
    """Train on `labels` (`doc_id`, `toxic` 0 or 1), hash-sampling at most `examples_per_label` documents per class.

    Null ids and labels are ignored. A document with conflicting labels is treated as toxic.
    """
    doc_labels = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")))
    )
    doc_labels = doc_labels.toDF("doc_id", "toxic")
    toxic_sample, clean_sample = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_label)
        for label in (True, False)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .select("text", "toxic")
    )
    return fit_span_tagger(
        mark_toxic_words(settle(examples.distinct(), "toxicity_examples"))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's `score` from 0 to 1, and the `spans` of words with a toxicity probability of at least 0.5.

    Spans have `start` and exclusive `end` in code points. A null or empty text gets no spans and the lowest score.
    """
    temp_column = unique_column_name(docs, "tagging")
    score = 1 / (
        1
        + F.exp(
            -model.intercept - model.slope * F.log1p(F.col(temp_column)["evidence"])
        )
    )
    tagged = docs.withColumn(temp_column, _build_tagging_column(docs, model))
    return tagged.withColumns(
        {"score": score, "spans": F.col(temp_column)["spans"]}
    ).drop(temp_column)
