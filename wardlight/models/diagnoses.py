"""Predicts an encounter's diagnosis from its services, faculty, gender and age band using naive Bayes.

Diagnoses are free text, so the model is stored as count tables instead of a matrix and is applied with joins.
A diagnosis's score is the log of the expected number of its training encounters that contain all the given terms.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.dates import day_or_today, ingest_date
from wardlight.functions.numbers import most_frequent
from wardlight.functions.services import service_set
from wardlight.models.rivals import SUMMARY_SCHEMA, summarize_rivals
from wardlight.operators.ages import with_ages
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import (
    partitioned_cross_join,
    overall,
    salted_lookup_join,
    pack_into_chunks,
    get_shuffle_partitions,
)
from wardlight.plans.projections import with_computed
from wardlight.plans.scratch import materialize
from wardlight.schema import VISIT_KEY
from wardlight.session import default_settings, add_library_to_worker_path

# Pseudo-encounters added to each diagnosis, with terms that follow the global term frequencies.
_SMOOTHING = 5.0
# Logarithms are summed as integer multiples of this unit so that summation order cannot affect ties.
_FIXED_POINT_UNIT = 1e-9
_SERVICE_PREFIX = "service="
_BIAS_TERM = "encounter"
# Approximate chunk sizes a task holds at once: term sets, and term counts across diagnosis profiles.
_SHEET_SETS, _SHEET_COUNTS = 1 << 14, 1 << 18


def _with_terms(encounters: DataFrame) -> DataFrame:
    service_terms = F.transform(
        service_set(), lambda name: F.concat(F.lit(_SERVICE_PREFIX), name)
    )
    attribute_terms = (
        F.concat_ws("=", F.lit(name), name)
        for name in ("faculty", "gender", "age_band")
    )
    terms = F.concat(service_terms, F.array(*attribute_terms, F.lit(_BIAS_TERM))).alias(
        "terms"
    )
    return with_ages(encounters, ingest_date()).select(*encounters.columns, terms)


def _fixed_point_log(count: Column, pseudocount: Column) -> Column:
    return (F.log(count + pseudocount) / _FIXED_POINT_UNIT).cast("bigint")


@dataclass(frozen=True)
class DiagnosisModel:
    """Naive Bayes model holding `cases` per diagnosis, a `count` per term and diagnosis, and per-term statistics."""

    classes: DataFrame
    counts: DataFrame
    terms: DataFrame

    @classmethod
    def train(cls, encounters: DataFrame) -> "DiagnosisModel":
        """Train on every encounter that has a diagnosis, with no minimum class frequency."""
        examples = _with_terms(filter_reportable(encounters, not_empty=["diagnosis"]))
        occurrences = examples.select("diagnosis", F.explode("terms").alias("term"))
        counts = materialize(
            occurrences.groupBy("term", "diagnosis").count(), "term_counts"
        )
        classes = materialize(
            counts.filter(F.col("term") == _BIAS_TERM).select("diagnosis", "count"),
            "classes",
        )
        term_stats = counts.groupBy("term").agg(
            F.sum("count").alias("uses"),
            F.count("*").alias("breadth"),
            most_frequent("diagnosis", "count").alias("commonest"),
        )
        smoothed = term_stats.withColumn(
            "extra", _SMOOTHING * F.col("uses") / overall(classes, F.sum("count"))
        )
        indexed_terms = smoothed.drop("uses").withColumn(
            "term_no", F.monotonically_increasing_id()
        )
        return cls(
            classes.toDF("diagnosis", "cases"),
            counts,
            materialize(indexed_terms, "terms"),
        )

    def predict(self, encounters: DataFrame) -> DataFrame:
        """Add the `predicted` diagnosis and its `confidence`, the probability normalized over the candidates.

        The candidates are each term's most frequent diagnosis, plus any diagnosis that co-occurred with one of the
        services and could outscore those. Term sets are deduplicated before scoring. A row's own diagnosis is not
        used as a feature. If the model is empty, the prediction is null.
        """
        featurized = _with_terms(encounters).withColumn(
            "evidence", F.unhex(F.md5(F.to_json("terms")))
        )
        term_sets = materialize(
            self._known_terms(featurized.select("evidence", "terms").distinct()),
            "evidence",
        )
        lifts = self._lifts()
        initial_scores = self._scored(
            term_sets.withColumn("diagnosis", F.explode("usual")), lifts
        )
        sets_with_threshold = term_sets.join(
            initial_scores.groupBy("evidence").agg(F.max("score").alias("to_beat")),
            "evidence",
        )
        scored = initial_scores.withColumn("mass", F.lit(1.0)).union(
            self._rivals(sets_with_threshold, lifts)
        )

        best = scored.groupBy("evidence").agg(
            most_frequent("diagnosis", "score").alias("predicted"),
            F.max("score").alias("top"),
        )
        confidence = F.round(
            1 / F.sum(F.col("mass") * F.exp(F.col("score") - F.col("top"))), 6
        ).alias("confidence")
        predictions = materialize(
            scored.join(best, "evidence")
            .groupBy("evidence", "predicted")
            .agg(confidence),
            "answers",
        )
        joined = salted_lookup_join(
            featurized,
            predictions,
            ["evidence"],
            spread_by=encounters.columns,
            how="left",
        )
        return joined.select(
            *encounters.columns,
            "predicted",
            F.zeroifnull("confidence").alias("confidence")
        )

    def _known_terms(self, term_sets: DataFrame) -> DataFrame:
        """Return each set's `known` terms, their most frequent diagnoses (`usual`) and zero-count log sum (`floor`)."""
        exploded = term_sets.select("evidence", F.explode("terms").alias("term"))
        known_terms = F.collect_list(F.struct("breadth", "term", "extra", "term_no"))
        return (
            salted_lookup_join(exploded, self.terms, ["term"], spread_by=["evidence"])
            .groupBy("evidence")
            .agg(
                known_terms,
                F.collect_set("commonest"),
                F.sum(_fixed_point_log(F.lit(0), F.col("extra"))),
            )
            .toDF("evidence", "known", "usual", "floor")
        )

    def _lifts(self) -> DataFrame:
        """Return each count with its `lift`, the fixed-point amount it adds to the `floor` of a set with its term."""
        terms = self.terms.select("term", "term_no", "extra")
        joined = salted_lookup_join(
            self.counts, terms, ["term"], spread_by=["diagnosis"]
        )
        lift = _fixed_point_log(F.col("count"), F.col("extra")) - _fixed_point_log(
            F.lit(0), F.col("extra")
        )
        return materialize(
            joined.select("diagnosis", "term_no", "count", lift.alias("lift")), "lifts"
        )

    def _profiles(self, lifts: DataFrame) -> DataFrame:
        """Pack the model into chunks of `profiles`, one profile per diagnosis with its observed terms in `seen`."""
        diagnosis_terms = lifts.groupBy("diagnosis").agg(
            F.collect_list(F.struct("term_no", "count", "lift")).alias("seen")
        )
        log_prior = F.log("cases").alias("prior")
        log_scale = F.log(F.col("cases") + _SMOOTHING).alias("scale")
        profiles = F.collect_list(
            F.struct("diagnosis", log_prior, log_scale, "seen")
        ).alias("profiles")
        chunk_id = F.pmod(
            F.xxhash64("diagnosis"), F.lit(lifts.count() // _SHEET_COUNTS + 1)
        )
        chunks = (
            diagnosis_terms.join(self.classes, "diagnosis")
            .groupBy(chunk_id)
            .agg(profiles)
        )
        return materialize(chunks.select("profiles"), "profiles")

    def _rivals(self, term_sets: DataFrame, lifts: DataFrame) -> DataFrame:
        """Find additional candidates for each term set and aggregate them with `summarize_rivals`.

        A diagnosis's expected count for all terms cannot exceed that for any one term, so beating a score requires a
        minimum count (`needs`) for each term. Probing the most selective term with a positive minimum finds every
        candidate; only if there is no such term are all service terms probed. This prevents common terms such as
        gender from joining a row to every diagnosis.
        """
        threshold = F.exp(F.col("to_beat") - 1e-6)
        most_selective_term = F.array_min(
            F.filter("known", lambda term: threshold - term["extra"] > 0)
        )["term_no"]

        def build_probe(term: Column) -> Column:
            is_probe = F.coalesce(
                term["term_no"] == F.col("narrowest"),
                term["term"].startswith(_SERVICE_PREFIX),
            )
            min_count = F.when(is_probe, threshold - term["extra"]).otherwise(math.inf)
            return F.struct(term["term_no"].alias("term_no"), min_count.alias("needs"))

        with_probes = with_computed(
            term_sets, "narrowest", most_selective_term
        ).withColumn("known", F.transform("known", build_probe))
        probe_sets = materialize(
            with_probes.select("evidence", "known", "usual", "floor"), "probes"
        )
        set_chunks = pack_into_chunks(probe_sets, _SHEET_SETS).repartition(
            get_shuffle_partitions(probe_sets), F.col("sheet")[0]["evidence"]
        )
        chunk_pairs = partitioned_cross_join(
            set_chunks.toDF("sets"), self._profiles(lifts)
        )
        add_library_to_worker_path(probe_sets.sparkSession)
        with default_settings(
            probe_sets.sparkSession,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"},
        ):
            return materialize(
                chunk_pairs.mapInArrow(
                    partial(summarize_rivals, unit=_FIXED_POINT_UNIT), SUMMARY_SCHEMA
                ),
                "rivals",
            )

    def _scored(self, candidates: DataFrame, lifts: DataFrame) -> DataFrame:
        """Compute the `score` of each candidate row (`evidence`, `known` terms, `floor`, `diagnosis`)."""
        candidate_terms = candidates.select(
            "evidence",
            "diagnosis",
            "floor",
            F.explode("known.term_no").alias("term_no"),
        )
        with_lifts = salted_lookup_join(
            candidate_terms,
            lifts.drop("count"),
            ["term_no", "diagnosis"],
            spread_by=["evidence"],
            how="left",
        )
        log_sum = (F.max("floor") + F.zeroifnull(F.sum("lift"))).alias("units")
        totals = with_lifts.groupBy("evidence", "diagnosis").agg(
            log_sum, F.count("*").alias("size")
        )
        with_class_counts = salted_lookup_join(
            totals, self.classes, ["diagnosis"], spread_by=["evidence"]
        )
        score = (
            F.log("cases")
            + F.col("units") * _FIXED_POINT_UNIT
            - F.col("size") * F.log(F.col("cases") + _SMOOTHING)
        )
        return materialize(
            with_class_counts.select("evidence", "diagnosis", score.alias("score")),
            "scores",
        )


def predict_diagnosis(encounters: DataFrame, start: DateLike) -> DataFrame:
    """Train on encounters before `start` and predict a diagnosis for each encounter on or after it."""
    is_training = ingest_date() < day_or_today(start)
    predictions = DiagnosisModel.train(encounters.filter(is_training)).predict(
        encounters.filter(~is_training)
    )
    return predictions.select(
        *VISIT_KEY, ingest_date(), "diagnosis", "predicted", "confidence"
    )
