"""Scores candidate diagnoses for batches of term sets within a task, without materializing the pairs as rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CELLS_AT_ONCE, _SETS_AT_ONCE = 1 << 21, 512

SUMMARY_SCHEMA = "evidence binary, diagnosis string, score double, mass double"


def _flatten_struct_lists(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent list indices and one array for each of `fields`."""
    parent_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return [
        parent_indices,
        *(lists.flatten().field(name).to_numpy() for name in fields),
    ]


def _matches(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join two key arrays and return the indices of each match in `lookup_keys` and in `sorted_keys`."""
    starts = np.searchsorted(sorted_keys, lookup_keys)
    counts = np.searchsorted(sorted_keys, lookup_keys, "right") - starts
    lookup_idx = np.repeat(np.arange(len(lookup_keys)), counts)
    return (
        lookup_idx,
        np.arange(len(lookup_idx)) + (starts + counts - counts.cumsum())[lookup_idx],
    )


def _scored(
    term_sets: pa.StructArray, profiles: pa.StructArray, unit: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (set indices, diagnosis indices, score matrix) per probe term. Non-candidates score -inf.

    A diagnosis matched by several of a set's probes is a candidate only for the term with the lowest ID.
    """
    entries = _flatten_struct_lists(profiles.field("seen"), "term_no", "count", "lift")
    term_order = np.argsort(entries[1], kind="stable")
    entry_diagnoses, entry_terms, entry_counts, entry_lifts = (
        column[term_order] for column in entries
    )
    log_prior, log_scale = (
        profiles.field(name).to_numpy() for name in ("prior", "scale")
    )
    parent_sets, query_terms, min_counts = _flatten_struct_lists(
        term_sets.field("known"), "term_no", "needs"
    )
    base_log_sums = term_sets.field("floor").to_numpy()
    set_sizes = np.bincount(parent_sets)
    probes = np.flatnonzero(np.isfinite(min_counts) & np.isin(query_terms, entry_terms))
    probes = probes[np.lexsort((min_counts[probes], query_terms[probes]))]
    for probe_group in np.split(
        probes, np.flatnonzero(np.diff(query_terms[probes])) + 1
    ):
        while len(probe_group):
            postings = np.arange(
                *np.searchsorted(
                    entry_terms,
                    [query_terms[probe_group[0]], query_terms[probe_group[0]] + 1],
                )
            )
            postings = postings[entry_counts[postings] >= min_counts[probe_group[0]]]
            if not len(postings):
                break
            cumulative_sizes = set_sizes[
                parent_sets[probe_group[:_SETS_AT_ONCE]]
            ].cumsum()
            batch_size = max(
                1,
                np.searchsorted(
                    cumulative_sizes
                    * (len(postings) + np.arange(len(cumulative_sizes))),
                    _CELLS_AT_ONCE,
                ),
            )
            probe_batch = probe_group[:batch_size]
            probe_group = probe_group[batch_size:]
            set_idx = parent_sets[probe_batch]
            diagnosis_idx = entry_diagnoses[postings]

            row_idx, item_idx = _matches(parent_sets, set_idx)
            unique_terms, term_idx = np.unique(
                query_terms[item_idx], return_inverse=True
            )
            diagnosis_to_column = np.full(len(profiles), len(diagnosis_idx))
            diagnosis_to_column[diagnosis_idx] = np.arange(len(diagnosis_idx))
            lift_row_idx, entry_idx = _matches(entry_terms, unique_terms)
            lift_matrix = np.full((len(unique_terms), len(diagnosis_idx) + 1), -1.0)
            term_mask = np.zeros((len(set_idx), len(unique_terms)))
            (
                lift_matrix[
                    lift_row_idx, diagnosis_to_column[entry_diagnoses[entry_idx]]
                ],
                term_mask[row_idx, term_idx],
            ) = (entry_lifts[entry_idx], 1)
            lift_matrix = lift_matrix[:, :-1]
            # These fixed-point values are integers, so float64 sums them exactly.
            log_sums = (
                term_mask @ lift_matrix.clip(min=0) + base_log_sums[set_idx, None]
            )
            scores = (
                log_prior[diagnosis_idx]
                + log_sums * unit
                - set_sizes[set_idx, None] * log_scale[diagnosis_idx]
            )

            is_candidate = entry_counts[postings] >= min_counts[probe_batch, None]
            if (
                is_earlier_probe := np.isfinite(min_counts[item_idx])
                & (query_terms[item_idx] < query_terms[probe_batch[0]])
            ).any():
                term_mask[row_idx, term_idx] = is_earlier_probe
                multi_probe_rows = np.unique(row_idx[is_earlier_probe])
                is_candidate[multi_probe_rows] &= (
                    term_mask[multi_probe_rows].astype(np.float32) @ (lift_matrix >= 0)
                    == 0
                )
            yield set_idx, diagnosis_idx, np.where(is_candidate, scores, -np.inf)


def _build_summary_batch(
    term_sets: pa.StructArray, profiles: pa.StructArray, unit: float
) -> pa.RecordBatch:
    profiles = profiles.take(pc.sort_indices(profiles.field("diagnosis")))
    (parent_sets,) = _flatten_struct_lists(term_sets.field("usual"))
    initial_candidates = (
        pc.index_in(term_sets.field("usual").flatten(), profiles.field("diagnosis"))
        .fill_null(-1)
        .to_numpy()
    )
    best_scores = np.full(len(term_sets), -np.inf)
    best_idx = np.zeros(len(term_sets), np.int64)
    mass = np.zeros(len(term_sets))
    for set_idx, diagnosis_idx, scores in _scored(term_sets, profiles, unit):
        row_idx, item_idx = _matches(parent_sets, set_idx)
        match_idx, column_idx = _matches(diagnosis_idx, initial_candidates[item_idx])
        scores[row_idx[match_idx], column_idx] = -np.inf
        batch_max = scores.max(axis=1)
        set_idx, scores, batch_max = (
            values[np.isfinite(batch_max)] for values in (set_idx, scores, batch_max)
        )
        batch_best_idx = diagnosis_idx[scores.argmax(axis=1)]
        new_max = np.maximum(batch_max, best_scores[set_idx])
        is_better = (batch_max > best_scores[set_idx]) | (
            (batch_max == best_scores[set_idx]) & (batch_best_idx < best_idx[set_idx])
        )
        mass[set_idx] = mass[set_idx] * np.exp(best_scores[set_idx] - new_max) + np.exp(
            scores - new_max[:, None]
        ).sum(axis=1)
        best_idx[set_idx[is_better]], best_scores[set_idx] = (
            batch_best_idx[is_better],
            new_max,
        )
    best_diagnoses = profiles.field("diagnosis").take(best_idx)
    summary = pa.record_batch(
        {
            "evidence": term_sets.field("evidence"),
            "diagnosis": best_diagnoses,
            "score": best_scores,
            "mass": mass,
        }
    )
    return summary.filter(mass > 0)


def summarize_rivals(
    batches: Iterator[pa.RecordBatch], unit: float
) -> Iterator[pa.RecordBatch]:
    """For each pair of `sets` and diagnosis `profiles` chunks, yield each term set's best additional candidate, if any.

    `mass` is the total likelihood of the set's additional candidates in that chunk, relative to the best one.
    Ties are broken by diagnosis name in ascending order.
    """
    for batch in batches:
        for term_sets, profiles in zip(batch["sets"], batch["profiles"]):
            yield _build_summary_batch(term_sets.values, profiles.values, unit)
