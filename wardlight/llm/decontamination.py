"""Detects benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it can match across
substitutions. See Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration" (2005).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import ceil_div
from wardlight.llm.arrays import build_struct_lists, batch_slices, ranges, run_bounds
from wardlight.llm.bloom import BloomFilter
from wardlight.llm.corpus import (
    map_cogroups,
    deduplicate_with_counts,
    apply_text_udf,
    sanitize_text,
    row_key,
    settle,
    unique_column_name,
    text_batch_slices,
    with_lookup_columns,
)
from wardlight.llm.words import Words, split_words
from wardlight.plans.joins import salted_lookup_join, get_shuffle_partitions

_OVERLAPS_TYPE = "array<struct<item_id: bigint, start: bigint, end: bigint, words: bigint, substitutions: bigint>>"
# The 64-bit FNV prime.
_SEED_MULTIPLIER = np.uint64(0x100000001B3)
_HITS_PER_BATCH = 20_000
# Estimated memory per row, excluding its text.
_ROW_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class OverlapRule:
    """Match criteria: texts overlap if `window` aligned words differ in at most `substitutions` positions.

    Positions past the end of either text count as mismatches. A benchmark item too short to meet this rule must match
    exactly and in full, and items with fewer than `shortest_item` words never match. The masks must be lossless: for
    any set of substitution positions, at least one mask must fit in the window with none of its 1s on a substitution.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        placements = [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        seed_positions = [
            {offset + shift for offset in _mask_offsets(mask)}
            for mask, shift in placements
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in seed_positions
            ):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError(f"no mask fits an item of {self.shortest_item} words")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _hash_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at each position where the mask fits. Seeds that span two texts fail verification later."""
    seeds = np.zeros(max(0, len(hashes) - len(mask) + 1), np.uint64)
    for offset in _mask_offsets(mask):
        seeds = seeds * _SEED_MULTIPLIER + hashes[offset : offset + len(seeds)]
    return seeds


class _SeedIndex:
    """Word hashes of benchmark items, with an inverted index from seed to positions for each mask."""

    def __init__(self, items: pa.Table, rule: OverlapRule):
        words = split_words(items["text"])
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self.hashes = words.hashes()
        self.item = words.texts()
        self.needed = np.minimum(
            np.maximum(words.counts, rule.shortest_item),
            rule.window - rule.substitutions,
        )
        self._postings = {}
        for mask in rule.masks:
            seeds = _hash_seeds(self.hashes, mask)
            positions = np.argsort(seeds)
            bounds = run_bounds(seeds[positions])
            self._postings[mask] = (
                pd.Index(seeds[positions[bounds[:-1]]]),
                bounds,
                positions,
            )

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hash-join text seeds to item seeds, yielding (text positions, item positions) in bounded batches."""
        for mask, (seeds, bounds, positions) in self._postings.items():
            seed_idx = seeds.get_indexer(_hash_seeds(hashes, mask))
            text_pos = np.flatnonzero(seed_idx >= 0)
            starts = bounds[seed_idx[text_pos]]
            sizes = bounds[seed_idx[text_pos] + 1] - starts
            for batch in batch_slices(sizes, _HITS_PER_BATCH):
                yield text_pos[batch].repeat(sizes[batch]), positions[
                    ranges(starts[batch], sizes[batch])
                ]


def _verify_hits(
    index: _SeedIndex,
    hashes: np.ndarray,
    text_idx: np.ndarray,
    text_pos: np.ndarray,
    item_pos: np.ndarray,
) -> np.ndarray:
    """Return a (text, item, shift, first word, last word) row for each hit in a window that meets the overlap rule."""
    window = index.rule.window
    offsets = np.arange(1 - window, window)

    def get_context(
        positions: np.ndarray, words: np.ndarray, row_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context_pos = positions[:, None] + offsets
        clipped = context_pos.clip(0, len(words) - 1)
        return words[clipped], (context_pos == clipped) & (
            row_idx[clipped] == row_idx[positions, None]
        )

    text_context, in_text = get_context(text_pos, hashes, text_idx)
    item_context, in_item = get_context(item_pos, index.hashes, index.item)
    is_match = (text_context == item_context) & in_text & in_item
    match_counts = np.lib.stride_tricks.sliding_window_view(
        is_match, window, axis=1
    ).sum(axis=2)
    qualifies = match_counts >= index.needed[index.item[item_pos], None]

    covered = np.zeros_like(is_match)
    for start in range(window):
        covered[:, start : start + window] |= qualifies[:, start, None]
    covered &= is_match
    first = text_pos + offsets[covered.argmax(axis=1)]
    last = text_pos - offsets[covered[:, ::-1].argmax(axis=1)]
    return np.column_stack(
        [text_idx[text_pos], index.item[item_pos], item_pos - text_pos, first, last]
    )[qualifies.any(axis=1)]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge adjacent or overlapping ones that share a (text, item, shift) alignment."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[::-1])]
    is_new_alignment = np.append(True, (spans[1:, :3] != spans[:-1, :3]).any(axis=1))
    group_offset = np.cumsum(is_new_alignment) << 32
    running_max_end = np.maximum.accumulate(spans[:, 4] + group_offset) - group_offset
    run_starts = np.flatnonzero(
        is_new_alignment | (spans[:, 3] > np.roll(running_max_end, 1) + 1)
    )
    return np.column_stack(
        [spans[run_starts, :4], np.maximum.reduceat(spans[:, 4], run_starts)]
    )


def _compute_overlaps(index: _SeedIndex, words: Words) -> pa.Array:
    hashes, text_idx = words.hashes(), words.texts()
    spans = np.empty((0, 5), np.int64)
    for text_pos, item_pos in index.hits(hashes):
        spans = _merge_spans(
            np.concatenate(
                [spans, _verify_hits(index, hashes, text_idx, text_pos, item_pos)]
            )
        )
    text_idx, item_idx, shifts, first, last = spans.T
    substitutions = [
        (hashes[a : b + 1] != index.hashes[a + shift : b + shift + 1]).sum()
        for shift, a, b in zip(shifts, first, last)
    ]
    return build_struct_lists(
        text_idx,
        len(words.counts),
        item_id=index.item_ids.take(item_idx),
        start=words.starts[first] - words.text_starts[text_idx],
        end=words.ends[last] - words.text_starts[text_idx],
        words=last - first + 1,
        substitutions=np.array(substitutions, np.int64),
    )


def _estimate_row_bytes() -> Column:
    return F.octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES


def _explode_seeds(
    rule: OverlapRule, seed_filter: Callable[[np.ndarray], np.ndarray] | None = None
) -> Column:
    """Explode `text` into one row per `seed`, keeping only seeds that pass `seed_filter` if one is given."""

    def extract_seeds(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes = words.hashes()
        text_idx = words.texts()
        seeds_per_mask = []
        for mask in rule.masks:
            seeds = _hash_seeds(hashes, mask).view(np.int64)
            positions = np.flatnonzero(
                text_idx[: len(seeds)] == text_idx[len(mask) - 1 :]
            )
            if seed_filter:
                positions = positions[seed_filter(seeds[positions])]
            seeds_per_mask.append((text_idx[positions], seeds[positions]))
        row_idx, seeds = np.concatenate(seeds_per_mask, axis=1)
        order = np.argsort(row_idx, kind="stable")
        return build_struct_lists(row_idx[order], len(texts), seed=seeds[order])

    return F.inline(
        apply_text_udf(extract_seeds, "array<struct<seed: bigint>>", F.col("text"))
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row for each text and item `block` that share a seed.

    Nearly all corpus seeds match no item, so a Bloom filter drops most of them before the shuffle.
    """
    postings = settle(
        items.select("block", _explode_seeds(rule)).distinct(), "item_seeds"
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        BloomFilter(postings.select("seed"))
    )
    seeds = settle(
        texts.select(
            "key",
            _explode_seeds(rule, lambda batch: bloom_filter.value.may_hold(batch)),
        ),
        "text_seeds",
    )
    hits = salted_lookup_join(seeds, postings, ["seed"], spread_by=["key"])
    blocks = hits.groupBy("key").agg(F.collect_set("block").alias("blocks"))
    return texts.join(blocks.hint("merge"), "key").select(
        "key", "text", F.explode("blocks").alias("block")
    )


def _verify_slice(texts: pa.Table, items: pa.Table, rule: OverlapRule) -> pa.Table:
    index = _SeedIndex(items, rule)
    strings = texts["text"].combine_chunks()
    overlaps = [
        _compute_overlaps(index, split_words(strings[batch]))
        for batch in [slice(0), *text_batch_slices(strings)]
    ]
    return pa.table({"key": texts["key"], "overlaps": pa.concat_arrays(overlaps)})


def _overlaps_by_joins(
    docs: DataFrame, items: DataFrame, rule: OverlapRule, block_bytes: int
) -> DataFrame:
    """Return `overlaps` for each matching `key`, verifying each block's candidates in slices of about `block_bytes`."""
    texts = deduplicate_with_counts(
        docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    )
    candidates = settle(_find_candidates(texts, items, rule), "suspects")
    slice_counts = candidates.groupBy("block").agg(
        ceil_div(F.sum(_estimate_row_bytes()), block_bytes).alias("slices")
    )
    slice_counts = settle(slice_counts, "suspect_slices")
    slice_id = F.pmod(F.xxhash64("key"), F.col("slices"))
    all_slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    verified = map_cogroups(
        salted_lookup_join(
            candidates, slice_counts, ["block"], spread_by=["key"]
        ).withColumn("slice", slice_id),
        salted_lookup_join(items, slice_counts, ["block"], spread_by=["text"])
        .withColumn("slice", all_slice_ids)
        .drop("slices"),
        ["block", "slice"],
        get_shuffle_partitions(docs),
        partial(_verify_slice, rule=rule),
        f"key {candidates.schema['key'].dataType.simpleString()}, overlaps {_OVERLAPS_TYPE}",
    )
    overlaps = verified.select("key", F.explode("overlaps").alias("overlap"))
    return overlaps.groupBy("key").agg(F.collect_set("overlap").alias("overlaps"))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 8 << 20,
    name: str = "overlaps",
) -> DataFrame:
    """Add a column `name` with each text's sorted overlaps with the items in `benchmark` (`item_id`, `text`).

    Each overlap has an `item_id`, a `start` and exclusive `end` in code points, a length in `words` and a count of
    `substitutions`. Words are runs of letters and digits; case, spacing and punctuation are ignored. Null, empty and
    uncontaminated texts get an empty array. Items are deduplicated, and null items never match.

    For a benchmark of up to `block_bytes`, the seed index is broadcast and joined map-side to avoid a shuffle.
    A larger benchmark is hash-partitioned into blocks of about that size and joined to the corpus on seeds, so each
    text is shuffled only to the blocks where it has a hit. Both strategies return the same result.
    """
    items = settle(
        benchmark.select(
            F.col("item_id").cast("bigint"), sanitize_text().alias("text")
        ).distinct(),
        "items",
    )
    total_bytes = items.agg(F.sum(_estimate_row_bytes())).first()[0] or 0
    if total_bytes <= block_bytes:
        index = docs.sparkSession.sparkContext.broadcast(
            _SeedIndex(items.toArrow(), rule)
        )
        overlaps = apply_text_udf(
            lambda texts: _compute_overlaps(index.value, split_words(texts)),
            _OVERLAPS_TYPE,
            sanitize_text(),
        )
        return docs.withColumn(name, F.sort_array(overlaps))

    def sort_overlaps(lookup_row: Column) -> Column:
        return F.sort_array(F.coalesce(lookup_row["overlaps"], F.array()))

    partitioned_items = items.withColumn(
        "block",
        F.pmod(F.xxhash64("item_id", "text"), F.lit(total_bytes // block_bytes + 1)),
    )
    overlaps_by_key = settle(
        _overlaps_by_joins(docs, partitioned_items, rule, block_bytes), "overlaps"
    )
    return with_lookup_columns(
        docs, row_key(), overlaps_by_key, **{name: sort_overlaps}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose text overlaps any benchmark item, leaving the rest unchanged."""
    overlaps_col = unique_column_name(docs, "overlaps")
    return (
        find_overlaps(docs, benchmark, rule, name=overlaps_col)
        .where(F.size(overlaps_col) == 0)
        .drop(overlaps_col)
    )
