"""Group near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints.

Fingerprints within d bits of each other share at least 8 - d bytes. An inverted index on (byte position, byte value)
counts the matching bytes of each pair, and only pairs that reach that threshold are verified. A single global index
would have just 2,048 posting lists, so it is partitioned into buckets (the `cell` column) keyed on the first few
bytes that a pair shares, and each bucket counts matches at the positions after those.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardlight.functions.numbers import ceil_div
from wardlight.llm.arrays import (
    union_components,
    segment_ids,
    batch_slices,
    ranges,
    run_bounds,
    rebatch_by_key,
)
from wardlight.llm.corpus import (
    map_batches,
    apply_text_udf,
    row_key,
    settle,
    unique_column_name,
    text_bytes,
    with_component_ids,
)
from wardlight.plans.joins import (
    lookup_join,
    salted_lookup_join,
    get_shuffle_partitions,
)

_FINGERPRINT_BYTES = 8
_SHINGLE_SEED = 42
_USUAL_CELL_ROWS = 256
_PAIRS_PER_BATCH = 500_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text column as a signed bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace,
    and only A-Z are lowercased. A text with fewer than `shingle_words` words forms a single shingle. Null and blank
    texts have fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in texts.to_pylist()],
            pa.int64(),
        )

    return apply_text_udf(hash_batch, "bigint", text_bytes(text))


def _posting_pairs(rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
    """Return the row pairs that share a term, encoded as `earlier * count + later`. `rows` must be ascending."""
    order = np.argsort(terms, kind="stable")
    rows, posting_bounds, next_positions = (
        rows[order],
        run_bounds(terms[order]),
        np.arange(1, len(rows) + 1),
    )
    pair_counts = posting_bounds[1:].repeat(np.diff(posting_bounds)) - next_positions
    return rows.repeat(pair_counts) * count + rows[ranges(next_positions, pair_counts)]


def _link_tiles(
    tiles: pa.RecordBatch, needed: int, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs within each tile."""
    values = tiles["node"].to_numpy()
    first_unfixed = tiles["first_open"].to_numpy()
    tile_ids = segment_ids(np.diff(run_bounds(tiles["tile"].to_numpy())))
    num_rows = len(tiles)
    candidates = []
    for position in range(_FINGERPRINT_BYTES):
        rows = np.flatnonzero(first_unfixed <= position)
        candidates.append(
            _posting_pairs(
                rows,
                tile_ids[rows] << 8 | (values[rows] >> 8 * position) & 0xFF,
                num_rows,
            )
        )
    pairs, match_counts = np.unique(np.concatenate(candidates), return_counts=True)
    left, right = np.divmod(pairs[match_counts >= needed], num_rows)
    within_distance = (
        np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= max_distance
    )
    roots = values[
        union_components(
            np.arange(num_rows), left[within_distance], right[within_distance]
        )
    ]
    return pa.record_batch(
        {"node": values[roots != values], "root": roots[roots != values]}
    )


def _link_batches(
    batches: Iterator[pa.RecordBatch], needed: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        bounds = run_bounds(batch["tile"].to_numpy())
        for tile_range in batch_slices(np.diff(bounds) ** 2 // 2, _PAIRS_PER_BATCH):
            yield _link_tiles(
                batch[bounds[tile_range.start] : bounds[tile_range.stop]],
                needed,
                max_distance,
            )


def _assign_buckets(nodes: DataFrame, num_fixed: int, needed: int) -> DataFrame:
    """Bucket each fingerprint once per combination of `num_fixed` byte positions with at least `needed` after them."""

    def build_bucket_spec(positions: tuple[int, ...]) -> Column:
        mask = int.from_bytes(
            bytes(0xFF * (i in positions) for i in range(_FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )
        first_unfixed = max(positions, default=-1) + 1
        return F.struct(
            F.lit(mask).cast("bigint").alias("mask"),
            F.lit(first_unfixed).alias("first_open"),
        )

    bucket_specs = F.array(
        *map(
            build_bucket_spec,
            combinations(range(_FINGERPRINT_BYTES - needed), num_fixed),
        )
    )
    bucket_id = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    return nodes.select("node", F.inline(bucket_specs)).select(
        "node", "first_open", bucket_id.alias("cell")
    )


def _split_into_tiles(buckets: DataFrame, slice_rows: int) -> DataFrame:
    """Split hot buckets into slices and create one tile per pair of slices. Every other bucket is a single tile."""
    slice_counts = buckets.groupBy("cell").agg(
        ceil_div(F.count("*"), slice_rows).alias("slices")
    )
    hot_buckets = settle(slice_counts.filter(F.col("slices") > 2), "crowded_cells")
    sliced = salted_lookup_join(
        buckets, hot_buckets, ["cell"], spread_by=["node"], how="left"
    )
    slice_id = F.pmod(F.xxhash64("node"), F.col("slices"))
    paired = sliced.withColumn(
        "other",
        F.explode_outer(
            F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), slice_id)
        ),
    )
    tile_id = F.xxhash64(
        "cell", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return paired.select(tile_id.alias("tile"), "node", "first_open")


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int = 4, slice_rows: int = 400
) -> DataFrame:
    """Return enough edges between distinct fingerprints (`node`) to preserve the near-duplicate connected components.

    Bucket keys use more bytes as the fingerprint count grows, which keeps posting lists short without changing the
    result. Each tile holds about two slices of `slice_rows` rows and emits a spanning forest instead of all pairs.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"close fingerprints must be sure to share a byte, so the distance must be 0 to {_FINGERPRINT_BYTES - 1}"
        )
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    num_fixed = min(
        min_shared_bytes - 1,
        max(2, math.ceil(math.log(1 + nodes.count() / _USUAL_CELL_ROWS, 256))),
    )
    tiles = _split_into_tiles(
        _assign_buckets(nodes, num_fixed, min_shared_bytes - num_fixed), slice_rows
    )
    partitioned = tiles.repartition(
        get_shuffle_partitions(nodes), "tile"
    ).sortWithinPartitions("tile", "node")
    find_edges = partial(
        _link_batches, needed=min_shared_bytes - num_fixed, max_distance=max_distance
    )
    return map_batches(partitioned, find_edges, "node bigint, root bigint")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and fingerprint (`node`), and each fingerprint's `first` row and group `leader`."""
    rows = settle(
        docs.select(
            row_key().alias("key"), fingerprint("text", shingle_words).alias("node")
        ),
        "fingerprints",
    )
    nulls_last = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    nodes = settle(
        rows.groupBy("node").agg(F.min(nulls_last).alias("first")),
        "distinct_fingerprints",
    )
    return rows, settle(
        with_component_ids(nodes, find_near_duplicate_edges(nodes, max_distance)),
        "fingerprint_groups",
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` (the group's lowest doc_id) for every row.

    Groups are the connected components formed by linking fingerprints that differ in at most `max_distance` bits.
    Null and blank texts are grouped like any other. `component_id` is null if every ID in the group is null.
    """
    rows, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = groups.select("node", F.col("leader.key.id").alias("component_id"))
    joined = salted_lookup_join(rows, component_ids, ["node"], spread_by=["key"])
    return joined.select(
        F.col("key.id").alias("doc_id"),
        F.col("node").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the lowest doc_id, nulls last.

    Exact duplicates of a retained row are dropped map-side, so a heavily duplicated row cannot overload one task.
    """
    rows, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    leaders = groups.filter(F.col("first") == F.col("leader")).select("leader.key")
    key_counts = settle(
        rows.groupBy("key").count().join(leaders.hint("merge"), "key", "left_semi"),
        "kept_keys",
    )
    key = unique_column_name(docs, "key")
    is_duplicate = F.col("count") > 1
    unique_keys, duplicate_keys = (
        key_counts.filter(cond).select(F.col("key").alias(key))
        for cond in (~is_duplicate, is_duplicate)
    )
    keyed = docs.withColumn(key, row_key())
    unique_docs = keyed.join(unique_keys.hint("merge"), key, "left_semi").drop(key)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        lookup_join(keyed, duplicate_keys, [key], "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )
