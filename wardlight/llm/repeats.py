"""Exact substring deduplication of long passages in a corpus, using suffix arrays over small blocks.

A window is `min_length` bytes of one text, and its anchor (minimizer) is the minimum hash of its shorter substrings.
Identical windows have the same anchor, so the corpus can be partitioned by anchor into independently indexed blocks.
Consecutive windows with the same anchor are grouped into an excerpt. Only excerpts whose anchor occurs more than
once are fetched, and identical excerpts are indexed once, along with their occurrence count.

Repeated word sequences are found with the same algorithm, using word hashes as symbols instead of bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardlight.functions.arrays import evaluate_once
from wardlight.llm.arrays import (
    SubstringHashes,
    offsets,
    batch_slices,
    ranges,
    run_bounds,
    rebatch_by_key,
)
from wardlight.llm.burrows_wheeler import MAX_BLOCK_BYTES, mark_repeat_starts
from wardlight.llm.corpus import (
    map_batches,
    deduplicate_with_counts,
    apply_text_udf,
    row_key,
    settle,
    text_bytes,
    text_batch_slices,
    with_lookup_columns,
)
from wardlight.llm.words import split_words
from wardlight.plans.joins import (
    lookup_join,
    salted_lookup_join,
    get_shuffle_partitions,
)

# The initial anchor length is a sixth of a window, long enough that common phrases rarely produce shared anchors.
_ANCHOR_SHARE = 6
# Windows with a hot anchor are re-anchored using this many times fewer, and therefore longer, candidate substrings.
_NARROWING = 20
# Symbol dtypes. Windows are measured in symbols, but offsets and lengths in Spark are always in bytes.
_BYTE = np.dtype(np.uint8)
_WORD = np.dtype(np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_text_words(texts: pa.Array) -> pa.Array:
    """Encode each text as its concatenated word hashes."""
    words = split_words(texts)
    data = words.hashes().tobytes()
    bounds = offsets(words.counts * _WORD.itemsize).tolist()
    return pa.array(
        [data[start:end] for start, end in zip(bounds, bounds[1:])], pa.binary()
    )


def _split_into_excerpts(
    texts: pa.RecordBatch, min_length: int, choices: int, symbol: np.dtype
) -> pa.RecordBatch:
    """Split texts, each at least one window long, into excerpts of at most `choices` windows that share an anchor."""
    data = b"".join(texts["data"].to_pylist())
    bounds = offsets(pc.binary_length(texts["data"]).to_numpy() // symbol.itemsize)
    anchor_len = min_length - choices + 1
    hashes = SubstringHashes(np.frombuffer(data, symbol)).between(
        slice(bounds[-1] - anchor_len + 1), slice(anchor_len, None)
    )
    anchors = _sliding_minimum(hashes, choices)

    window_ends = bounds[1:] - min_length + 1
    split_points = np.unique(
        np.concatenate([run_bounds(anchors), bounds[:-1], window_ends])
    )
    excerpt_counts = -(-np.diff(split_points) // choices)
    starts = split_points[:-1].repeat(excerpt_counts) + choices * ranges(
        np.zeros_like(excerpt_counts), excerpt_counts
    )
    ends = np.append(starts[1:], split_points[-1])
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    within_one_text = starts < window_ends[text_idx]
    starts = starts[within_one_text]
    ends = ends[within_one_text]
    text_idx = text_idx[within_one_text]

    # An anchor repeats within an excerpt if it leaves the sliding window but is still the next window's minimum.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    has_repeated_anchor = np.searchsorted(anchor_exits, ends - 1) > np.searchsorted(
        anchor_exits, starts
    )
    byte_starts = starts * symbol.itemsize
    byte_ends = (ends + min_length - 1) * symbol.itemsize
    digests = [
        xxh3_128_digest(data[start:end])
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    return pa.record_batch(
        {
            "key": texts["key"].take(text_idx),
            "copies": texts["copies"].take(text_idx),
            "start": (byte_starts - bounds[text_idx] * symbol.itemsize).astype(
                np.int32
            ),
            "length": (byte_ends - byte_starts).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "twice": has_repeated_anchor,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], min_length: int, choices: int, symbol: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.filter(
            pc.binary_length(batch["data"]).to_numpy() >= min_length * symbol.itemsize
        )
        for batch_slice in text_batch_slices(texts["data"], symbol.itemsize << 17):
            yield _split_into_excerpts(texts[batch_slice], min_length, choices, symbol)


def _find_block_repeats(
    block: pa.RecordBatch, min_length: int, symbol: np.dtype
) -> pa.RecordBatch:
    """Return the byte ranges covered by repeated windows in a block's excerpts."""
    lengths = pc.binary_length(block["data"]).to_numpy() // symbol.itemsize
    bounds = offsets(lengths)
    window_counts = lengths - min_length + 1
    copies = np.zeros(bounds[-1], np.uint8)
    copies[ranges(bounds[:-1], window_counts)] = np.minimum(
        block["copies"].to_numpy(), 2
    ).repeat(window_counts)
    is_repeat = mark_repeat_starts(
        np.frombuffer(b"".join(block["data"].to_pylist()), symbol), copies, min_length
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(-1, 2).T
    )
    excerpt_idx = np.searchsorted(bounds, starts, "right") - 1
    return pa.record_batch(
        {
            "digest": block["digest"].take(excerpt_idx),
            "from": (starts - bounds[excerpt_idx]).astype(np.int32) * symbol.itemsize,
            "to": (ends - bounds[excerpt_idx] + min_length - 1).astype(np.int32)
            * symbol.itemsize,
        }
    )


def _find_repeats_in_batches(
    batches: Iterator[pa.RecordBatch],
    min_length: int,
    block_bytes: int,
    symbol: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        group_bounds = run_bounds(batch["anchor"].to_numpy())
        group_sizes = np.add.reduceat(
            pc.binary_length(batch["data"]).to_numpy(), group_bounds[:-1]
        )
        for block in batch_slices(group_sizes, block_bytes):
            yield _find_block_repeats(
                batch[group_bounds[block.start] : group_bounds[block.stop]],
                min_length,
                symbol,
            )


def _filter_shared_anchors(excerpts: DataFrame, is_hot: Column) -> DataFrame:
    """Keep excerpts whose anchor occurs more than once. Hot anchors are flagged `crowded`, and only those are salted."""
    occurrences = F.sum(F.col("copies") + F.col("twice").cast("int"))
    anchors = excerpts.groupBy("anchor").agg(
        occurrences.alias("uses"), is_hot.alias("crowded")
    )
    anchors = settle(anchors.filter(F.col("uses") > 1).drop("uses"), "anchors")
    hot_anchors = settle(anchors.filter("crowded"), "crowded_anchors")
    hot, rest = (
        salted_lookup_join(excerpts, hot_anchors, ["anchor"], ["key", "start"], how)
        for how in ("inner", "left_anti")
    )
    return hot.union(lookup_join(rest, anchors, ["anchor"]))


def _fetch_distinct(
    texts: DataFrame, excerpts: DataFrame, symbols: Column
) -> DataFrame:
    """Return each distinct excerpt's bytes, read from its first occurrence, and its occurrence count."""
    distinct = excerpts.groupBy("digest", "anchor", "crowded").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "length")).alias("place"),
    )
    excerpts_by_key = distinct.groupBy("place.key").agg(
        F.collect_list(
            F.struct(
                "digest", "anchor", "crowded", "copies", "place.start", "place.length"
            )
        ).alias("wanted")
    )

    def slice_excerpts(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda x: x.withField("data", F.substring(data, x.start + 1, x.length)),
        )

    joined = texts.join(excerpts_by_key.hint("merge"), "key").withColumn(
        "data", symbols
    )
    return joined.select(F.inline(evaluate_once(F.col("data"), slice_excerpts))).drop(
        "start", "length"
    )


def _merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into `spans`. Intervals per key are bounded by text length."""
    distinct = F.collect_set(F.struct("from", "to"))
    endpoints = intervals.groupBy("key").agg(
        *(F.sort_array(distinct[field]).alias(field) for field in ("from", "to"))
    )
    starts = F.filter("from", lambda start, i: (i == 0) | (start > F.get("to", i - 1)))
    ends = F.filter(
        "to", lambda end, i: F.coalesce(end < F.get("from", i + 1), F.lit(True))
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return endpoints.select("key", spans.alias("spans"))


def _covered(
    texts: DataFrame,
    min_length: int,
    choices: int,
    block_bytes: int,
    symbol: np.dtype,
    symbols: Column,
) -> DataFrame:
    """Return the `spans` covered by repeated windows, omitting texts that have none.

    `texts` has columns `key` (unique), `data` and `copies`. `symbols` is an expression over `data` that produces
    the sequence to search, as concatenated values of dtype `symbol`.

    An anchor is hot (`crowded`) if its excerpts exceed one block. Those excerpts are searched recursively as separate
    texts with longer anchors. Recursion stops once the anchor is the whole window, and so has one distinct excerpt.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, copies bigint, start int, length int, anchor bigint, twice boolean, digest binary"
    extract = partial(
        _extract_excerpts, min_length=min_length, choices=choices, symbol=symbol
    )
    excerpts = settle(
        map_batches(texts.withColumn("data", symbols), extract, schema), "excerpts"
    )
    shared = settle(
        _filter_shared_anchors(
            excerpts, (F.sum("length") > block_bytes) & F.lit(choices > 1)
        ),
        "shared_excerpts",
    )
    distinct = settle(_fetch_distinct(texts, shared, symbols), "distinct_excerpts")

    partitioned = distinct.filter(~F.col("crowded")).repartition(
        get_shuffle_partitions(texts), "anchor"
    )
    search = partial(
        _find_repeats_in_batches,
        min_length=min_length,
        block_bytes=block_bytes,
        symbol=symbol,
    )
    repeats = map_batches(
        partitioned.sortWithinPartitions("anchor"),
        search,
        "digest binary, from int, to int",
    )
    hot_excerpts = distinct.filter("crowded").select(
        F.col("digest").alias("key"), "data", "copies"
    )
    if not hot_excerpts.isEmpty():
        hot_spans = _covered(
            hot_excerpts,
            min_length,
            max(1, choices // _NARROWING),
            block_bytes,
            symbol,
            F.col("data"),
        )
        repeats = repeats.union(hot_spans.select("key", F.inline("spans")))

    joined = salted_lookup_join(
        shared, settle(repeats, "repeats"), ["digest"], spread_by=["key", "start"]
    )
    return _merge_spans(
        joined.select(
            "key",
            *((F.col("start") + F.col(field)).alias(field) for field in ("from", "to")),
        )
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_length: int,
    block_bytes: int,
    symbol: np.dtype,
    symbols: Column,
) -> DataFrame:
    choices = min_length - min_length // _ANCHOR_SHARE
    return settle(
        _covered(texts, min_length, choices, block_bytes, symbol, symbols),
        "repeated_spans",
    )


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, block_bytes: int
) -> DataFrame:
    """Return the `word_spans` covered by repeated sequences of `min_words` words, omitting texts that have none."""
    word_hashes = apply_text_udf(
        _hash_text_words, "binary", F.make_valid_utf8(F.col("data").cast("string"))
    )
    spans = _find_repeated_spans(texts, min_words, block_bytes, _WORD, word_hashes)

    def to_word_offsets(span: Column) -> Column:
        return F.struct(
            *(
                (span[field] / _WORD.itemsize).cast("int").alias(field)
                for field in ("start", "end")
            )
        )

    return spans.select(
        "key", F.transform("spans", to_word_offsets).alias("word_spans")
    )


def _remove_spans(data: Column) -> Column:
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.length(data))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    # These casts only reinterpret the bytes, so the parts can be concatenated in one pass.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _coalesce_empty_array(name: str, found: Column) -> Column:
    return F.coalesce(found[name], F.array())


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    block_bytes: int = 1 << 18,
    min_words: int | None = None,
) -> DataFrame:
    """Add `spans`, the duplicate byte ranges of each text, and `kept`, the bytes left after removing them.

    A byte is removed if it is in a `min_length`-byte window that also occurs elsewhere, in the same text or another.
    All occurrences are removed. They may overlap, but never cross text boundaries. Spans are maximal, with `start`
    and exclusive `end` as UTF-8 byte offsets, so `kept` may contain partial characters. Texts that are null, empty
    or shorter than `min_length` have no spans. A duplicate row counts as another occurrence of its text.

    A passage of many short words can fall below `min_length`. If `min_words` is set, an additional `word_spans` column
    reports the ranges covered by repeated sequences of that many words, ignoring case and separators. These spans
    are measured in words (runs of letters, marks and digits) and do not affect `kept`.

    Each task indexes `block_bytes` at a time and needs roughly 100 times that much memory.
    """
    if not 2 <= min_length <= block_bytes // 2 <= MAX_BLOCK_BYTES // 2:
        raise ValueError(
            f"a block must hold two windows of two bytes or more, and at most {MAX_BLOCK_BYTES} bytes"
        )
    if min_words is not None and not 2 <= min_words <= block_bytes // (
        2 * _WORD.itemsize
    ):
        raise ValueError(
            f"a block must hold two runs of two words or more, at {_WORD.itemsize} bytes a word"
        )
    eligible_docs = docs.filter(
        F.octet_length("text") >= min(min_length, min_words or min_length)
    )
    texts = deduplicate_with_counts(
        eligible_docs.select(row_key().alias("key"), text_bytes().alias("data"))
    )
    spans = _find_repeated_spans(
        texts.filter(F.length("data") >= min_length),
        min_length,
        block_bytes,
        _BYTE,
        F.col("data"),
    )
    if min_words is not None:
        spans = spans.join(
            _find_repeated_word_spans(texts, min_words, block_bytes), "key", "full"
        )
    columns = {
        name: partial(_coalesce_empty_array, name) for name in spans.drop("key").columns
    }
    with_spans = with_lookup_columns(docs, row_key(), spans, **columns)
    return with_spans.withColumn("kept", evaluate_once(text_bytes(), _remove_spans))
