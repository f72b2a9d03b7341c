"""Tokenizes documents and splits the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlight.llm.arrays import offsets, segment_ids, ranges
from wardlight.llm.corpus import map_batches, sanitize_text, text_batch_slices

_REMEMBERED_BYTES = 24 << 20
_CHUNK_BYTES = 2 << 20
_WORDS_PER_RUN = 200
_IDS = pa.list_(pa.uint32())


def _build_byte_mask(values) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]
_SINGLE_BYTE_SPACE = _build_byte_mask(space[0] for space in _SPACES if len(space) == 1)
_MULTIBYTE_SPACE_PENULTIMATE = _build_byte_mask(
    space[-2] for space in _SPACES if len(space) > 1
)
_ASCII_LETTER = _build_byte_mask(value for value in range(128) if chr(value).isalpha())


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed byte-level token boundaries: a space, newline, comma or period after a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_boundary[space_idx] = ~(
        _SINGLE_BYTE_SPACE[data[space_idx - 1]]
        | _MULTIBYTE_SPACE_PENULTIMATE[data.take(space_idx - 2, mode="clip")]
    )
    punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_idx] = _ASCII_LETTER[data[punctuation_idx - 1]]
    return is_boundary


def _splits_at_words(definition: dict) -> bool:
    """Return whether text can be split at `_find_word_boundaries` without changing the tokenizer's output."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not definition.get("normalizer")
        and all(byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition.get("added_tokens", ())
        )
    )


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    data = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    return np.frombuffer(data, np.uint8), offsets(pc.binary_length(texts).to_numpy())


def _to_string_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(byte_offsets) - 1,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )


class CachingEncoder:
    """Tokenizer that encodes each distinct word once and caches common words, provided the ids are unaffected."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_words(json.loads(definition))
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _IDS)}
        )

        # Byte-level tokens use one character per byte, while added tokens are stored as literal text.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], _IDS)]
        for batch_slice in text_batch_slices(texts, 1 << 15):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated runs of words and split the ids by byte length, at half the cost of `_encode_each`."""
        data, word_offsets = _to_bytes_and_offsets(words)
        is_run_start = ~_find_word_boundaries(data)[word_offsets] | (
            np.arange(len(word_offsets)) % _WORDS_PER_RUN == 0
        )
        ids = self._encode_each(
            _to_string_array(data, word_offsets[is_run_start])
        ).flatten()
        token_offsets = np.searchsorted(
            offsets(self._token_bytes.take(ids.to_numpy())), word_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _recall(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Look up distinct words, encoding cache misses. Return an array of id lists and each word's index into it."""
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        updated_cache = pa.concat_batches(
            [
                self._known,
                pa.record_batch({"word": misses, "ids": self._encode_words(misses)}),
            ]
        )
        # Common words are cached early, so evict the newer half when the cache is full.
        self._known = (
            updated_cache
            if updated_cache.nbytes <= _REMEMBERED_BYTES
            else self._known[: len(self._known) // 2]
        )
        return updated_cache["ids"], cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the token count of each text."""
        if not self._by_words:
            id_lists = self._encode_each(texts)
            return (
                id_lists.flatten().to_numpy(),
                id_lists.value_lengths().to_numpy().astype(np.int64),
            )
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(data, word_offsets).dictionary_encode()

        cached_ids, cache_indices = self._recall(words.dictionary)
        id_lists = cached_ids.take(cache_indices)
        word_indices = words.indices.to_numpy()
        token_counts = id_lists.value_lengths().to_numpy().take(word_indices)
        ids = id_lists.values.to_numpy().take(
            ranges(id_lists.offsets.to_numpy().take(word_indices), token_counts)
        )
        return ids, np.diff(
            offsets(token_counts)[np.searchsorted(word_offsets, text_offsets)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


def _build_piece_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    token_counts: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4", copy=False)
    token_counts = token_counts + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx = segment_ids(piece_counts)
    piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
    ends = token_counts[doc_idx] - capacity * (piece_counts[doc_idx] - 1 - piece_idx)
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer((ids.itemsize * offsets(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of `capacity` ids. The first piece may be shorter.

    The output has only `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text yields only `end_id`. Duplicate rows yield duplicate pieces.
    `tokenizer_file` is a `tokenizers` JSON file and only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("a piece must hold at least one token")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"], _CHUNK_BYTES):
                ids, token_counts = _get_encoder(broadcast_definition.value).encode(
                    batch["text"][batch_slice]
                )
                yield _build_piece_batch(
                    batch["doc_id"][batch_slice], ids, token_counts, capacity, end_id
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    return map_batches(
        texts,
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
