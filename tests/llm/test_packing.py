"""Tests that tokenization matches the reference tokenizer and that sequence packing is lossless and compact."""

import os
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import multiset, make_df, collect_row_counts
from tests.llm.texts import (
    documents,
    preserves_colliding_columns,
    edge_case_rows,
    with_colliding_columns,
)
from wardlight.llm import tokens
from wardlight.llm.bin_genetics import Island
from wardlight.llm.packing import GeneticSearchConfig, assemble_sequences, pack_chunks
from wardlight.llm.queries import TOKENIZER_FILE, load, pack_documents, packed_pieces
from wardlight.llm.tokens import CachingEncoder, tokenize_into_pieces

FRAGMENTS = [
    *" \n\t\r.,'s1é中\0\x1c\x85\xa0\u2003\u3000\U0001f600",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def reference_chunks(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space.append(
            (
                capacity
                if best_fit is None
                else free_space.pop(free_space.index(best_fit))
            )
            - length
        )
    return len(free_space)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(tokenizer_file, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    tokenizer_json = tokenizer_file.with_name(name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_same_token_ids()


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_evolved_packings_are_valid_and_no_worse_than_best_fit_decreasing(lengths):
    island = Island(np.array(lengths), 50, np.random.default_rng(0))
    population = island.evolve(island.founders(3), 3, 20)
    assert all(
        0 < island.loads(packing).min() <= island.loads(packing).max() <= 50
        for packing in population
    )
    assert (
        island.fewest_bins
        <= population[0].max() + 1
        <= best_fit_decreasing(lengths, 50)
    )


def make_exact_fit_triples(num_bins):
    """Generate lengths that exactly fill `num_bins` bins of capacity 1,000, with three items per bin."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, num_bins)
    medium = rng.integers(250, (1000 - large) // 2 + 1)
    return np.concatenate([large, medium, 1000 - large - medium])


def test_crossover_alone_inherits_full_bins_from_donor():
    island = Island(make_exact_fit_triples(20), 1000, np.random.default_rng(0))
    packing = island.founders(1)[0]
    donor = np.arange(60) % 20
    assert packing.max() + 1 >= 23
    for _ in range(100):
        if packing.max() + 1 > 20:
            packing = max(island.cross(packing, donor), packing, key=island.fitness)
    assert island.loads(packing).tolist() == [1000] * 20


def test_genetic_search_beats_best_fit_on_exact_fit_triples(spark):
    lengths = make_exact_fit_triples(40).tolist()
    packed = pack_chunks(
        with_colliding_columns(
            make_df(spark, [(length,) for length in lengths], "length bigint")
        ),
        1000,
    ).collect()
    assert sorted(row.length for row in packed) == sorted(
        lengths
    ) and preserves_colliding_columns(packed)
    assert (
        count_sequences(packed, 1000) <= 41 < 45 <= best_fit_decreasing(lengths, 1000)
    )


def test_edge_case_documents_round_trip_across_multiple_batches(spark, tokenizer_file):
    rows = [*edge_case_rows(), *((i, " a" * i) for i in range(60, 70))]
    chunks_df = tokenize_into_pieces(
        with_colliding_columns(documents(spark, rows)), str(tokenizer_file), 64, 2
    )
    unpacked = []
    for row in assemble_sequences(
        pack_chunks(chunks_df, 64, GeneticSearchConfig(lot_pieces=5, epochs=1))
    ).collect():
        assert len(row.ids) == 4 * sum(row.lengths) <= 4 * 64
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        unpacked += [
            (doc_id, chunk.tobytes()) for doc_id, chunk in zip(row.doc_ids, chunks)
        ]
    assert multiset(*unpacked) == multiset(
        *((chunk[0], chunk[-1]) for chunk in reference_chunks(rows, tokenizer_file, 64))
    )


def test_isolates_unpackable_chunks_and_handles_empty_input(spark):
    packed = pack_chunks(
        make_df(spark, [(None,), (0,), (8,), (9,)], "length bigint"), 8
    ).collect()
    assert len({row.sequence_id for row in packed if row.offset == 0}) == 4
    assert pack_documents(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, medium_dir, tokenizer_file):
    expected = list(
        reference_chunks(
            load(spark, medium_dir, "documents").select("doc_id", "text").collect(),
            tokenizer_file,
            1024,
        )
    )
    packed_df = packed_pieces(spark, medium_dir)
    assert collect_row_counts(packed_df, *packed_df.columns[:5]) == multiset(
        *((*chunk, crc32(ids)) for *chunk, ids in expected)
    )
    assert count_sequences(packed_df.collect(), 1024) <= best_fit_decreasing(
        [chunk[3] for chunk in expected], 1024
    )
