"""Tests for SimHash against a reference implementation, and its inverted index against all-pairs comparison."""

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.building import multiset, make_df, collect_row_counts
from tests.llm.texts import (
    documents,
    preserves_colliding_columns,
    brute_force_components,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from wardlight.llm import simhash
from wardlight.llm.queries import load, simhash_groups
from wardlight.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes))
        or "0",
        2,
    )


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \v",
        "One",
        "ÉA b\xa0c\x1cd",
        "a b c d",
        "a\tb\r\nc  d e",
        "a a a a a a b",
    ]
    actual = documents(spark, texts).select("text", fingerprint()).collect()
    assert {text: value % 2**64 for text, value in actual} == {
        text: reference_simhash(text) for text in texts
    }


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(4, 256), (4, 1e-6), (2, 256), (7, 256)]
)
def test_connected_components_match_brute_force_for_any_cell_size(
    spark, monkeypatch, distance, cell_rows
):
    monkeypatch.setattr(simhash, "_USUAL_CELL_ROWS", cell_rows)
    rng = Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), num_bits)
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    neighbours = [
        flip_bits(centre, num_bits)
        for centre in centres
        for num_bits in (distance, distance + 1)
    ]
    fingerprints = sorted(
        {*centres, *neighbours, *(flip_bits(centres[0], 3) for _ in range(200))}
    )
    nodes = make_df(
        spark, [(value - (value >> 63 << 64),) for value in fingerprints], "node bigint"
    )
    edges = {
        frozenset(node % 2**64 for node in edge)
        for edge in find_near_duplicate_edges(nodes, distance, slice_rows=20).collect()
    }
    assert brute_force_components(
        fingerprints, lambda a, b: {a, b} in edges
    ) == brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )


def test_deduplicates_edge_case_rows_and_skewed_group(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edge_cases = edge_case_rows()
    text = random_text(Random(0), 2000)
    near_duplicates = [
        (None, text),
        *((doc_id, f"{text} {doc_id % 7}") for doc_id in range(5, 60)),
    ]
    docs = with_colliding_columns(documents(spark, edge_cases + near_duplicates))
    assert collect_row_counts(
        group_near_duplicates(docs), "doc_id", "component_id"
    ) == multiset(
        *((doc_id, 900) for doc_id, _ in edge_cases[:3]),
        *((doc_id, doc_id) for doc_id, _ in edge_cases[3:]),
        *((doc_id, 5) for doc_id, _ in near_duplicates),
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert multiset(*(row[:2] for row in deduplicated)) == multiset(
        edge_cases[0], edge_cases[3], *edge_cases[5:], near_duplicates[1]
    ) and preserves_colliding_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, medium_dir):
    rows = sorted(load(spark, medium_dir, "documents").collect())
    fingerprints = [reference_simhash(row.text) for row in rows]
    root_indices = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    expected = [
        (row.doc_id, f"{value:016x}", rows[root].doc_id)
        for row, value, root in zip(rows, fingerprints, root_indices)
    ]
    assert collect_row_counts(simhash_groups(spark, medium_dir)) == multiset(*expected)
