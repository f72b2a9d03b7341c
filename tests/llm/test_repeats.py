"""Tests for repeated substring removal against brute-force sliding window counts."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import multiset, collect_row_counts
from tests.llm.texts import (
    documents,
    preserves_colliding_columns,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    words,
)
from wardlight.llm import repeats
from wardlight.llm.burrows_wheeler import lcp_array, suffix_array
from wardlight.llm.queries import load, repeated_passages
from wardlight.llm.repeats import remove_repeats


def brute_force_byte_repeats(texts, min_bytes):
    """Yield the repeated byte spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + min_bytes])
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    for data in encoded:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            if window_counts[hash(data[i : i + min_bytes])] > 1:
                repeat_mask[i : i + min_bytes] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(
                range(len(data)), repeat_mask.tolist().__getitem__
            )
            if is_repeated
        ]
        yield tuple((run[0], run[-1] + 1) for run in runs), np.frombuffer(
            data, np.uint8
        )[~repeat_mask].tobytes()


def brute_force_word_repeats(texts, min_words):
    """Yield the word spans covered by repeated n-grams for each text."""
    tokenized = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()) for text in texts
    ]
    ngrams_by_doc = [
        [tuple(tokens[i : i + min_words]) for i in range(len(tokens) - min_words + 1)]
        for tokens in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for ngrams in ngrams_by_doc:
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(min_words)
        }
        boundaries = sorted(covered ^ {i + 1 for i in covered})
        yield tuple(zip(boundaries[::2], boundaries[1::2]))


def assert_word_repeats_match(spark, rows, min_words, **options):
    actual = remove_repeats(
        with_colliding_columns(documents(spark, rows)),
        400,
        min_words=min_words,
        **options,
    ).collect()
    texts = [text for _, text in rows]
    expected = zip(
        rows,
        brute_force_byte_repeats(texts, 400),
        brute_force_word_repeats(texts, min_words),
    )
    assert Counter(
        (row.doc_id, tuple(row.spans), bytes(row.kept), tuple(row.word_spans))
        for row in actual
    ) == multiset(
        *(
            (doc_id, *byte_result, word_spans)
            for (doc_id, _), byte_result, word_spans in expected
        )
    )
    assert preserves_colliding_columns(actual)


def assert_byte_repeats_match(spark, rows, min_bytes, **options):
    actual = remove_repeats(
        with_colliding_columns(documents(spark, rows)), min_bytes, **options
    ).collect()
    expected = brute_force_byte_repeats([text for _, text in rows], min_bytes)
    assert Counter(
        (row.doc_id, tuple(row.spans), bytes(row.kept)) for row in actual
    ) == multiset(*((doc_id, *result) for (doc_id, _), result in zip(rows, expected)))
    assert preserves_colliding_columns(actual)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 4), st.integers(1, 40))
def test_lcp_array_is_exact_up_to_limit(pattern, repetitions, limit):
    text = [*pattern * repetitions, 0]
    suffix_starts = suffix_array(np.array(text, np.uint16))
    suffixes = [text[start:] for start in suffix_starts]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(limit, len(commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(np.array(text, np.uint16)[suffix_starts - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize("length", [2, 13])
def test_byte_repeats_with_small_alphabet(spark, length):
    rng = Random(length)
    assert_byte_repeats_match(
        spark,
        [(n, "".join(rng.choices("aé", k=rng.randrange(60)))) for n in range(40)],
        length,
    )


def test_byte_repeats_handle_exact_threshold_periodic_texts_and_edge_cases(spark):
    rng = Random(0)
    long, short, split, within_doc = (
        rng.randbytes(size).hex() for size in (200, 200, 300, 210)
    )
    texts = [
        f"<{long}>",
        f"({long})",
        f"<{short[1:]}>",
        f"({short[1:]})",
        split,
        split[:300],
        split[300:],
    ]
    texts += [
        f"{within_doc}-{within_doc}",
        "x" * 400,
        "y" * 401,
        "pq" * 201,
        "rs" * 200 + "r",
        "z" * 30_000,
        random_text(rng, 30) * 9,
    ]
    assert_byte_repeats_match(spark, [*enumerate(texts), *edge_case_rows()], 400)


def test_passage_shared_by_all_documents_is_searched_in_small_blocks(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_covered = repeats._covered
    depths = []
    rng = Random(0)
    monkeypatch.setattr(
        repeats,
        "_covered",
        lambda *args: depths.append(args[2]) or original_covered(*args),
    )
    passage = random_text(rng, 25)
    assert_byte_repeats_match(
        spark,
        [
            (n, random_text(rng, 20) + passage + random_text(rng, 20))
            for n in range(300)
        ],
        60,
        block_bytes=1000,
    )
    assert depths == [50, 2, 1]


def test_heavily_duplicated_row_is_indexed_once(spark, monkeypatch):
    original_fetch = repeats._fetch_distinct
    fetched = []
    rng = Random(0)
    monkeypatch.setattr(
        repeats,
        "_fetch_distinct",
        lambda *args: fetched.append(original_fetch(*args)) or fetched[-1],
    )
    duplicate_text = random_text(rng, 90)
    unique_text = random_text(rng, 90)
    assert_byte_repeats_match(
        spark,
        [
            *[(None, duplicate_text)] * 200,
            (None, unique_text),
            (1, f"{duplicate_text[:450]}!"),
        ],
        400,
    )
    (excerpts,) = fetched
    assert excerpts.count() == excerpts.select("digest").distinct().count()


def test_query_reports_but_keeps_word_repeats_below_byte_threshold(spark, tmp_path):
    long, short = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    texts = [f"ka {long} tu", f"sal {long} ven", f"ka {short} tu", f"sal {short} ven"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            len(text),
            0,
            0,
            sha256(text.encode()).hexdigest(),
            repeated_word_count,
        )
        for doc_id, (text, repeated_word_count) in enumerate(zip(texts, [51, 51, 0, 0]))
    ]
    assert collect_row_counts(repeated_passages(spark, str(tmp_path))) == multiset(
        *expected
    )


def test_word_repeats_ignore_formatting_and_handle_edge_cases(spark):
    rng = Random(1)
    passage = words(rng, 51, "east")
    split = words(rng, 80)
    texts = [
        " ".join(passage),
        ",\n".join(passage).upper(),
        *map(" ".join, [split, split[:40], split[40:]]),
    ]
    texts += [
        " ".join("x" * 51),
        " ".join("y" * 52),
        *[" ".join("z" * 51)] * 2,
        "-" * 500,
    ]
    assert_word_repeats_match(spark, [*enumerate(texts), *edge_case_rows()], 51)


def test_words_shared_by_all_documents_are_searched_in_small_blocks(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(2)
    passage = random_text(rng, 20)
    rows = [
        (n, f"{random_text(rng, 8)} {passage} {random_text(rng, 8)}")
        for n in range(200)
    ]
    assert_word_repeats_match(spark, rows, 12, block_bytes=1000)


@pytest.mark.parametrize("min_words", [1, 1 << 15])
def test_rejects_out_of_range_min_words(spark, min_words):
    with pytest.raises(ValueError, match="two words"):
        remove_repeats(documents(spark, []), min_words=min_words)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, small_dir):
    rows = load(spark, small_dir, "documents").collect()
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_word_repeats([row.text for row in rows], 51)
    ]
    expected = [
        (
            row.doc_id,
            size := len(row.text.encode()),
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
            count,
        )
        for row, (spans, remaining_bytes), count in zip(
            rows,
            brute_force_byte_repeats([row.text for row in rows], 400),
            repeated_word_counts,
        )
    ]
    assert collect_row_counts(repeated_passages(spark, small_dir)) == multiset(
        *expected
    )
