"""Tests for spaced-seed decontamination against a brute-force sliding window. Benchmark items are synthetic."""

from itertools import combinations
from random import Random

import pytest

from tests.building import multiset, collect_row_counts
from tests.llm.texts import (
    documents,
    preserves_colliding_columns,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    words,
)
from wardlight.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from wardlight.llm.queries import benchmark_overlaps, load


def benchmark(spark, *texts):
    return documents(spark, texts).toDF("item_id", "text")


def has_overlap(text, item):
    for offset in range(-len(item), len(text)):
        matches = [
            0 <= offset + i < len(text) and text[offset + i] == word
            for i, word in enumerate(item)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, max(8, len(item)))
            for i in range(len(item))
        ):
            return True
    return False


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_overlaps_match_brute_force(spark, block_bytes):
    rng = Random(0)
    items = [rng.choices("ab", k=size) for size in (5, 8, 9, 11, 12, 13, 20, 30)]
    texts = [rng.choices("ab", k=rng.randrange(40)) for _ in range(150)]
    results = find_overlaps(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, *map(" ".join, items)),
        block_bytes=block_bytes,
    ).collect()
    assert len(results) == len(texts)
    assert {
        (row.doc_id, overlap.item_id) for row in results for overlap in row.overlaps
    } == {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap(text, item)
    }


def test_overlap_allows_any_two_substitutions_but_not_three(spark):
    item = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    clean_df = drop_contaminated(
        documents(spark, texts), benchmark(spark, " ".join(item))
    )
    assert collect_row_counts(clean_df, "doc_id") == multiset(
        *(
            (doc_id,)
            for doc_id, positions in enumerate(substitutions)
            if len(positions) == 3
        )
    )


def test_locates_overlap_regardless_of_case_punctuation_or_script(spark):
    rng = Random(0)
    item = words(rng, 40, "east")
    ideographs = "".join(map(chr, range(0x4E00, 0x4E14)))
    leaked_text = ",\n".join(
        "changed" if i % 10 == 5 else word.upper() for i, word in enumerate(item)
    )
    prefix = f"\U0001f600 {random_text(rng, 90_000)} "
    overlaps_df = find_overlaps(
        documents(spark, [f"{prefix}{leaked_text}. End", f"x{ideographs}"]),
        benchmark(spark, " ".join(item), ideographs),
    )
    assert collect_row_counts(overlaps_df, "overlaps") == multiset(
        (((0, len(prefix), len(prefix + leaked_text), 40, 4),),),
        (((1, 1, 21, 20, 0),),),
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = edge_case_rows()
    leaked_item = (None, rows[4][1][:200])
    docs = with_colliding_columns(documents(spark, rows)).withColumnRenamed(
        "row", "overlaps"
    )
    clean_rows = drop_contaminated(
        with_colliding_columns(docs),
        benchmark(spark, leaked_item, leaked_item, (1, None), (2, "")),
    ).collect()
    assert multiset(*(row[:2] for row in clean_rows)) == multiset(*rows[:4], *rows[6:])
    assert preserves_colliding_columns(clean_rows) and all(
        row.overlaps == "row" for row in clean_rows
    )
    assert drop_contaminated(docs, benchmark(spark)).count() == len(rows)
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, leaked_item)
    ).isEmpty()


def test_large_benchmark_join_matches_broadcast_result(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, rows = Random(0), edge_case_rows()
    items = [random_text(rng, 30, "south") for _ in range(100)]
    # Skew the join: a third of the documents contain the same benchmark item.
    texts = [
        f"{random_text(rng, 20)} {items[0 if i % 3 == 0 else i]}" for i in range(90)
    ]
    docs = with_colliding_columns(documents(spark, [*texts, *rows]))
    benchmark_df = benchmark(
        spark, *items, (None, rows[4][1][:200]), (1, None), (2, "")
    )

    joined_df = find_overlaps(docs, benchmark_df, block_bytes=3000)
    assert collect_row_counts(joined_df) == collect_row_counts(
        find_overlaps(docs, benchmark_df)
    )
    assert joined_df.filter("size(overlaps) > 0").count() == len(texts) + 2
    assert find_overlaps(documents(spark, []), benchmark_df, block_bytes=3000).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_query_flags_contaminated_documents(spark, medium_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(row.text) for row in load(spark, medium_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in load(spark, medium_dir, "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_overlaps(spark, medium_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
