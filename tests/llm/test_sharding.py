"""Tests for shuffled sharding: lossless round trip, balance, determinism and uniformity."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import multiset, collect_row_counts
from tests.llm.texts import (
    documents,
    preserves_colliding_columns,
    edge_case_rows,
    with_colliding_columns,
)
from wardlight.llm.queries import load, shuffled_shards
from wardlight.llm.sharding import shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows, num_shards):
    assert Counter((row.shard, row.slot) for row in rows) == multiset(
        *((n % num_shards, n // num_shards) for n in range(len(rows)))
    )


@pytest.mark.parametrize("shards", [1, 4, 20])
def test_edge_case_rows_round_trip(spark, tmp_path, shards):
    docs = with_colliding_columns(documents(spark, edge_case_rows())).withColumn(
        "Slot", F.lit("replaced")
    )
    written = write_shards(
        docs, str(tmp_path / "shards"), shards, bucket_bytes=50_000
    ).collect()
    assert multiset(*(row[:2] for row in written)) == multiset(
        *edge_case_rows()
    ) and preserves_colliding_columns(written)
    assert_balanced_and_contiguous(written, shards)
    for file in tmp_path.glob("shards/*/part-*"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shuffle_is_uniform_and_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(docs, seed):
        sharded = shuffle_into_shards(docs, 10, seed, bucket_bytes=30_000).orderBy(
            "shard", "slot"
        )
        return [row.doc_id for row in sharded.collect()]

    docs = documents(spark, ["the same text"] * 5000)
    shuffled_ids = get_shuffled_ids(docs, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(docs.repartition(3), 1)
        != get_shuffled_ids(docs, 2)
    )
    # Chi-squared test with 81 degrees of freedom: a uniform shuffle exceeds 140 about once in 20,000 trials.
    observed_counts = np.histogram2d(shuffled_ids, range(5000), 10)[0]
    assert ((observed_counts - 50) ** 2 / 50).sum() < 140


def test_duplicate_rows_are_distributed_across_shards(spark):
    docs = documents(
        spark, [(0, "flood")] * 1000 + [(doc_id, "other") for doc_id in range(1, 2001)]
    )
    sharded = shuffle_into_shards(docs, 10, bucket_bytes=10_000).collect()
    assert_balanced_and_contiguous(sharded, 10)
    duplicates_per_shard = Counter(row.shard for row in sharded if row.text == "flood")
    assert (
        duplicates_per_shard.total() == 1000
        and max(duplicates_per_shard.values()) < 140
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 3).isEmpty()


def test_query_preserves_sample_data_in_balanced_shards(spark, medium_dir):
    result = shuffled_shards(spark, medium_dir)
    texts = {
        row.doc_id: row.text.encode()
        for row in load(spark, medium_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(data) + 8, crc32(data), "rows", None)
        for doc_id, data in texts.items()
    ]
    assert collect_row_counts(result.drop("shard", "slot")) == multiset(*expected)
    assert_balanced_and_contiguous(result.collect(), 24)
