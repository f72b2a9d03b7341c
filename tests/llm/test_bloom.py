"""Tests that the Bloom filter has no false negatives and, given enough memory, a low false positive rate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlight.llm.bloom import BloomFilter


@pytest.mark.parametrize(
    "count, max_bytes, most_passing",
    [(0, 1 << 20, 0), (5000, 1 << 20, 0.01), (5000, 16, 1)],
)
def test_has_no_false_negatives(spark, count, max_bytes, most_passing):
    members_df = spark.range(count).select(F.xxhash64("id"))
    bloom = BloomFilter(members_df, max_bytes)
    non_members = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    assert bloom.may_hold(members_df.toArrow()[0].to_numpy()).all()
    assert (
        bloom.may_hold(non_members).mean() <= most_passing
        and bloom.words.nbytes <= max_bytes
    )
