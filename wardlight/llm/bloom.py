"""A size-bounded Bloom filter, built with Spark and probed with NumPy, to prefilter a join input before the shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each hash sets three bits in one 64-bit word. These shifts extract the bit positions and word index from the hash.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
_HASHES_PER_WORD = 2


class BloomFilter:
    """A Bloom filter of at most `max_bytes`, built from a single-column DataFrame of well-distributed bigint hashes.

    There are no false negatives. Saturating the filter only increases the false positive rate.
    """

    def __init__(self, hashes_df: DataFrame, max_bytes: int = 32 << 20):
        self.words = np.zeros(
            min(hashes_df.count() // _HASHES_PER_WORD + 1, max_bytes // 8), np.int64
        )
        bit_positions = (
            F.shiftright("hash", shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        )
        mask = first.bitwiseOR(second).bitwiseOR(third)
        word_index = F.pmod(F.shiftright("hash", _WORD_SHIFT), F.lit(len(self.words)))
        word_masks = (
            hashes_df.toDF("hash")
            .groupBy(word_index.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        self.words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test signed 64-bit hashes for membership. False means the hash is definitely absent."""
        mask = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return self.words[(hashes >> _WORD_SHIFT) % len(self.words)] & mask == mask
