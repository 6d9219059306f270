"""A Bloom filter over a column of 64-bit hashes, for dropping unmatched keys before a shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright, shiftrightunsigned

# Bounds on log2 of the number of 64-bit words. A filter uses one or two bytes per key, clamped to
# 16-128 MB. More keys than that raise the false positive rate but never cause false negatives.
MIN_WORD_BITS = 21
MAX_WORD_BITS = 24

_PART_BITS = 16


class BloomFilter(NamedTuple):
    """A blocked Bloom filter.

    A key's high bits index into ``words``, and its low 12 bits select two bits in that word.
    """

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test unsigned keys for membership. False means that a key is definitely absent."""
        word_indices = keys >> 65 - len(self.words).bit_length()
        words = self.words.take(word_indices.view(np.int64))
        return ((words >> (keys & 63)) & (words >> (keys >> 6 & 63)) & 1).astype(bool)

    def error_rate(self) -> float:
        """Estimate the false positive rate."""
        return float(np.bitwise_count(self.words).mean() / 64) ** 2


@contextmanager
def broadcast_sieve(rows: DataFrame, key: str) -> Iterator[Broadcast]:
    """Build a ``BloomFilter`` on a column and broadcast it for the duration of a ``with`` block."""
    word_bits = min(max((rows.count() // 8).bit_length(), MIN_WORD_BITS), MAX_WORD_BITS)
    part_bits = min(word_bits, _PART_BITS)

    def build_dense_part(word_masks: pa.Table) -> pa.Table:
        part = np.zeros(1 << part_bits, np.int64)
        part[word_masks["word"].to_numpy() % len(part)] = word_masks["bits"].to_numpy()
        return pa.table(
            {"part_no": word_masks["part_no"][:1], "part": [part.tobytes()]}
        )

    bitmask = expr(
        f"shiftleft(1L, int({key} & 63)) | shiftleft(1L, int(shiftright({key}, 6) & 63))"
    )
    parts = (
        rows.groupBy(shiftrightunsigned(key, 64 - word_bits).alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .withColumn("part_no", shiftright("word", part_bits))
        .groupBy("part_no")
        .applyInArrow(build_dense_part, "part_no long, part binary")
    )
    words = np.zeros((1 << word_bits - part_bits, 1 << part_bits), np.uint64)
    for part_no, part in parts.collect():
        words[part_no] = np.frombuffer(part, np.uint64)
    bloom_filter = rows.sparkSession.sparkContext.broadcast(BloomFilter(words.ravel()))
    try:
        yield bloom_filter
    finally:
        bloom_filter.destroy()
