"""A Bloom filter that lets a scan drop hashes which cannot match the other side of a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 64 MB. Saturation adds false positives, but never false negatives.
MAX_BITS = 1 << 29
_BITS_PER_HASH = 512
# Size of each bitmap returned by `bitmap_construct_agg`.
_CHUNK_BITS = 1 << 15
_PROBE_SHIFTS = (0, 32)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets two bits per hash."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes. `df` should be cheap to scan twice."""
        target_bits = 1 << (df.count() * _BITS_PER_HASH).bit_length()
        n_bits = min(max(target_bits, _CHUNK_BITS), MAX_BITS)
        probes = [
            F.shiftright(column, shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        bit_index = F.col("bit")
        chunks = (
            df.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.floor(bit_index / _CHUNK_BITS))
            .agg(F.bitmap_construct_agg(bit_index % _CHUNK_BITS))
        )
        bits = np.zeros((n_bits // _CHUNK_BITS, _CHUNK_BITS // 8), np.uint8)
        for chunk_index, bitmap in chunks.collect():
            bits[chunk_index] = np.frombuffer(bitmap, np.uint8)
        return cls(bits.ravel())

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask for `hashes`, which may include false positives."""
        mask = np.ones(len(hashes), np.uint8)
        for shift in _PROBE_SHIFTS:
            bit_index = (hashes >> shift) & (len(self.bits) * 8 - 1)
            mask &= self.bits[bit_index >> 3] >> (bit_index & 7).astype(np.uint8)
        return mask.view(bool)
