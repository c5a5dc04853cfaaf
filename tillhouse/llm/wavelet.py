"""Wavelet matrix that stores token ids as bit planes and supports queries without decoding.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (Information Systems, 2015). The first plane
holds the most significant bit of every token. The tokens are then stably sorted by that bit, the
next plane holds their next bit, and so on. A rank query maps a position in one plane to the same
token's position in the next, so access, rank and select each take one step per plane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import fixed_size_slices

# Number of 64-bit words per block. Storing a cumulative popcount per block adds 6% space overhead.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_WORD, _COUNT = np.dtype("<u8"), np.dtype("<u4")
_SELECT_BATCH_SIZE = 1 << 13
# Sort in small batches so that the token indices fit in the CPU cache.
_SORT_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class BitPlane:
    """Bit vector stored in blocks with cumulative popcounts, padded with at least one zero."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Build a bit plane from a boolean array."""
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_WORDS), _WORD)
        packed = np.packbits(bits, bitorder="little")
        blocks.view(np.uint8).ravel()[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype(_COUNT))

    @classmethod
    def from_bytes(cls, buffer: bytes) -> BitPlane:
        """Deserialize the output of `to_bytes` as a zero-copy view."""
        n_blocks = len(buffer) // (_BLOCK_BITS // 8 + _COUNT.itemsize)
        blocks = np.frombuffer(buffer, _WORD, n_blocks * _BLOCK_WORDS).reshape(
            n_blocks, -1
        )
        return cls(blocks, np.frombuffer(buffer, _COUNT, offset=blocks.nbytes))

    def to_bytes(self) -> bytes:
        """Serialize the blocks followed by their cumulative popcounts, all little-endian."""
        return self.blocks.tobytes() + self.ones_before.tobytes()

    def bits(self, length: int) -> np.ndarray:
        """Return the first `length` bits as booleans."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = (
            (bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        popcounts = np.bitwise_count(
            self.blocks[block_idx] & ~(~np.uint64(0) << mask_widths)
        )
        return self.ones_before[block_idx] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        positions = np.empty(len(ranks), np.int64)
        for batch in fixed_size_slices(len(ranks), _SELECT_BATCH_SIZE):
            block_idx = np.searchsorted(block_ranks, ranks[batch], side="right") - 1
            bits = np.unpackbits(
                self.blocks[block_idx].view(np.uint8), axis=1, bitorder="little"
            )
            running_counts = (bits == bit).cumsum(axis=1, dtype=np.int16)
            bit_offsets = (
                running_counts > (ranks[batch] - block_ranks[block_idx])[:, None]
            ).argmax(axis=1)
            positions[batch] = block_idx * _BLOCK_BITS + bit_offsets
        return positions


@dataclass(frozen=True)
class WaveletMatrix:
    """Wavelet matrix over a sequence of `length` tokens. Positions are zero-based."""

    length: int
    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned token ids, with one plane per bit of the largest id."""
        planes = []
        for shift in reversed(range(int(tokens.max(initial=1)).bit_length())):
            bits = tokens & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            batches = [
                (tokens[batch], bits[batch])
                for batch in fixed_size_slices(len(bits), _SORT_BATCH_SIZE)
            ]
            zeros = [batch_tokens.compress(~is_one) for batch_tokens, is_one in batches]
            ones = [batch_tokens.compress(is_one) for batch_tokens, is_one in batches]
            tokens = np.concatenate([tokens[:0], *zeros, *ones])
        return cls(len(tokens), tuple(planes))

    def tokens(self) -> np.ndarray:
        """Decode the full sequence. Inverting the sorts is much faster than per-position access."""
        tokens = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits(self.length)
            zeros, ones = np.split(tokens, [self._zeros(plane)])
            tokens = np.empty_like(tokens)
            for remaining, mask in (zeros, ~bits), (ones | (1 << shift), bits):
                for batch in fixed_size_slices(self.length, _SORT_BATCH_SIZE):
                    positions = np.flatnonzero(mask[batch])
                    tokens[batch][positions], remaining = (
                        remaining[: len(positions)],
                        remaining[len(positions) :],
                    )
        return tokens

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        tokens = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            tokens = 2 * tokens + bits
            positions = self._down(plane, bits, positions)
        return tokens

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each position."""
        final_positions = self._in_last_order(token, np.append(positions, 0))
        return final_positions[:-1] - final_positions[-1]

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of `token` in ascending order."""
        positions = np.arange(*self._in_last_order(token, np.array([0, self.length])))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.rank(np.array([self.length]))[0])

    def _down(
        self, plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ones_before, positions - ones_before)

    def _in_last_order(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Map each position to its index after the final sort, assuming it holds `token`."""
        if not 0 <= token < 1 << len(self.planes):
            return np.zeros_like(positions)
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            positions = self._down(plane, token >> shift & 1, positions)
        return positions
