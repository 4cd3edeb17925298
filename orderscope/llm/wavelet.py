"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): integers as searchable bit planes.

The first plane holds the most significant bit of every value. Each later plane holds the next bit,
after a stable sort of the values by the previous bit. The planes use no more space than the values,
and support `access`, `rank` and `select` queries by mapping positions between levels.
"""

from dataclasses import dataclass

import numpy as np

# Cumulative popcounts are precomputed per block of this size, at a space overhead of 1/16.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)
# Full planes are processed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class BitPlane:
    """A bit vector stored in `blocks` of 64-bit words.

    `ones` holds the cumulative popcount before each block, followed by the total.
    """

    blocks: np.ndarray
    ones: np.ndarray

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        words = self.blocks.ravel()[positions // 64]
        return (words >> (positions % 64).astype(np.uint64)) & np.uint64(1) > 0

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            (offset[:, None] - 64 * np.arange(_BLOCK_WORDS)).clip(0, 64)
        ]
        ones_in_block = np.bitwise_count(self.blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones[block] + ones_in_block

    def positions_of(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix = (
            self.ones if bit else _BLOCK_BITS * np.arange(len(self.ones)) - self.ones
        )
        block = np.searchsorted(prefix, ranks, side="right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        remaining = ranks - prefix[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_index = skipped.sum(axis=1)
        remaining = remaining - (popcounts * skipped).sum(axis=1)
        packed = np.take_along_axis(words, word_index[:, None], axis=1).view(np.uint8)
        bit_ranks = np.unpackbits(packed, axis=1, bitorder="little").cumsum(
            axis=1, dtype=np.uint8
        )
        return (
            _BLOCK_BITS * block
            + 64 * word_index
            + (bit_ranks <= remaining[:, None]).sum(axis=1)
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """Stores fewer than 2**32 unsigned integers. `bits` and `ones` hold a `BitPlane` per level."""

    length: int
    bits: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        length = len(values)
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        num_levels = max_value.bit_length()
        bits = np.zeros((num_levels, length // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        for level, plane in enumerate(bits.reshape(num_levels, -1).view(np.uint8)):
            low, high = [values[:0]], []
            for start in range(0, length, _CHUNK_SIZE):
                chunk = values[start : start + _CHUNK_SIZE]
                is_set = chunk & (1 << (num_levels - 1 - level)) > 0
                packed = np.packbits(is_set, bitorder="little")
                plane[start // 8 :][: len(packed)] = packed
                low.append(chunk.compress(~is_set))
                high.append(chunk.compress(is_set))
            values = np.concatenate(low + high)
        ones = np.pad(
            np.bitwise_count(bits).sum(axis=2).cumsum(axis=1), ((0, 0), (1, 0))
        )
        return cls(length, bits, ones.astype("<u4"))

    @classmethod
    def from_bytes(cls, length: int, bits: bytes, ones: bytes) -> "WaveletMatrix":
        """Build a matrix from zero-copy views of the `bits` and `ones` buffers."""
        num_blocks = length // _BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(bits, "<u8").reshape(-1, num_blocks, _BLOCK_WORDS),
            np.frombuffer(ones, "<u4").reshape(-1, num_blocks + 1),
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes():
            is_set = plane.bits_at(positions)
            values = 2 * values + is_set
            positions = self._down(plane, positions, is_set)
        return values

    def rank(self, values: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Count the occurrences of each value before the corresponding end position."""
        values, ends = np.broadcast_arrays(values, ends)
        counts = self._bottom(values, ends) - self._bottom(values, np.zeros_like(ends))
        return np.where(values >> len(self.bits) == 0, counts, 0)

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `value` for each zero-based k in `ranks`.

        Every requested occurrence must exist.
        """
        positions = self._bottom(np.array([value]), np.array([0])) + ranks
        for shift, plane in enumerate(reversed(self._planes())):
            is_set = bool(value >> shift & 1)
            positions = plane.positions_of(
                is_set, positions - is_set * self._zeros(plane)
            )
        return positions

    def values(self) -> np.ndarray:
        """Decode all values in order by inverting each plane's sort, far faster than `access`."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self.bits) - 1))
        for shift, plane in enumerate(reversed(self._planes())):
            low = values[: self._zeros(plane)]
            high = values[self._zeros(plane) :] | (1 << shift)
            values = np.empty_like(values)
            packed = plane.blocks.ravel().view(np.uint8)
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = values[start : start + _CHUNK_SIZE]
                is_set = np.unpackbits(
                    packed[start // 8 :], count=len(chunk), bitorder="little"
                )
                zeros = np.flatnonzero(is_set == 0)
                ones = np.flatnonzero(is_set.view(bool))
                chunk[zeros], low = low[: len(zeros)], low[len(zeros) :]
                chunk[ones], high = high[: len(ones)], high[len(ones) :]
        return values

    def _planes(self) -> list[BitPlane]:
        return list(map(BitPlane, self.bits, self.ones))

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.ones[-1])

    def _down(
        self, plane: BitPlane, positions: np.ndarray, is_set: np.ndarray
    ) -> np.ndarray:
        ones = plane.ones_before(positions)
        return np.where(is_set, self._zeros(plane) + ones, positions - ones)

    def _bottom(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position down through all planes, following the bits of its paired value."""
        for shift, plane in zip(reversed(range(len(self.bits))), self._planes()):
            positions = self._down(plane, positions, values >> shift & 1 > 0)
        return positions
