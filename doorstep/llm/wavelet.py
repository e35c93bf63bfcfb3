"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over one shard's symbols.

The matrix stores one bit plane per bit of the symbols. After each plane, the symbols are stably
partitioned by that bit, zeros first. Rank (counting bits) maps a position down through the planes,
and select (finding the n-th bit) maps it back up, so queries do not need to decode the sequence.
"""

from functools import cached_property

import numpy as np

# Full planes are processed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**16


class BitPlane:
    """A bit vector packed into 64-bit words, using cumulative popcounts for rank and select."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length
        self.zeros = length - int(np.bitwise_count(words).sum())

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.words)
        return np.cumsum(popcounts, dtype=np.uint32) - popcounts

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices].astype(np.int64) + np.bitwise_count(
            self.words[word_indices] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words)) - self._ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        ranks = ranks - prefix_counts[word_indices]
        positions = 64 * word_indices
        for width in (32, 16, 8, 4, 2, 1):
            low_counts = np.bitwise_count(words & (2**width - 1))
            in_high_half = ranks >= low_counts
            words = np.where(in_high_half, words >> width, words)
            ranks = ranks - low_counts * in_high_half
            positions = positions + width * in_high_half
        return positions

    def below(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def moves(self):
        """Yield this plane's stable partition as (source slice, indices in it, target slice)."""
        target_offsets = [0, self.zeros]
        for start in range(0, self.length, _CHUNK_SIZE):
            stop = min(start + _CHUNK_SIZE, self.length)
            packed = self.words.view(np.uint8)[start // 8 :]
            bits = np.unpackbits(
                packed[: _CHUNK_SIZE // 8], count=stop - start, bitorder="little"
            )
            for bit in (0, 1):
                indices = np.flatnonzero(bits == bit)
                yield slice(start, stop), indices, slice(
                    target_offsets[bit], target_offsets[bit] + len(indices)
                )
                target_offsets[bit] += len(indices)


class WaveletMatrix:
    """A sequence of fewer than 2**32 symbols. The first plane holds the most significant bit."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def build(cls, symbols: np.ndarray, alphabet_size: int) -> "WaveletMatrix":
        planes = []
        for bit_index in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            packed = np.packbits((symbols & (1 << bit_index)) != 0, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, "<u8")
            words.view(np.uint8)[: len(packed)] = packed
            planes.append(BitPlane(words, len(symbols)))
            if bit_index:
                reordered = np.empty_like(symbols)
                for source, indices, target in planes[-1].moves():
                    symbols[source].take(indices, out=reordered[target], mode="clip")
                symbols = reordered
        return cls(planes)

    def unpack(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from last to first."""
        dtype = np.min_scalar_type(2 ** len(self.planes) - 1)
        lsb_bytes = self.planes[-1].words.view(np.uint8)
        symbols = np.unpackbits(lsb_bytes, count=self.length, bitorder="little").astype(
            dtype
        )
        for bit_index, plane in enumerate(reversed(self.planes[:-1]), 1):
            symbols[plane.zeros :] |= 1 << bit_index
            restored = np.empty_like(symbols)
            for source, indices, target in plane.moves():
                restored[source][indices] = symbols[target]
            symbols = restored
        return symbols

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            symbols = 2 * symbols + bits
            positions = plane.below(positions, bits)
        return symbols

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._descend(
            symbols, np.zeros_like(positions)
        )

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``symbol`` at each zero-based rank."""
        positions = self._descend(np.array([symbol]), np.array([0])) + ranks
        for bit_index, plane in enumerate(reversed(self.planes)):
            bit = bool(symbol >> bit_index & 1)
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit_index, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.below(positions, symbols >> bit_index & 1)
        return positions
