"""Wavelet matrix over one shard of token ids.

Plane 0 holds the most significant bit of each token's code. The tokens are then stably
partitioned by that bit, zeros first, and plane 1 holds their next bit in that order, and so on.
Rank queries map a position down through the planes, and select queries map it back up.
"""

from collections.abc import Sequence

import numpy as np

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
# Row n masks the first n bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), 1, "little").view(
    "<u8"
)


class RankedBitVector:
    """Packed bit vector with rank and select, indexed by cumulative popcounts per 512-bit block."""

    def __init__(self, packed: bytes, length: int):
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BYTES, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_BYTES // 8)
        popcounts = np.bitwise_count(self._blocks).sum(1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.length = length
        self.zeros = length - int(popcounts.sum())

    def bits(self) -> np.ndarray:
        unpacked = np.unpackbits(
            self._blocks.view(np.uint8), count=self.length, bitorder="little"
        )
        return unpacked.view(bool)

    def rank(self, bit: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position in ``ends``."""
        block, offset = np.divmod(ends, _BLOCK_BITS)
        block_ones = np.bitwise_count(self._blocks[block] & _PREFIX_MASKS[offset]).sum(
            1, dtype=np.int64
        )
        ones = self._ones_before[block] + block_ones
        return ones if bit else ends - ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        block_starts = np.arange(len(self._blocks)) * _BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


def build_bit_planes(ids: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Encode a sequence of token ids as an alphabet and packed bit planes.

    A token's code is its frequency rank. This minimizes the number of planes for the shard's
    alphabet and keeps the high-order planes sparse, so they compress well on disk.
    """
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes, planes = id_to_code[ids], []
    for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
        bits = codes & (1 << shift) != 0
        planes.append(np.packbits(bits, bitorder="little").tobytes())
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
    return alphabet, planes


class WaveletMatrix:
    """Token id sequence that can be queried from its bit planes without decoding."""

    def __init__(self, alphabet: Sequence[int], planes: Sequence[bytes], length: int):
        self._alphabet = np.asarray(alphabet, np.uint32)
        self._planes = [RankedBitVector(plane, length) for plane in planes]
        self.length = length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ones = plane.rank(1, positions)
            bits = plane.rank(1, positions + 1) - ones
            codes = 2 * codes + bits
            positions = np.where(bits, plane.zeros + ones, positions - ones)
        return self._alphabet[codes]

    def _descend(self, token: int, start: int, end: int) -> tuple[list[int], range]:
        """Return the token's code bits and the bottom-level range of its matches in [start, end)."""
        codes = np.flatnonzero(self._alphabet == token)
        if not len(codes):
            return [], range(0)
        bits = [
            int(codes[0]) >> shift & 1 for shift in reversed(range(len(self._planes)))
        ]
        bounds = np.clip([start, end], 0, self.length)
        for plane, bit in zip(self._planes, bits):
            bounds = plane.rank(bit, bounds) + bit * plane.zeros
        return bits, range(*bounds)

    def count(self, token: int, start: int, end: int) -> int:
        """Count the token's occurrences from ``start`` (inclusive) to ``end`` (exclusive)."""
        return len(self._descend(token, start, end)[1])

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of the token in ascending order."""
        bits, match_range = self._descend(token, 0, self.length)
        positions = np.arange(match_range.start, match_range.stop)
        for plane, bit in zip(reversed(self._planes), reversed(bits)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence. Inverting each partition step is much faster than ``access``."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            partitioned = codes
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            codes[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return self._alphabet[codes]
