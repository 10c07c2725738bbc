"""Fuzzy hash keys from the binary Golay code, for fingerprints within Hamming distance 3.

The code is perfect: every 23-bit word is within 3 bits of exactly one of 4096 codewords. If two
words differ in one bit, each is therefore within 4 bits of the other's nearest codeword. A word
has at most six codewords within that distance, and their 12-bit indices are its fuzzy keys.

A fingerprint consists of two 23-bit segments, A and B, and the other 18 bits (the rest). Twelve
bits alone would cause too many collisions, so a key combines indices with bits that must match
exactly. For any three bit errors, at least one layout still matches, and each has 30 bits or more:

==============  ============================  ==================================
Errors in rest  Errors in segments            Layout
==============  ============================  ==================================
0               A or B has at most one        rest, and the index of A or of B
1               A or B has none, ...          half of the rest, and A or B
1               ... or they have one each     half of the rest, and both indices
2 or 3          at most one across A and B    A and B's index, or the reverse
==============  ============================  ==================================
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_LENGTH, _CHECK_BITS, _NEARBY = 23, 11, 6
_SEGMENT = (1 << _LENGTH) - 1

_A, _B = 0, _LENGTH
_HALVES = (0x1FF << 46, 0x1FF << 55)
# Each layout is (mask of bits that must match exactly, bit offsets of the segments to decode).
_LAYOUTS = (
    *((sum(_HALVES), (offset,)) for offset in (_A, _B)),
    *((half | _SEGMENT << offset, ()) for half in _HALVES for offset in (_A, _B)),
    *((half, (_A, _B)) for half in _HALVES),
    (_SEGMENT << _A, (_B,)),
    (_SEGMENT << _B, (_A,)),
)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_LENGTH - _CHECK_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Return error patterns of up to 4 bits per syndrome, by ascending weight, padded with the first."""
    patterns = [[] for _ in range(1 << _CHECK_BITS)]
    bits = [1 << bit for bit in range(_LENGTH)]
    errors = [
        sum(flipped) for weight in range(5) for flipped in combinations(bits, weight)
    ]
    for error, syndrome in zip(errors, _syndromes(np.array(errors))):
        patterns[syndrome].append(error)
    return np.array(
        [row + row[:1] * (_NEARBY - len(row)) for row in patterns], np.uint64
    )


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six indices per 23-bit word for the codewords within Hamming distance 4.

    The nearest codeword comes first and is repeated as padding if there are fewer than six.
    """
    return (words[:, None] ^ _errors_by_syndrome()[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and their fuzzy keys, about 46 per unsigned 64-bit fingerprint.

    A fingerprint's canonical key uses its nearest codewords. Two close fingerprints both generate
    the larger of their canonical keys, so keys below a fingerprint's canonical key are dropped.
    """
    all_rows, all_keys = [], []
    for layout_id, (exact_mask, offsets) in enumerate(_LAYOUTS):
        rows = np.arange(len(fingerprints))
        keys = canonical_keys = fingerprints & np.uint64(exact_mask)
        for offset in offsets:
            indices = nearby_codewords(fingerprints >> offset & _SEGMENT) << offset
            is_distinct = (indices != indices[:, :1]) | (np.arange(_NEARBY) == 0)
            parent, candidate = np.nonzero(is_distinct[rows])
            rows = rows[parent]
            canonical_keys = canonical_keys | indices[:, 0]
            keys = keys[parent] | indices[rows, candidate]
        keep_mask = keys >= canonical_keys[rows]
        all_rows.append(rows[keep_mask])
        all_keys.append(
            keys[keep_mask] * np.uint64(2 * len(_LAYOUTS) + 1) + np.uint64(layout_id)
        )
    return np.concatenate(all_rows), np.concatenate(all_keys)
