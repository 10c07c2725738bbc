"""Feature hashing of texts into bags of words and character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.texts import offsets_of, segments

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_BYTES = 2 << 20
# Placeholder for a word that is identical to the previous word.
_REPEAT_MARKER = ""


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values


@dataclass(frozen=True)
class FeatureBags:
    """Hashed features for a batch of texts. Buckets are stored once per distinct word."""

    n_words: np.ndarray
    words: np.ndarray
    word_buckets: pa.LargeListArray
    pair_buckets: pa.LargeListArray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values[bucket]`` over each text's feature bag."""

        def sum_segments(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            result = np.zeros(len(offsets) - 1)
            non_empty = np.diff(offsets) > 0
            result[non_empty] = np.add.reduceat(
                terms, offsets[:-1][non_empty], dtype=np.float64
            )
            return result

        word_totals, pair_totals = (
            sum_segments(values[buckets.values.to_numpy()], buckets.offsets.to_numpy())
            for buckets in (self.word_buckets, self.pair_buckets)
        )
        return (
            sum_segments(word_totals[self.words], offsets_of(self.n_words))
            + pair_totals
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield each text's bucket indices, including duplicates."""
        for word_ids, pairs in zip(
            np.split(self.words, np.cumsum(self.n_words)), self.pair_buckets
        ):
            yield np.concatenate(
                [self.word_buckets.take(word_ids).values, pairs.values]
            )


@dataclass(frozen=True)
class Subwords:
    """Feature extractor for words, their character n-grams and, optionally, word bigrams.

    Words are split on whitespace and padded with boundary markers, so prefixes and suffixes differ
    from the same letters inside a word. Consecutive repeats of a word count once so that they do
    not dominate the bag; with ``mark_repeats``, each repeat is replaced by a placeholder.
    """

    ngram_lengths: tuple[int, ...]
    word_pairs: bool = False
    mark_repeats: bool = False
    fold_case: bool = False
    bucket_bits: int = 21

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.int32)

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, pa.LargeListArray]:
        """Return each word's hash, and the buckets of the word and its n-grams."""
        padded = "".join(f" {word} " for word in words).encode("utf-32-le")
        code_points = np.frombuffer(padded, "<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64) + 2
        offsets = offsets_of(lengths)
        chars_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
        positional_hashes = _mix_hash(
            code_points + (chars_remaining.view(np.uint64) << np.uint64(32))
        )
        hashes = _mix_hash(np.add.reduceat(positional_hashes, offsets[:-1]))

        # One row per character, holding the buckets of the features that start at that position.
        table = np.full((len(code_points), len(self.ngram_lengths) + 1), -1, np.int32)
        table[offsets[:-1], -1] = self._bucket(hashes)
        ngram_hashes = np.zeros_like(code_points)
        counts = np.ones_like(lengths)
        for length in range(1, max(self.ngram_lengths) + 1):
            ngram_hashes = _mix_hash(ngram_hashes + np.roll(code_points, 1 - length))
            if length in self.ngram_lengths:
                column = self.ngram_lengths.index(length)
                table[:, column] = np.where(
                    chars_remaining >= length, self._bucket(ngram_hashes), -1
                )
                counts += np.maximum(lengths - length + 1, 0)
        return hashes, pa.LargeListArray.from_arrays(
            offsets_of(counts), table[table >= 0]
        )

    def _bags(self, texts: pa.Array) -> FeatureBags:
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_lower(texts) if self.fold_case else texts
        )
        is_word = pc.not_equal(word_lists.flatten(), "")
        rows = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        hashes, word_buckets = self._of_words(
            [_REPEAT_MARKER, *encoded.dictionary.to_numpy(False)]
        )
        word_ids = encoded.indices.to_numpy() + 1
        word_ids[1:][(word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])] = 0
        if not self.mark_repeats:
            rows, word_ids = rows[word_ids > 0], word_ids[word_ids > 0]

        starts = np.flatnonzero((rows[:-1] == rows[1:]) & self.word_pairs)
        pairs = self._bucket(
            _mix_hash(
                hashes[word_ids[starts]] * _HASH_MULTIPLIER
                + hashes[word_ids[starts + 1]]
            )
        )
        n_words, n_pairs = (
            np.bincount(r, minlength=len(texts)) for r in (rows, rows[starts])
        )
        pair_buckets = pa.LargeListArray.from_arrays(offsets_of(n_pairs), pairs)
        return FeatureBags(n_words, word_ids, word_buckets, pair_buckets)

    def bags(self, texts: pa.Array) -> Iterator[FeatureBags]:
        """Yield feature bags for non-null texts, in order, a few MB at a time."""
        return (
            self._bags(texts[row_slice])
            for row_slice in segments(texts, _SEGMENT_BYTES)
        )
