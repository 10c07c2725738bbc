"""Encode whole texts to token ids, using a tokenizer file from the ``tokenizers`` library.

The library spends several microseconds on every word, even though words repeat across a corpus.
Texts are therefore split at boundaries no token can cross, and only uncached words are encoded.
"""

import json
import os
import string
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meterlake.llm.shipping import ship_package
from meterlake.llm.texts import IS_SPACE, cut, flatten, offsets_of, segments

# Token id columns are binary: packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SEGMENT_BYTES = 4 << 20
_MEMORY_BYTES = 40 << 20
_MAX_CACHE_PAGES = 64
_WORDS_PER_CALL = 64
# Byte lookup table for the UTF-8 lead bytes of all non-ASCII whitespace characters.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
# Split off after a letter, so that a word is not cached again for each trailing punctuation mark.
_PUNCTUATION = ",.;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def _splits_after_words(definition: dict) -> bool:
    """Check for plain byte-level BPE, where no token extends from a word into space or punctuation."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            any(map(added_token.get, ("lstrip", "rstrip", "single_word")))
            or any(
                char.isspace() or char in _PUNCTUATION
                for char in added_token["content"]
            )
            for added_token in definition["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag offsets in UTF-8 ``data`` where whitespace or punctuation guarantees a word boundary."""
    positions = np.flatnonzero(data <= max(_PUNCTUATION.encode()))
    current, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(4)
    )
    after_word = (
        (prev1 > 0x20) & ~_IS_SPACE_LEAD_BYTE[prev2] & ~_IS_SPACE_LEAD_BYTE[prev3]
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[positions] = (
        IS_SPACE[current] & after_word | _IS_PUNCTUATION[current] & _IS_LETTER[prev1]
    )
    return starts


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        # Spark already runs a worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_after_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._bytes_of[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._bytes_of[token_id] = len(added_token.content.encode())
        self._pages: deque[pa.RecordBatch] = deque()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets between the texts."""
        if not self._by_word:
            return self._ask_library(texts)
        data, bounds = flatten(texts)
        starts = _word_starts(data)
        starts[bounds] = True
        starts = np.flatnonzero(starts)
        words = cut(data, starts).dictionary_encode()
        packed, offsets = flatten(self._ids_of(words.dictionary).take(words.indices))
        return (
            packed.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(starts, bounds)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), offsets_of(
            list(map(len, id_lists))
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode each word to packed ids, batching words because tokenizer calls are expensive."""
        data, bounds = flatten(words)
        is_batch_boundary = ~_word_starts(data)[bounds]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._ask_library(cut(data, bounds[is_batch_boundary]))
        return cut(ids, np.searchsorted(offsets_of(self._bytes_of[ids]), bounds))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each of the distinct ``words``, using the cache where possible."""
        words = words.cast(pa.binary())
        cache = pa.Table.from_batches(self._pages, _WORD_CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        rows = np.full(len(words), -1)
        rows[hit_indices] = np.arange(len(hit_indices))
        uncached_words = words.filter(rows < 0)
        rows[rows < 0] = np.arange(len(hit_indices), len(words))
        new_ids = self._learn(uncached_words).cast(pa.binary())
        self._remember(pa.record_batch([uncached_words, new_ids], _WORD_CACHE_SCHEMA))
        return pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        ).take(rows)

    def _remember(self, page: pa.RecordBatch) -> None:
        """Add entries to the cache, appending and evicting by page to avoid copying the whole cache."""
        if self._pages and self._pages[-1].nbytes < _MEMORY_BYTES // _MAX_CACHE_PAGES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)
        while sum(cached_page.nbytes for cached_page in self._pages) > _MEMORY_BYTES:
            self._pages.popleft()


# Each worker reuses its encoder, and therefore its word cache, across tasks.
_encoder = lru_cache(maxsize=1)(Encoder)


class EncodedBatch(NamedTuple):
    """A batch of documents with concatenated token ids, each document terminated by the end id."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


class Tokenization:
    """A broadcast tokenizer and an end id, for use in tasks. Only the driver reads the file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        ship_package(spark)
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode batches of ``doc_id`` and non-null ``text``, in order, a few MB at a time."""
        for batch in batches:
            for row_slice in segments(batch["text"], _SEGMENT_BYTES):
                ids, offsets = _encoder(self._definition.value).encode(
                    batch["text"][row_slice]
                )
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                yield EncodedBatch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    offsets + np.arange(len(offsets)),
                )
        # Release unused Arrow memory, since the worker may be reused for a different kind of task.
        pa.default_memory_pool().release_unused()
