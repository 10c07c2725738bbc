"""An inverted trigram index, and conversion of regexes to Boolean trigram queries.

``(passwd|secret)=`` can only match a text that contains ``pas AND ass AND ... AND wd=`` or
``sec AND ... AND et=``. Trigrams are three UTF-8 bytes with A-Z lowercased, so one index serves
both case-sensitive and case-insensitive patterns. A query may return false positives, but
never false negatives.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.texts import flatten

# A subpattern is expanded into literal strings only if it matches at most this many.
_MAX_EXACT_MATCHES = 32


class Query(NamedTuple):
    """A Boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: tuple["Query | bytes", ...]

    def trigrams(self) -> set[bytes]:
        trigram_sets = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, ())


def _all(terms: Iterable) -> Query:
    return Query(True, tuple(term for term in terms if term != MATCH_ALL))


def _any(terms: Iterable) -> Query:
    terms = tuple(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _contains_any(literals: set[bytes]) -> Query:
    return _any(
        _all(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(literals)
    )


def _joined(heads: set[bytes] | None, tails: set[bytes] | None) -> set[bytes] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXACT_MATCHES:
        return None
    return {head + tail for head in heads for tail in tails}


def _alternatives(opcode, value) -> list[list] | None:
    """Expand a group, alternation, character class or short repeat into alternative sequences."""
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return [value[3]]
    if opcode is syntax.BRANCH:
        return value[1]
    if opcode is syntax.IN:
        return [[item] for item in value]
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_MATCHES:
        return [[(syntax.LITERAL, code)] for code in range(value[0], value[1] + 1)]
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and value[1] <= _MAX_EXACT_MATCHES
    ):
        return [list(value[2]) * count for count in range(value[0], value[1] + 1)]
    return None


def _exact_matches(opcode, value) -> set[bytes] | None:
    """Return all strings a pattern element can match, or ``None`` if unknown or too many."""
    if opcode is syntax.LITERAL:
        return {chr(value).encode(errors="surrogatepass").lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    match_sets = [
        reduce(_joined, (_exact_matches(*element) for element in sequence), {b""})
        for sequence in _alternatives(opcode, value) or ()
    ]
    return (
        _joined({b""}, set().union(*match_sets))
        if match_sets and None not in match_sets
        else None
    )


def _query(sequence: Iterable) -> Query:
    terms, prefixes = [], {b""}
    for opcode, value in sequence:
        literals = _exact_matches(opcode, value)
        if extended := _joined(prefixes, literals):
            prefixes = extended
            continue
        terms.append(_contains_any(prefixes))
        prefixes = literals or {b""}
        if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
            terms.append(_query(list(value[2]) * min(value[0], 3)))
        elif not literals and (alternatives := _alternatives(opcode, value)):
            terms.append(_any(map(_query, alternatives)))
    return _all([*terms, _contains_any(prefixes)])


def trigram_query(pattern: str) -> Query:
    """Build the prefilter query for a ``re.ASCII`` pattern; ``MATCH_ALL`` if no trigram is required."""
    return _query(_parser.parse(pattern, re.ASCII))


class TrigramIndex:
    """Inverted index from each given trigram to the sorted row indices of the texts containing it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        codes = {trigram: int.from_bytes(trigram) for trigram in trigrams}
        data, offsets = flatten(pc.ascii_lower(texts))
        is_trigram_prefix = np.zeros(1 << 16, bool)
        is_trigram_prefix[[code >> 8 for code in codes.values()]] = True
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_trigram_prefix[bigrams])
        rows = np.searchsorted(offsets, positions, "right") - 1
        candidate_codes = bigrams[positions].astype(np.int64) << 8 | data[positions + 2]
        entries = np.unique(
            (candidate_codes << 32 | rows)[positions + 3 <= offsets[rows + 1]]
        )
        self._all_rows = np.arange(len(texts))
        self.postings = {}
        for trigram, code in codes.items():
            start, end = np.searchsorted(entries, [code << 32, (code + 1) << 32])
            self.postings[trigram] = entries[start:end] - (code << 32)

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the rows that satisfy ``query``."""
        if isinstance(query, bytes):
            return self.postings[query]
        postings = sorted(map(self.candidates, query.terms), key=len) or [
            self._all_rows
        ]
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)
