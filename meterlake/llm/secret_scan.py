"""Credential detection and redaction, using a trigram index to prefilter regex scans.

The index is partitioned by document: a task indexes a segment of its texts, evaluates each
rule's query against the posting lists, and runs the rule's regex only on those candidates.
Texts are read once and never shuffled, and additional rules are cheap. A rule with no
required trigram, such as a run of hex digits, scans every text.

Both functions return column expressions that depend only on the text, not on ids, duplicate
rows or other columns. Null or empty texts have no secrets, and long texts are never truncated.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterlake.llm.shipping import ship_package
from meterlake.llm.texts import or_empty, segments
from meterlake.llm.trigrams import TrigramIndex, trigram_query

_SEGMENT_BYTES = 8 << 20
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Rule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    The secret is capture group ``group`` of each leftmost match, and is ignored if shorter than
    ``min_length``. The reported span covers the secret or, with ``whole_match``, the entire match,
    such as a name and its value. Case folding and classes such as ``\\w`` are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Extend the base rules with the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]|-(?!-))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{20,})*)",
    ),
    Rule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization:\x20*bearer\x20+([\w.~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@\[\]]+)@", group=1),
)


def _scan(
    texts: pa.Array, rules: Sequence[Rule]
) -> Iterator[list[tuple[str, int, int]]]:
    """Yield each text's ``(kind, start, end)`` spans, sorted by start and then by rule order."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*(query.trigrams() for query in queries))
    for row_slice in segments(texts, _SEGMENT_BYTES):
        segment = texts[row_slice]
        index, spans_by_row = TrigramIndex(segment, trigrams), [
            [] for _ in range(len(segment))
        ]
        for rule, query in zip(rules, queries):
            regex = re.compile(rule.pattern, re.ASCII)
            for row in index.candidates(query):
                for match in regex.finditer(segment[row].as_py()):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        span = match.span() if rule.whole_match else (start, end)
                        spans_by_row[row].append((rule.kind, *span))
        yield from (sorted(spans, key=lambda span: span[1]) for spans in spans_by_row)


def find_secrets(text: Column | str = "text", rules: Sequence[Rule] = RULES) -> Column:
    """Return an array of secret spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, with ties broken by the order of ``rules``. Spans from the same
    rule never overlap; spans from different rules may.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf(from_arrow_type(_SPANS))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(list(_scan(texts, rules)), _SPANS)

    return scan_texts(or_empty(text))


def redact_secrets(
    text: Column | str = "text", rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> Column:
    """Replace each secret with ``mask``, merging overlapping spans. Nulls are preserved."""
    ship_package(SparkSession.active())

    def mask_spans(content: str, spans: list[tuple[str, int, int]]) -> str:
        unmasked_parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                unmasked_parts.append(content[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*unmasked_parts, content[cursor:]])

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _scan(texts, rules))
        return pa.array(
            [
                mask_spans(value.as_py(), spans) if spans else None
                for value, spans in scanned
            ],
            "str",
        )

    return F.coalesce(redact_or_null(or_empty(text)), text)
