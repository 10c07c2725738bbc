import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.secret_scan import RULES, find_secrets, redact_secrets
from meterlake.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, random_text

# All credentials in this file are fake test data.
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "Z9" * 8
SPANS = {
    "😀é PassWord' :  'abc.def' x": [("assign", 17, 24)],
    "password=short token=token: abcdefgh": [],
    "paſſword=abcdefgh toKen=abcdefgh": [],
    f"APIKEY={HEX}": [("assign", 7, 31), ("hex", 7, 31)],
    f"{HEX[1:]} {ACCESS[:-1]} {ACCESS.lower()}": [],
    f"x{ACCESS}{ACCESS} secret:{ACCESS}": [
        ("access", 1, 41),
        ("assign", 49, 69),
        ("access", 49, 69),
    ],
    "ghp_" + "x" * 36: [("github_token", 0, 40)],
    "xoxb-" + "x" * 10: [("slack_token", 0, 15)],
    "sk_live_" + "x" * 16: [("stripe_key", 0, 24)],
    "AIza" + "x" * 35: [("google_key", 0, 39)],
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx": [("web_token", 0, 32)],
    "Authorization: Bearer " + "x" * 16: [("bearer", 22, 38)],
    "db://me:madeup@host": [("url_password", 8, 14)],
    "-----BEGIN PRIVATE KEY-----\nx\n-----END PRIVATE KEY----- x": [
        ("private_key", 0, 55)
    ],
}

QUANTIFIERS = st.sampled_from(["?", "*", "+", "{2}", "{1,3}?", "++"])
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "Bc", "abc", "é", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?!a)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map("({0[0]}|{0[1]})".format),
        st.tuples(inner, QUANTIFIERS).map("(?i:{0[0]}){0[1]}".format),
    ),
    max_leaves=8,
)
TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "Bc", "abc", "ABC", "é", " "]), max_size=6).map(
        "".join
    )
)


@settings(max_examples=600, deadline=None)
@given(PATTERNS, TEXTS)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    query = trigram_query(pattern)
    candidates = TrigramIndex(
        pa.array(texts, pa.string()), query.trigrams()
    ).candidates(query)
    assert {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= set(candidates)


def test_trigram_index_excludes_texts_missing_a_required_trigram():
    texts = ["PASSWD", "pass", "wd", "an apikey", "api key", "secre ret", ""]
    query = trigram_query("passwd|secret|api_?key")
    assert TrigramIndex(pa.array(texts), query.trigrams()).candidates(
        query
    ).tolist() == [0, 3, 5]


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_finds_expected_spans_for_known_and_edge_cases(spark):
    long_text = random_text(0, 1_300_000)
    expected = SPANS | {
        f"{long_text} {HEX}": [("hex", len(long_text) + 1, len(long_text) + 25)]
    }
    rows = [(7, text) for text in expected] + edge_case_rows()
    spans_df = documents(spark, rows).select("text", find_secrets().alias("spans"))
    assert "Exchange" not in get_executed_plan(spans_df)
    assert [list(map(tuple, row.spans)) for row in spans_df.collect()] == [
        expected.get(text, []) for _, text in rows
    ]


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    rows = [(1, text) for text in (None, "", f"é token={HEX}x, {HEX}!", *SPANS)]
    redacted_df = documents(spark, rows).withColumn("text", redact_secrets())
    actual = redacted_df.select("text", find_secrets().alias("spans")).collect()
    assert [row.text for row in actual[:3]] == [
        None,
        "",
        "é token=[REDACTED], [REDACTED]!",
    ]
    assert [row.text == text for row, text in zip(actual[3:], SPANS)] == [
        not s for s in SPANS.values()
    ]
    assert not any(row.spans for row in actual)


def test_empty_corpus_has_no_secrets(spark):
    assert documents(spark, []).select(find_secrets(), redact_secrets()).collect() == []
