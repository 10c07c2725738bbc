"""Test encoding, wavelet matrix shards and packing against the reference tokenizer's output."""

from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm import tokens
from meterlake.llm.packing import pack
from meterlake.llm.token_shards import TokenShards, write_token_shards
from meterlake.llm.tokens import Encoder, tokenizer_file
from meterlake.llm.wavelet import WaveletMatrix, build_bit_planes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_by_id,
    edge_case_rows,
    get_executed_plan,
    random_text,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c \u0085 　",
    "a",
    "é",
    "à",
    "'s",
    "'",
    "1",
    "…",
    "😀",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [*",.?", "'l", "Z"]


@cache
def both(name="byte_bpe_50k.json"):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name="byte_bpe_50k.json"):
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_same_ids(texts, name="byte_bpe_50k.json"):
    ids, offsets = both(name)[0].encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(t, name) for t in texts
    ]


def unpack_ids(packed_ids):
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert_same_ids(texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    for seed in range(4):
        assert_same_ids([random_text(seed, 300), "x" * 5000])


def test_added_token_with_punctuation_is_not_split():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.add_tokens(["e.g."])
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["a, e.g. b"]))
    assert ids.tolist() == tokenizer.encode("a, e.g. b", add_special_tokens=False).ids


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_same_ids(EDGE_CASE_TEXTS[1:], "word_bpe_49k.json")


@pytest.mark.parametrize(
    "length, alphabet", [(1, 1), (512, 2), (1025, 256), (5000, 257), (99999, 70000)]
)
def test_wavelet_matrix_queries_match_original_sequence(length, alphabet):
    ids = np.random.default_rng(0).permutation(np.arange(length) % alphabet * 3)
    matrix = WaveletMatrix(*build_bit_planes(ids), length)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)), ids)
    for token in (ids[0], ids[-1], ids.max(), 1):
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert (
            matrix.count(token, length // 3, length + 9)
            == (ids[length // 3 :] == token).sum()
        )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards") / "ids"
    write_token_shards(
        documents(spark, edge_case_rows()),
        str(path),
        tokenizer_file(),
        2,
        shard_tokens=300,
    )
    expected = [
        (doc_id, (*reference_token_ids(text), 2))
        for doc_id, text in sort_by_id(edge_case_rows())
    ]
    return path, TokenShards(spark, str(path)), expected


def test_shards_round_trip_all_documents_in_id_order(stored):
    path, shards, expected = stored
    rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert [(row.doc_id, unpack_ids(row.ids)) for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows[:-1]] == [
        row.start for row in rows[1:]
    ]
    assert rows[0].start == 0
    assert len(list(path.glob("*.zstd.parquet"))) == shards.shards.count() > 8


def test_shards_are_searched_without_decoding(stored):
    _, shards, expected = stored
    token_rows = [
        (doc_id, offset, token)
        for doc_id, ids in expected
        for offset, token in enumerate(ids)
    ]
    sequence = [token for _, _, token in token_rows]
    assert (
        sorted(map(tuple, shards.tokens(250, 950).collect()))
        == list(enumerate(sequence))[250:950]
    )
    token_counts = dict(shards.counts([2, 198, 49999], 100, 4000).collect())
    assert token_counts == {
        token: sequence[100:4000].count(token) for token in (2, 198)
    }
    assert sorted(map(tuple, shards.occurrences(198).collect())) == [
        (position, doc_id, offset)
        for position, (doc_id, offset, token) in enumerate(token_rows)
        if token == 198
    ]


def test_start_offsets_are_contiguous_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(session, [(doc_id, "a") for doc_id in range(99, -1, -1)])
    shards = write_token_shards(docs, str(tmp_path / "ids"), tokenizer_file(), 2)
    assert shards.shards.count() > 1
    assert dict(shards.documents().select("doc_id", "start").collect()) == {
        n: 2 * n for n in range(100)
    }


def test_empty_corpus_has_no_shards_or_sequences(spark, tmp_path):
    docs = documents(spark, [])
    assert (
        write_token_shards(docs, str(tmp_path / "ids"), tokenizer_file(), 2)
        .documents()
        .isEmpty()
    )
    assert pack(docs, tokenizer_file(), 1).isEmpty()


@pytest.mark.parametrize("max_length, end_id", [(64, 1), (2048, 70000)])
def test_documents_are_split_into_power_of_two_lengths(spark, max_length, end_id):
    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = (*reference_token_ids(text), end_id)
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            expected[doc_id, start, length, len(ids), ids[start : start + length]] += 1
            start += length
    rows = pack(
        documents(spark, edge_case_rows()), tokenizer_file(), end_id, max_length, 4096
    ).collect()
    assert (
        Counter(
            (r.doc_id, r.start, r.length, r.doc_tokens, unpack_ids(r.ids)) for r in rows
        )
        == expected
    )
    assert len({row.sequence_id for row in rows}) == len(rows)

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row.length)
    for batch_id, lengths in batches.items():
        assert len(set(lengths)) == 1
        assert sum(lengths) == 4096 or batch_id + 1 not in batches


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(spark, [(doc_id, random_text(doc_id, 40)) for doc_id in range(30)])
    assert set(pack(docs, tokenizer_file(), 1).collect()) == set(
        pack(docs.repartition(3), tokenizer_file(), 1).collect()
    )


def test_packing_uses_no_python_udfs_after_encoding(spark):
    plan = get_executed_plan(
        pack(documents(spark, [(1, random_text(1, 40))]), tokenizer_file(), 1)
    )
    assert "Window" in plan and "Python" not in plan and "Arrow" not in plan


def test_pack_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(documents(spark, []), tokenizer_file(), 1, max_length=1000)
