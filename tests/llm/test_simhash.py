import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.llm.components import EDGES, connected_components
from meterlake.llm.golay import fuzzy_keys, nearby_codewords
from meterlake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
    simhash,
)
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, random_text

LONG_TEXT = random_text(70, 2000)
ROWS = (
    edge_case_rows(70_000)
    + [(1000 + n, f"{LONG_TEXT} and {n}") for n in range(12)]
    + [(None, LONG_TEXT)]
)
ROWS += [(2000 + n, "The SAME few words") for n in range(300)] + [
    (1999, "the  same\nfew words")
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_groups(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return groups_of(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance),
    )


def test_golay_code_is_perfect():
    words = np.arange(1 << 23, dtype=np.uint64).reshape(64, -1)
    nearest_codewords = np.concatenate(
        [nearby_codewords(batch)[:, 0].astype(np.uint16) for batch in words]
    )
    assert set(np.bincount(nearest_codewords)) == {2048}


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    original = random.Random(seed).getrandbits(64)
    error_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    row_indices, keys = fuzzy_keys(
        np.array([original ^ mask for mask in error_masks], np.uint64)
    )
    assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        error_masks
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    _, keys = fuzzy_keys(
        np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    )
    assert len(keys) < 500_000 and len(keys) - len(np.unique(keys)) < 100


def test_simhash_of_single_shingle_equals_its_xxhash(spark):
    docs = documents(spark, [(1, "Äb  CD")])
    assert docs.select(simhash() == F.xxhash64(F.lit("Äb cd"))).first()[0]


def test_components_match_brute_force_and_deduplicate_to_one_row_each(spark):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    groups = near_duplicate_groups([fingerprint for _, fingerprint in hashed_rows])
    ids_by_root = defaultdict(set)
    for doc_id, fingerprint in hashed_rows:
        ids_by_root[min(groups[fingerprint])].add(doc_id)
    component_ids = {
        root: min(members - {None}, default=None)
        for root, members in ids_by_root.items()
    }
    assert len(ids_by_root[min(groups[reference_simhash(LONG_TEXT)])]) > 10

    docs = documents(spark, ROWS)
    actual = near_duplicates(docs).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (doc_id, fingerprint, component_ids[min(groups[fingerprint])])
        for doc_id, fingerprint in hashed_rows
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        component_ids.values()
    )


def test_duplicate_rows_are_dropped_before_texts_are_shuffled(large):
    duplicate_row = (None, random_text(1, 50))
    unique_row = (1, random_text(2, 50))
    deduplicated_df = drop_near_duplicates(
        documents(large, [duplicate_row] * 300 + [unique_row])
    )
    assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [duplicate_row, unique_row]
    )


@pytest.mark.parametrize("distance, max_bucket", [(3, 64), (1, 16)])
def test_oversized_buckets_are_split_without_losing_connectivity(
    spark, distance, max_bucket
):
    rng = random.Random(1)
    fingerprints = {-(2**62) + rng.getrandbits(6 * distance + 3) for _ in range(400)}
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(df, distance, max_bucket).collect()
    assert edges and groups_of(fingerprints, edges) == near_duplicate_groups(
        fingerprints, distance
    )


@pytest.mark.parametrize("edges_per_task", [1, 1000])
def test_connected_components_merges_chain_and_star_graphs_across_tasks(
    spark, edges_per_task
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    roots = connected_components(
        session.createDataFrame(edges, EDGES), edges_per_task
    ).collect()
    assert sorted(map(tuple, roots)) == [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]


def test_empty_corpus_has_no_near_duplicates(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
