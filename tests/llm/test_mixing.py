import re
from collections import Counter

import pytest

from meterlake.llm.mixing import (
    apportion,
    mix_sources,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, random_text

WEIGHTS = (5, 2, 1)
SOURCES = ["hot", "hot", "Zeta", None, "é", "hot", ""]
ROWS = [(*row, SOURCES[i % 7]) for i, row in enumerate(edge_case_rows(3000))]
ROWS += [
    (900, "tiny source", "A"),
    (901, None, "wordless"),
    (50, random_text(53, 30), "Zeta"),
]


def count_words(text):
    return len((text or "").encode().split())


def reference_mixing_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: WEIGHTS[i % 3] for i, name in enumerate(names)}
    capped_targets = {}
    while True:
        remaining_words = sizes.total() - sum(capped_targets.values())
        shares = {
            name: remaining_words * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not over_cap:
            return sizes, shares | capped_targets
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, ", source string")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs,
        round_robin_weights(WEIGHTS),
        max_block_size=7,
        min_blocks=1,
        blocks_per_shard=50,
    )


def test_apportion_assigns_slots_by_highest_quotient(spark):
    targets = [530.0, 240.0, 240.0, 0.0, 3.0, 24000.0]
    slot_counts, expected = [0] * len(targets), []
    for slot in range(2501):
        selected = max(
            range(len(targets)),
            key=lambda n: (targets[n] / (2 * slot_counts[n] + 1), -n),
        )
        expected.append((slot, selected, slot_counts[selected]))
        slot_counts[selected] += 1
    sources_df = spark.createDataFrame(
        list(enumerate(targets)), "number long, target double"
    )
    assert sorted(map(tuple, apportion(sources_df, 2501, 10).collect())) == expected


def test_every_row_is_reported_with_its_capped_target(mix):
    sizes, targets = reference_mixing_targets(ROWS)
    actual = mix.taken().collect()
    assert Counter(
        (r.doc_id, r.size, r.source_size, round(r.target, 6)) for r in actual
    ) == Counter(
        (doc_id, count_words(text), sizes[source], round(targets[source], 6))
        for doc_id, text, source in ROWS
    )
    assert all(0 <= row.taken <= 3 * row.size for row in actual)
    assert not re.search("Python|Arrow", get_executed_plan(mix.taken()))


def test_source_allocations_approximate_targets_overall_and_per_shard(mix):
    sizes, targets = reference_mixing_targets(ROWS)
    words_by_source = Counter()
    words_by_slot = Counter()
    for piece in mix.pieces().collect():
        words_by_source[piece.source] += piece.length
        words_by_slot[piece.place] += piece.length
    assert all(
        abs(words_by_source[source] - target) < 7 for source, target in targets.items()
    )
    assert max(words_by_slot.values()) == 7 and sum(
        count < 7 for count in words_by_slot.values()
    ) < len(sizes)
    for shard, source, blocks in mix.quotas().collect():
        if shard < len(words_by_slot) // 50:
            assert abs(blocks - 50 * targets[source] / sizes.total()) < 2


def test_whole_documents_preserves_columns_and_matches_mixing_plan(mix, docs):
    mixed_df = mix.whole_documents(docs)
    expected = Counter()
    for row in mix.taken().filter("size > 0").collect():
        expected[row.doc_id, row.size] += int(row.taken / row.size + 0.5)
    assert mixed_df.columns == docs.columns
    assert (
        Counter((row.doc_id, count_words(row.text)) for row in mixed_df.collect())
        == expected
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_sample(df, seed):
        plan = mix_sources(
            df, round_robin_weights(WEIGHTS), max_block_size=7, min_blocks=1, seed=seed
        )
        return Counter(plan.taken().collect())

    assert (
        collect_sample(docs.repartition(3), 0)
        == Counter(mix.taken().collect())
        != collect_sample(docs, 1)
    )


def test_named_weights_are_capped_at_max_epochs(docs):
    plan = mix_sources(docs, weights_by_name({"A": 1}), max_epochs=2)
    assert [tuple(row) for row in plan.taken().filter("taken > 0").collect()] == [
        (900, 2, 2, 4.0, 4)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "wordless"])
def test_corpus_without_words_samples_nothing(spark, rows):
    plan = mix_sources(
        documents(spark, rows, ", source string"), round_robin_weights(WEIGHTS)
    )
    assert [tuple(row) for row in plan.taken().collect()] == [(1, 0, 0, 0.0, 0)] * len(
        rows
    )
