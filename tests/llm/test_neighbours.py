import numpy as np
import pytest

from meterlake.llm.neighbours import build_index, nearest_neighbours
from meterlake.llm.partitions import balanced_partition, neighbour_graph
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def clustered(count, noise):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(16, 24))
    return centroids[np.arange(count) % 16] + rng.normal(size=(count, 24)) * noise


def brute_force_knn(vectors, queries, k):
    for query in queries:
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        nearest = [row for row in np.argsort(-scores, kind="stable") if row != query][
            :k
        ]
        yield from (
            (query, rank, row, scores[row]) for rank, row in enumerate(nearest, 1)
        )


def test_partitions_are_balanced_with_low_edge_cut():
    graph = neighbour_graph(clustered(1600, 0.3), 10)
    labels = balanced_partition(graph, 3, np.random.default_rng(0))
    assert np.bincount(labels).tolist() == [200] * 8
    assert (labels[graph] == labels[:, None]).mean() > 0.9


@pytest.mark.parametrize(
    "noise, most_probes", [(0.4, 4), (50, 32)], ids=["clustered", "shapeless"]
)
def test_recall_meets_target_for_unnormalized_vectors(spark, noise, most_probes):
    vectors = clustered(3000, noise) * np.random.default_rng(1).uniform(
        0.7, 1.3, (3000, 1)
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, partitions=32, sample_size=1000)
    queries_df = df.filter("vec_id % 20 = 0")
    assert index.sizes.sum() == 3000
    assert index.recall_by_probes(queries_df, 10)[most_probes - 1] >= 0.95
    actual = {
        (r.query_id, r.vec_id, r.score)
        for r in nearest_neighbours(index, queries_df, 10).collect()
    }
    expected = {
        (query, row, score)
        for query, _, row, score in brute_force_knn(vectors, range(0, 3000, 20), 10)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_partition_count_scales_with_table_size_and_search_needs_few_probes(spark):
    vectors = np.random.default_rng(2).normal(size=(12_000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    small_index, large_index, repartitioned_index = (
        build_index(input_df, partitions=8, partition_rows=120, sample_size=800)
        for input_df in (df.filter("vec_id < 1000"), df, df.repartition(3))
    )
    assert (len(small_index.sizes), len(large_index.sizes)) == (8, 64)
    assert large_index.sizes.sum() == 12_000 and large_index.sizes.max() < 400
    assert large_index.sizes.tolist() == repartitioned_index.sizes.tolist()
    actual = large_index.search(df.filter("vec_id % 200 = 0"), 10, probes=6).collect()
    expected = {
        (query, row)
        for query, _, row, _ in brute_force_knn(vectors, range(0, 12_000, 200), 10)
    }
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.95 * len(
        expected
    )


def test_duplicate_vectors_are_tiled_and_ties_break_by_lowest_id(spark):
    vectors = clustered(600, 1)
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, partitions=4, tile_rows=25)
    actual = index.search(df.filter("vec_id < 60"), 5, probes=4).drop("probe").collect()
    assert sorted(map(tuple, actual)) == list(brute_force_knn(vectors, range(60), 5))


def test_duplicates_that_cannot_reach_top_k_are_pruned(spark):
    vectors = clustered(600, 1)
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, partitions=4, tile_rows=150)
    assert (index.sizes.sum(), index.contenders(5).sizes.sum()) == (600, 400 + 6)
    actual = nearest_neighbours(
        index, df.filter("vec_id % 10 = 0"), 5, recall=1.0
    ).collect()
    assert sorted(map(tuple, actual)) == list(
        brute_force_knn(vectors, range(0, 600, 10), 5)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    valid_rows = [(10, [1.0, 2.0]), (11, [-3.0]), (12, [1.0, 1.0]), (12, [1.0, 1.0])]
    df = embeddings(
        spark, [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows]
    )
    actual = nearest_neighbours(
        build_index(df), df.filter("vec_id != 11"), 20
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (10, 1, 12, 3.0),
        (10, 2, 12, 3.0),
        (10, 3, 11, -3.0),
        (12, 1, 10, 3.0),
        (12, 2, 11, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "single"])
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert nearest_neighbours(build_index(df), df, 20).collect() == []
