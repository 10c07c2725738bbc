"""Approximate nearest neighbour search by inner product, over learned partitions.

A router assigns each row to its most probable partition. A query probes its most probable
partitions, and their rows are ranked by exact score. The number of probes needed depends on the
data, so it is calibrated against brute-force search. The index scales to larger tables by
adding partitions rather than growing them.

Input rows need ``vec_id`` and ``embedding``; other columns are ignored. Rows are excluded if the
id is null, or if the vector is null, empty, all zero, or has a null or non-finite component.
Vectors shorter than the longest in the index are zero-padded.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.learning import bounded_sample, sample_by_hash
from meterlake.llm.partitions import Router, RouterTree, learn_router
from meterlake.llm.shipping import ship_package
from meterlake.llm.texts import offsets_of
from meterlake.session import materialize

_log = logging.getLogger(__name__)

_MAX_SCORES_PER_BATCH = 1 << 20
_HITS_SCHEMA = "query_id long, probe int, vec_id long, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the id and embedding of rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _batch_queries(queries: pa.Array | pa.Table, scores_per_query: int) -> list:
    batch_size = max(1, _MAX_SCORES_PER_BATCH // scores_per_query)
    return [
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    ]


def _search_top_k(
    queries: pa.Table, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring rows for each query.

    Floating-point rounding in a matrix product varies by position, which would break ties
    arbitrarily. The product therefore only selects candidates, which are then rescored by
    summing one component at a time.
    """
    query_vectors = _to_matrix(queries["embedding"], vectors.shape[1])
    query_ids = queries["query_id"].to_numpy()
    approx_scores = np.where(
        query_ids[:, None] == ids, -np.inf, query_vectors @ vectors.T
    )
    kth_score = np.partition(approx_scores, -min(k, len(ids)))[:, -min(k, len(ids))]
    tolerance = 1e-11 * np.abs(query_vectors) @ np.abs(vectors).max(0)
    query_idx, row_idx = np.nonzero(
        (approx_scores >= (kth_score - tolerance)[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(query_vectors.T, vectors.T):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    hits = queries.select(["query_id", "probe"]).take(query_idx[top_k])
    return hits.append_column("vec_id", [ids[row_idx[top_k]]]).append_column(
        "score", [scores[top_k]]
    )


def _lookup_by_partition(values: np.ndarray) -> Column:
    return F.get(F.lit(values.astype(np.int64)), F.col("partition"))


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index: all valid rows with their ``partition``, the partition sizes and the router."""

    rows: DataFrame
    sizes: np.ndarray
    router: RouterTree
    tile_rows: int

    def contenders(self, k: int) -> "PartitionIndex":
        """Prune duplicate vectors without changing the results for up to ``k`` neighbours.

        Identical vectors always share a partition and tie for every query, so only their ``k``
        smallest ids are needed, plus one in case the query's own id is among them. Pruning avoids
        all-pairs comparisons within large groups of duplicates. Partitions that fit in one tile
        are skipped because they are not worth a shuffle.
        """
        oversized = np.flatnonzero(self.sizes > self.tile_rows).tolist()
        if not oversized:
            return self
        duplicate_rank = F.dense_rank().over(
            Window.partitionBy("partition", "embedding").orderBy("vec_id")
        )
        is_oversized = F.col("partition").isin(oversized)
        ranked = self.rows.filter(is_oversized).withColumn("place", duplicate_rank)
        pruned = materialize(ranked.filter(F.col("place") <= k + 1).drop("place"))
        sizes = self.sizes.copy()
        sizes[oversized] = _count_by_partition(pruned, len(sizes))[oversized]
        return replace(
            self, rows=self.rows.filter(~is_oversized).unionByName(pruned), sizes=sizes
        )

    def _routed(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Deduplicate queries by id and add ``route``, the list of partitions to probe.

        A route extends beyond ``probes`` partitions if they hold too few rows.
        """
        router, sizes = self.router, self.sizes

        def route_batch(vectors: pa.Array) -> pa.Array:
            ranking = router.ranking(_to_matrix(vectors, router.dimensions))
            preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            probe_mask = (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
            offsets = offsets_of(probe_mask.sum(1)).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, ranking[probe_mask].astype(np.int32)
            )

        @F.arrow_udf("array<int>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [route_batch(batch) for batch in _batch_queries(vectors, len(sizes))]
            )

        by_id = filter_valid_vectors(queries).groupBy(F.col("vec_id").alias("query_id"))
        deduplicated = by_id.agg(F.min("embedding").alias("embedding"))
        return materialize(deduplicated.withColumn("route", route_queries("embedding")))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find the top ``k`` rows for each query in its probed partitions.

        Returns ``query_id``, ``rank``, ``vec_id``, ``score`` and the ``probe`` that found the row.
        To mitigate skew, each partition's rows and queries are compared in tiles of about
        ``tile_rows`` each, which spreads large or heavily queried partitions across tasks.
        """
        routed = self._routed(queries, k, probes)
        query_probes = routed.select(
            "*", F.posexplode("route").alias("probe", "partition")
        ).drop("route")
        query_counts = _count_by_partition(query_probes, len(self.sizes))
        row_tiles, query_tiles = (
            _lookup_by_partition(-(-counts // self.tile_rows))
            for counts in (self.sizes, query_counts)
        )
        is_active = (row_tiles > 0) & (query_tiles > 0)
        dimensions = self.router.dimensions

        def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            if not len(query_table) or not len(index_table):
                return pa.table({})
            ids = index_table["vec_id"].to_numpy()
            vectors = _to_matrix(index_table["embedding"], dimensions)
            return pa.concat_tables(
                _search_top_k(batch, ids, vectors, k)
                for batch in _batch_queries(query_table, len(ids))
            )

        def hash_to_tile(num_tiles: Column, key: str) -> Column:
            return F.pmod(F.xxhash64(key), num_tiles)

        def explode_tiles(num_tiles: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), num_tiles - 1))

        query_df = query_probes.filter(is_active).withColumn(
            "query_tile", hash_to_tile(query_tiles, "query_id")
        )
        index_df = self.rows.filter(is_active).withColumn(
            "row_tile", hash_to_tile(row_tiles, "vec_id")
        )
        tile_keys = ("partition", "query_tile", "row_tile")
        hits = (
            query_df.withColumn("row_tile", explode_tiles(row_tiles))
            .groupBy(*tile_keys)
            .cogroup(
                index_df.withColumn("query_tile", explode_tiles(query_tiles)).groupBy(
                    *tile_keys
                )
            )
            .applyInArrow(search_tile, _HITS_SCHEMA)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score", "probe")
        return ranked.filter(F.col("rank") <= k)

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = 512
    ) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes by brute force on up to ``sample_size`` queries."""
        queries = filter_valid_vectors(queries)
        num_partitions = len(self.sizes)
        sample = bounded_sample(
            queries, F.xxhash64("vec_id"), sample_size, queries.count()
        )
        ground_truth = self.search(sample, k, probes=num_partitions).select(
            F.col("probe").alias("partition")
        )
        cumulative_hits = np.cumsum(_count_by_partition(ground_truth, num_partitions))
        return (
            cumulative_hits / cumulative_hits[-1]
            if cumulative_hits[-1]
            else np.ones(num_partitions)
        )


def _count_by_partition(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition_id, 0) for partition_id in range(partitions)])


def _home(router: Router | RouterTree, dimensions: int) -> Column:
    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.home(_to_matrix(embeddings, dimensions)), pa.int32())

    return assign_partition("embedding")


def _learn_routers(
    vectors: DataFrame,
    partitions: int,
    partition_rows: int,
    sample_size: int,
    seed: int,
) -> RouterTree:
    """Fit the top router on the driver and the region routers on executors, using distinct vectors."""
    sample_hash = F.xxhash64(F.lit(seed), "embedding")
    distinct = vectors.select("embedding").distinct()
    max_dimensions = F.nvl(F.max(F.size("embedding")), F.lit(1))
    num_distinct, dimensions = vectors.agg(
        F.approx_count_distinct(sample_hash), max_dimensions
    ).first()
    sample = bounded_sample(distinct, sample_hash, sample_size, num_distinct).toArrow()
    top_router = learn_router(
        _to_matrix(sample["embedding"], dimensions), partitions, seed
    )
    fraction = min(1.0, len(top_router.bias) * sample_size / max(num_distinct, 1))

    def fit_region_router(region: pa.Table) -> pa.Table:
        region_vectors = _to_matrix(region.sort_by("place")["embedding"], dimensions)
        router = learn_router(region_vectors, region["parts"][0].as_py(), seed)
        params = {"weights": [router.weights.ravel()], "bias": [router.bias]}
        return pa.table({"region": region["region"][:1], **params})

    region_window = Window.partitionBy("region")
    num_partitions = F.least(
        F.floor(F.count("*").over(region_window) / fraction / partition_rows),
        F.lit(partitions),
    )
    region_params = (
        sample_by_hash(distinct, sample_hash, fraction)
        .withColumn("region", _home(top_router, dimensions))
        .withColumns(
            {
                "parts": num_partitions,
                "place": F.row_number().over(region_window.orderBy(sample_hash)),
            }
        )
        .filter((F.col("parts") > 1) & (F.col("place") <= sample_size))
        .groupBy("region")
        .applyInArrow(
            fit_region_router, "region int, weights array<double>, bias array<double>"
        )
    )
    region_routers = [Router.undivided(dimensions)] * len(top_router.bias)
    for region, weights, bias in zip(*region_params.toArrow().columns):
        matrix = weights.values.to_numpy().reshape(dimensions, -1)
        region_routers[region.as_py()] = Router(matrix, bias.values.to_numpy())
    return RouterTree(top_router, region_routers)


def build_index(
    df: DataFrame,
    partitions: int = 128,
    partition_rows: int = 2048,
    sample_size: int = 8192,
    tile_rows: int = 16384,
    seed: int = 0,
) -> PartitionIndex:
    """Learn the partitions from samples, then index every valid row.

    The vector space is split into up to ``partitions`` regions. Each region is split again into
    up to that many partitions, provided each keeps roughly ``partition_rows`` distinct vectors
    or more. Every split is learned from at most ``sample_size`` vectors.
    """
    ship_package(df.sparkSession)
    vectors = filter_valid_vectors(df)
    router = _learn_routers(vectors, partitions, partition_rows, sample_size, seed)
    indexed = materialize(
        vectors.withColumn("partition", _home(router, router.dimensions))
    )
    return PartitionIndex(
        indexed, _count_by_partition(indexed, router.partitions), router, tile_rows
    )


def nearest_neighbours(
    index: PartitionIndex, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Find each query's ``k`` nearest rows, using the fewest probes estimated to reach ``recall``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double
    precision. Ties go to the smaller id, and rows with the query's own id are excluded; if fewer
    than ``k`` remain, all are returned. Duplicate index rows count as separate neighbours. Queries
    are deduplicated by id, keeping the lexicographically smallest vector.
    """
    index = index.contenders(k)
    recalls = index.recall_by_probes(queries, k)
    probes = min(int(np.searchsorted(recalls, recall)) + 1, len(recalls))
    _log.info(
        "probing %d of %d partitions: recall %.3f",
        probes,
        len(recalls),
        recalls[probes - 1],
    )
    return index.search(queries, k, probes).drop("probe")
