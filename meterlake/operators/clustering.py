"""K-means that guarantees non-empty clusters, with nearly every row assigned to its nearest centroid.

MLlib converges on centroid movement and may return empty clusters, so it guarantees neither.
Each iteration here is a single aggregation, and only the centroids are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.session import materialize

Vector = list[float]

# Keeps rows that differ only by rounding error from oscillating between clusters indefinitely.
DISTANCE_EPSILON = 1e-12


def _squared_distance(vector_col: str, centroid: Column) -> Column:
    squared_diffs = F.zip_with(vector_col, centroid, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _centroids_literal(centroids: list[Vector]) -> Column:
    arrays = (", ".join(f"{value!r}D" for value in centroid) for centroid in centroids)
    return F.expr(f"array({', '.join(f'array({values})' for values in arrays)})")


def _nearest_centroid(vector_col: str, centroids: list[Vector]) -> Column:
    """Return a struct of the nearest centroid's ``squared`` distance and ``cluster`` index."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(vector_col, centroid).alias("squared"),
            index.alias("cluster"),
        )

    return F.array_min(F.transform(_centroids_literal(centroids), build_candidate))


def _seed_centroids(
    df: DataFrame, vector_col: str, key_col: str, centroids: list[Vector], k: int
) -> list[Vector]:
    """Add centroids using k-means++ until there are ``k`` or no distinct vectors remain."""
    centroids = list(centroids)
    while len(centroids) < k:
        weight = (
            _nearest_centroid(vector_col, centroids)["squared"]
            if centroids
            else F.lit(1.0)
        )
        # Weighted sampling. Unlike rand(), a hash is deterministic across task retries.
        uniform = (
            F.pmod(F.xxhash64(key_col, F.lit(len(centroids))), F.lit(2**40)) + 0.5
        ) / 2**40
        sampled = (
            df.filter(weight > 0)
            .agg(F.max_by(vector_col, weight / -F.log(uniform)))
            .first()[0]
        )
        if sampled is None:
            break
        centroids.append(sampled)
    return centroids


def k_means(
    df: DataFrame,
    vector_col: str,
    key_col: str,
    k: int,
    max_reassigned_fraction: float = 0.002,
    max_iterations: int = 500,
) -> DataFrame:
    """Add ``cluster`` and ``distance``, the Euclidean distance to that cluster's centroid.

    At most ``max_reassigned_fraction`` of the rows are closer to another centroid. Produces
    ``k`` clusters, or one per distinct vector if there are fewer. ``key_col`` must be unique.
    """
    df = materialize(df)
    centroids = _seed_centroids(df, vector_col, key_col, [], k)
    if not centroids:
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    mean_vector = F.array(
        *(F.avg(F.col(vector_col)[i]) for i in range(len(centroids[0])))
    )

    # When set, ``prev_centroids`` defines the cluster assignments whose means are ``centroids``.
    prev_centroids = None
    for _ in range(max_iterations):
        assigned_df = df.withColumn(
            "cluster",
            _nearest_centroid(vector_col, prev_centroids or centroids)["cluster"],
        )
        assigned_centroid = _centroids_literal(centroids)[F.col("cluster")]
        assigned_df = assigned_df.withColumn(
            "distance", F.sqrt(_squared_distance(vector_col, assigned_centroid))
        )
        improvement = F.col("distance") - F.sqrt("best.squared")
        clusters = (
            assigned_df.withColumn("best", _nearest_centroid(vector_col, centroids))
            .groupBy("best.cluster")
            .agg(
                mean_vector.alias("mean"),
                F.count("*").alias("members"),
                F.count_if(improvement > DISTANCE_EPSILON).alias("moved"),
            )
            .collect()
        )
        num_reassigned = sum(c.moved for c in clusters)
        num_rows = sum(c.members for c in clusters)
        if prev_centroids and num_reassigned <= max_reassigned_fraction * num_rows:
            return assigned_df
        means = [cluster.mean for cluster in sorted(clusters)]
        if len(means) == len(centroids):
            prev_centroids, centroids = centroids, means
        else:
            prev_centroids, centroids = None, _seed_centroids(
                df, vector_col, key_col, means, len(centroids)
            )
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")
