"""Exact order statistics of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import lookup_join
from meterlake.operators.ordered import Axis, with_preceding_sum


def with_rank(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    score: Column,
    band: float,
    salt_by: str,
) -> DataFrame:
    """Add each row's rank: 1 plus the count of rows in its group with a greater, non-null score.

    Ties are aggregated before sorting, and distinct scores are sorted in buckets of width
    ``band``. ``df`` is read more than once, so materialize it if it is expensive to compute.
    """
    scored_df = df.withColumn("_descending", -score)
    score_counts_df = scored_df.groupBy(*keys, "_descending").count()
    axis = Axis(tuple(keys), ("_descending",), "_band", f"floor(_descending / {band})")
    rank_lookup_df = with_preceding_sum(
        score_counts_df, "_above", F.col("count"), axis
    ).select(*keys, "_descending", (F.col("_above") + 1).alias(output_col))
    ranked_df = lookup_join(
        scored_df, rank_lookup_df, [*keys, "_descending"], salt_by=salt_by
    )
    return ranked_df.select(*df.columns, output_col)


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's exact lower median from a histogram. Intended for low-cardinality columns.

    The median is repeated for each value of ``per``, for joins with data already partitioned that way.
    """
    histogram_df = (
        df.filter(F.col(column).isNotNull()).groupBy(*keys, *per, column).count()
    )
    window = Window.partitionBy(*keys)
    in_upper_half = 2 * F.sum("count").over(window.orderBy(column)) >= F.sum(
        "count"
    ).over(window)
    candidates_df = histogram_df.withColumn(
        "_upper", F.when(in_upper_half, F.col(column))
    )
    return candidates_df.select(
        *keys, *per, F.min("_upper").over(window).alias(output_col)
    ).distinct()
