"""Compute global prefix sums and next-row values without moving all rows to a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_CHUNKS_PER_PARTITION = 16
_MAX_SAMPLED_CHUNKS = 1 << 18


def chunk_count(spark: SparkSession) -> int:
    """Return a chunk count that balances the shuffle partitions. It does not affect results."""
    return _CHUNKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_chunk(spark: SparkSession, hash_col: Column | str) -> Column:
    """Assign evenly sized, order-preserving chunks using the leading bits of a 64-bit hash."""
    return F.shiftright(hash_col, 65 - chunk_count(spark).bit_length())


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    chunk: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each group.

    ``chunk`` must be non-decreasing in ``order_by`` order, and neither it nor the ``group_by``
    columns may be null. Tasks sort whole chunks; the group-level window processes only one
    total per chunk, however large the group.
    """
    keys = [*group_by, "_chunk"]
    chunked = df.withColumn("_chunk", chunk)
    totals = chunked.groupBy(*keys).agg(F.sum(value).alias("_total"))
    chunk_offset = F.sum("_total").over(
        Window.partitionBy(*group_by).orderBy("_chunk")
    ) - F.col("_total")
    chunk_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked.join(totals.select(*keys, chunk_offset.alias("_before")), keys)
        .withColumn(
            output_col, F.col("_before") + F.sum(value).over(chunk_window) - value
        )
        .drop("_chunk", "_before")
    )


def _chunk_starts(docs: DataFrame) -> list[int | None]:
    """Return sorted chunk boundaries: the first id and a bounded hash sample of the others."""
    # Ranges between sampled ids vary in size, so oversample to balance the partitions.
    target_chunks = min(8 * chunk_count(docs.sparkSession), _MAX_SAMPLED_CHUNKS)
    num_rows, first_id = docs.agg(
        F.count("*"), F.min(F.struct("doc_id"))["doc_id"]
    ).first()
    stride = num_rows // target_chunks + 1
    sampled_ids = (
        docs.select("doc_id")
        .dropna()
        .filter(F.xxhash64("doc_id") % stride == 0)
        .distinct()
    )
    return [
        first_id,
        *sorted({row.doc_id for row in sampled_ids.collect()} - {first_id}),
    ]


def with_next(docs: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Return ``doc_id`` with ``transform`` applied to its text (``own``) and the next (``next``).

    Rows are ordered by id, nulls first, then by text; the last wraps around to the first. Texts
    are shuffled once into id ranges, each of which also gets the first row of the next range.
    ``transform`` runs after that shuffle, so its output is never shuffled.
    """
    starts = _chunk_starts(docs)
    # Spark constant-folds this literal into an array; a null first id fails the cast and stays null.
    boundaries = F.split(F.lit(",".join(map(str, starts))), ",").try_cast("array<long>")
    steps = F.lit([1 << power for power in reversed(range(len(starts).bit_length()))])

    def bisect_step(low: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, low + step) <= F.col("doc_id"), low + step
        ).otherwise(low)

    chunked = docs.select(
        "doc_id", "text", F.aggregate(steps, F.lit(0), bisect_step).alias("chunk")
    )
    is_chunk_start = F.col("doc_id").eqNullSafe(F.get(boundaries, F.col("chunk")))
    window = Window.partitionBy("chunk").orderBy("lent", "doc_id", "text")
    return (
        chunked.withColumn(
            "lent", F.explode(F.sequence(F.lit(0), is_chunk_start.cast("int")))
        )
        .withColumn("chunk", F.pmod(F.col("chunk") - F.col("lent"), F.lit(len(starts))))
        .repartition("chunk")
        .sortWithinPartitions("chunk", "lent", "doc_id", "text")
        .withColumn("own", transform(F.col("text")))
        .withColumn("next", F.lead("own").over(window))
        .filter(F.col("lent") == 0)
        .select("doc_id", "own", "next")
    )
