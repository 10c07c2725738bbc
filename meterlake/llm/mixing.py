"""Mix sources to target weights by Sainte-Laguë apportionment, using only Spark built-ins.

The mix is a sequence of fixed-size blocks of words. Each position is allocated to the source
with the highest quotient ``target / (2 * allocated blocks + 1)``, and consecutive positions form
a shard. Every shard therefore has an integer quota per source, and any prefix of the shards is
as well balanced as the full mix. A source fills its blocks from its documents, concatenated in
a seeded order, and starts a new epoch only after all of them have been used.

Words are delimited by ASCII whitespace. Documents without words are never sampled, and long
ones span several blocks. A null source counts as a separate source, and duplicate rows count
as separate documents. Ties between quotients go to the source that sorts first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.ordering import chunk_count, hash_chunk, with_exclusive_prefix_sum
from meterlake.llm.texts import document_key, or_empty
from meterlake.session import materialize


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    return F.get(
        F.lit(list(map(float, weights))), (F.col("number") % len(weights)).cast("int")
    )


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default_weight``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(map(float, weights.values())))
    )
    return F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default_weight))


def source_targets(
    doc_sizes: DataFrame, weight: Column, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's sort index (``number``), and its ``source_size`` and ``target`` in words.

    Targets split ``fraction`` of all words by weight, capped at ``max_epochs`` times the source's
    size. The excess is redistributed until no target exceeds its cap or every source is capped.
    """
    order = F.col("source").asc_nulls_last()
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    partitioned = materialize(
        sizes.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    )
    numbered = with_exclusive_prefix_sum(
        partitioned, "number", F.lit(1), [order], F.col("part")
    )
    sources = materialize(numbered.withColumn("weight", F.greatest(weight, F.lit(0.0))))

    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        remaining = F.sum("source_size") * float(fraction) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, sources.weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(cap, F.col("weight") * scale)
    return sources.select("source", "number", "source_size", target.alias("target"))


def apportion(sources: DataFrame, num_blocks: int, block_size: int) -> DataFrame:
    """Allocate ``num_blocks`` blocks to the sources by highest quotient.

    Returns the position in the mix (``place``), the source ``number`` and the ``block`` index
    within that source. No source gets more blocks than it needs to cover its target.
    """
    range_starts = F.sequence(
        F.lit(0).cast("long"), F.ceil(F.col("target") / block_size) - 1, F.lit(1024)
    )
    candidates = (
        sources.filter(F.col("target") > 0)
        .select("number", "target", F.explode(range_starts).alias("first"))
        .repartition("number", "first")
        .withColumn("block", F.explode(F.sequence("first", F.col("first") + 1023)))
        .filter(F.col("block") * block_size < F.col("target"))
        .select(
            "number",
            "block",
            (F.col("target") / (2 * F.col("block") + 1)).alias("quotient"),
        )
    )
    # The inverse of the quotient estimates the block's relative position in the mix.
    relative_position = F.least(block_size / (2 * F.col("quotient")), F.lit(1.0))
    chunk = F.floor(relative_position * chunk_count(sources.sparkSession))
    ranked = with_exclusive_prefix_sum(
        candidates, "place", F.lit(1), [F.desc("quotient"), "number"], chunk
    )
    return ranked.filter(F.col("place") < num_blocks).select("place", "number", "block")


@dataclass(frozen=True)
class MixPlan:
    """The documents and word ranges that make up a mix. The plan stores no text."""

    sources: DataFrame
    documents: DataFrame
    blocks: DataFrame
    block_size: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        counts = self.blocks.groupBy("shard", "number").agg(
            F.count("*").alias("blocks")
        )
        return counts.join(self.sources, "number").select("shard", "source", "blocks")

    def _overlaps(self) -> DataFrame:
        block_size = self.block_size
        doc_start = F.col("begin")
        doc_end = doc_start + F.col("size")
        block_start = F.col("block") * block_size
        spanned_blocks = F.expr(
            f"sequence(begin div {block_size}, (begin + size - 1) div {block_size})"
        )
        overlap_start = F.greatest(doc_start, block_start)
        # Force a sort-merge join: Spark estimates the pre-explode size and would broadcast the blocks.
        allocated_blocks = self.blocks.hint("merge")
        return (
            self.documents.filter(F.col("size") > 0)
            .withColumn("epoch", F.explode(F.lit(list(range(self.max_epochs)))))
            .withColumn(
                "begin", F.col("epoch") * F.col("source_size") + F.col("offset")
            )
            .filter(doc_start < F.col("target") + block_size)
            .withColumn("block", F.explode(spanned_blocks))
            .join(allocated_blocks, ["number", "block"])
            .withColumn("start", overlap_start - doc_start)
            .withColumn(
                "length", F.least(doc_end, block_start + block_size) - overlap_start
            )
        )

    def pieces(self) -> DataFrame:
        """Return the mix as document spans: ``length`` words from ``start``, in the block at ``place``."""
        return self._overlaps().select(
            "shard", "place", "source", "key.doc_id", "epoch", "start", "length"
        )

    def _taken(self) -> DataFrame:
        columns = self.documents.columns
        zero_lengths = self.documents.withColumn("length", F.lit(0))
        combined = self._overlaps().select(*columns, "length").unionByName(zero_lengths)
        return combined.groupBy(*columns).agg(F.sum("length").alias("taken"))

    def taken(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and total words ``taken``."""
        return self._taken().select(
            "key.doc_id", "size", "source_size", "target", "taken"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each full row of ``docs`` once for each time at least half of it is sampled."""
        join_keys = ["key", "origin"]
        source_key = F.array("source").alias("origin")
        copies = (
            F.sum(F.round(F.col("taken") / F.col("size"))).cast("long").alias("copies")
        )
        doc_usage = self._taken().filter(F.col("size") > 0)
        copy_counts = doc_usage.groupBy("key", source_key).agg(
            copies, F.count("*").alias("twins")
        )
        # Spread the copies evenly across duplicate rows. The window needs no shuffle after the join.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(join_keys).orderBy(join_keys)
        )
        row_copies = F.expr("array_repeat(0, int((copies + twins - twin) div twins))")
        return (
            docs.select(
                document_key().alias("key"), source_key, F.struct("*").alias("row")
            )
            .join(copy_counts, join_keys)
            .withColumn("twin", duplicate_rank)
            .withColumn("copy", F.explode(row_copies))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: int = 3,
    max_block_size: int = 1024,
    min_blocks: int = 1 << 18,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the words in ``docs``, each used at most ``max_epochs`` times.

    ``weight`` comes from ``round_robin_weights`` or ``weights_by_name``. The rounding error is
    about half a block per source, so the block size is reduced below ``max_block_size`` words if
    there would be fewer than ``min_blocks`` blocks. The plan depends only on the rows and
    ``seed``. Only ``doc_id``, ``source`` and ``text`` are read, and the text is never shuffled.
    """
    doc_sizes = materialize(
        docs.select(document_key().alias("key"), "source", word_count().alias("size"))
    )
    sources = source_targets(doc_sizes, weight, fraction, max_epochs)
    target_words = round(sources.agg(F.zeroifnull(F.sum("target"))).first()[0])
    block_size = max(1, min(max_block_size, target_words // min_blocks))
    blocks = apportion(sources, round(target_words / block_size), block_size)

    # Wrap the source in an array to get a null-safe join key.
    keyed = doc_sizes.select("key", "size", F.array("source").alias("origin"))
    keyed = keyed.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    chunk = hash_chunk(docs.sparkSession, "draw")
    doc_offsets = with_exclusive_prefix_sum(
        keyed, "offset", F.col("size"), ["draw", "key"], chunk, ["origin"]
    )
    documents = doc_offsets.join(
        sources.withColumn("origin", F.array("source")), "origin"
    )
    return MixPlan(
        sources,
        materialize(documents.drop("origin", "draw")),
        blocks.withColumn("shard", F.expr(f"place div {blocks_per_shard}")),
        block_size,
        max_epochs,
    )
