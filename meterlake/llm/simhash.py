"""SimHash near-duplicate detection, with candidates generated by Golay-code fuzzy hashing.

Fingerprints are deduplicated, joined on their fuzzy keys, verified by Hamming distance, and
grouped into connected components. No pair within the distance threshold is missed, and a group
of duplicates yields a spanning forest rather than all pairwise edges.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
shingle size forms a single shingle. A null text, or one without words, has fingerprint zero and
is matched like any other. Long texts are never truncated.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.llm.components import EDGES, UnionFind, connected_components
from meterlake.llm.golay import MAX_DISTANCE, fuzzy_keys
from meterlake.llm.shipping import ship_package
from meterlake.llm.texts import document_key, or_empty
from meterlake.session import materialize

HASH_SEED = 42
_SHINGLES_AT_ONCE = (1 << 16) - 1


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return np.packbits(votes > 0).view(np.int64).item()


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long: the strict bitwise majority of XXH64 shingle hashes."""
    ship_package(SparkSession.active())

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(or_empty(text).cast("binary"))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        rows, keys = fuzzy_keys(fingerprints.view(np.uint64))
        yield pa.record_batch(
            {"key": keys.view(np.int64), "fingerprint": fingerprints[rows]}
        )


def _candidate_buckets(
    keyed_df: DataFrame, max_distance: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate buckets, each bucket with 2 to ``max_bucket`` fingerprints.

    Near-duplicates that share a key always share a bucket. Oversized buckets are split without
    losing matches: their varying bits are assigned round-robin to ``max_distance + 1`` masks,
    so any pair within the distance agrees on all bits of at least one mask.
    """
    masks = F.expr(f"""
        transform(sequence(0, {max_distance}), hand -> aggregate(
            filter(
                filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
                (bit, turn) -> turn % {max_distance + 1} = hand),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))
    """)
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        shared_keys = materialize(
            keyed_df.groupBy("key")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(F.col("size") > 1)
            .select("key", F.when(F.col("size") > max_bucket, masks).alias("masks"))
        )
        members = materialize(keyed_df.join(shared_keys.hint("merge"), "key"))
        within_limit_df = members.filter(F.col("masks").isNull())
        yield within_limit_df.groupBy("key").agg(
            F.collect_list("fingerprint").alias("members")
        )
        if not shared_keys.filter(F.col("masks").isNotNull()).count():
            return
        sub_bucket_key = F.xxhash64(
            "key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        keyed_df = members.withColumn("mask", F.explode("masks"))
        keyed_df = keyed_df.select(sub_bucket_key.alias("key"), "fingerprint")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return near-duplicate edges between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket < 1 << MAX_DISTANCE:
        raise ValueError("max_distance must be from 0 to 3, and max_bucket at least 8")
    ship_package(fingerprints.sparkSession)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            bits = members.view(np.uint64)
            forest = UnionFind(members)
            indices = np.arange(len(members))
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            for step in range(1, sizes.max(initial=0)):
                indices = indices[indices + step < bucket_ends[indices]]
                matches = indices[
                    np.bitwise_count(bits[indices] ^ bits[indices + step])
                    <= max_distance
                ]
                forest.link(matches, matches + step)
            yield forest.stars()

    keyed_df = fingerprints.select("fingerprint").mapInArrow(
        _with_keys, "key long, fingerprint long"
    )
    buckets = reduce(
        DataFrame.union, _candidate_buckets(keyed_df, max_distance, max_bucket)
    )
    # A retried task may pick a different spanning forest, and mixing attempts can lose connectivity.
    return materialize(buckets.select("members").mapInArrow(verify_candidates, EDGES))


def _assign_components(
    hashed_df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Map each ``fingerprint`` to ``first``, the smallest document key in its component."""
    # Sort null ids last, so that a component uses a non-null id whenever it has one.
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, max_bucket)
    )
    components = distinct_df.join(
        roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_keys = materialize(
        components.groupBy("root").agg(F.min("first")["key"].alias("first"))
    )
    return (
        components.select("fingerprint", "root")
        .join(canonical_keys, "root")
        .select("fingerprint", "first")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(document_key().alias("key"), fingerprint))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id in the component, and is null only if all its ids are null.
    Other columns are ignored. ``max_bucket`` limits the work per bucket and never changes the result.
    """
    hashed_df = _fingerprint_documents(docs, shingle_words)
    return hashed_df.join(
        _assign_components(hashed_df, max_distance, max_bucket), "fingerprint"
    ).select("key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 2048,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id and all columns."""
    components = _assign_components(
        _fingerprint_documents(docs, shingle_words), max_distance, max_bucket
    )
    canonical_keys = components.select(F.col("first").alias("key")).distinct()
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    # Rank before the join, so that each task drops its duplicate rows before the shuffle.
    deduplicated_df = keyed_df.withColumn("turn", row_number).filter(F.col("turn") == 1)
    return deduplicated_df.join(canonical_keys, "key", "left_semi").select("row.*")
