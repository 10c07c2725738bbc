"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many full-length chunks as fit, then one chunk per set bit of the
remaining length, longest first. Each chunk is a sequence, so sequences never cross document
boundaries or need padding. Sequences are bucketed by length. Each batch comes from one bucket
and holds the same number of tokens, except for the last batch in a bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.ordering import hash_chunk, with_exclusive_prefix_sum
from meterlake.llm.texts import cut, or_empty
from meterlake.llm.tokens import TOKEN_ID_DTYPE, Tokenization
from meterlake.session import new_workspace_path

_ENCODED_SCHEMA = "doc_id long, copy long, doc_tokens long, ids binary"
# Sequence and batch ids store the bucket's log2 length at this bit offset.
_BUCKET_SHIFT = 48


def power_of_two_chunks(num_tokens: Column, max_length: int) -> Column:
    """Return the ``start`` and ``length`` of each chunk of a document with ``num_tokens`` tokens."""

    def make_chunk(start: Column, length: Column) -> Column:
        return F.struct(
            start.cast("long").alias("start"), length.cast("long").alias("length")
        )

    exponent = max_length.bit_length() - 1
    full_lengths = F.array_repeat(
        F.lit(max_length), F.shiftright(num_tokens, exponent).cast("int")
    )
    powers = F.lit([1 << bit for bit in reversed(range(exponent))]).cast("array<int>")
    tail_lengths = F.filter(powers, lambda length: num_tokens.bitwiseAND(length) != 0)
    return F.concat(
        F.transform(
            full_lengths, lambda length, i: make_chunk(i.cast("long") * length, length)
        ),
        F.transform(
            tail_lengths,
            lambda length: make_chunk(num_tokens - num_tokens % (2 * length), length),
        ),
    )


def _encode_documents(docs: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Tokenize the documents, writing the ids to the shared workspace to avoid recomputation."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in tokenization.encode(batches):
            doc_ids = encoded.doc_ids.fill_null(0).to_numpy()
            row_idx = np.arange(len(encoded.doc_ids))
            copy_idx = row_idx - np.maximum.accumulate(
                row_idx * (doc_ids != np.roll(doc_ids, 1))
            )
            ids = cut(encoded.ids, encoded.offsets).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": encoded.doc_ids,
                    "copy": copy_idx,
                    "doc_tokens": np.diff(encoded.offsets),
                    "ids": ids,
                }
            )

    spark = docs.sparkSession
    path = new_workspace_path(spark, "encoded")
    texts = docs.select(F.col("doc_id").cast("long"), or_empty().alias("text"))
    texts.mapInArrow(encode, _ENCODED_SCHEMA).write.parquet(path, compression="zstd")
    return spark.read.schema(_ENCODED_SCHEMA).parquet(path)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into training sequences.

    Returns one row per sequence: ``sequence_id``, ``batch_id``, ``length``, the packed 32-bit
    ``ids``, and the lineage columns ``doc_id``, ``start`` and ``doc_tokens``. Within a bucket,
    sequences are numbered consecutively in a random order determined by ``seed``.

    Every token appears in exactly one sequence, regardless of text length or a null or duplicate
    ``doc_id``. Consecutive duplicates, such as those a mix produces, are shuffled independently.
    Null or empty text yields only the EOS token. Other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1) or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    tokenization = Tokenization(docs.sparkSession, tokenizer_path, eos_id)
    # Token ids are encoded at their final width, so later steps need only built-in functions.
    # Once sorted by length, sequences would move to and from a Python worker in batches of tens
    # of MB, and such transfers can hang indefinitely.
    byte_offset, num_bytes = (
        (F.col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("start", "length")
    )
    sequences = (
        _encode_documents(docs, tokenization)
        .select("*", F.inline(power_of_two_chunks(F.col("doc_tokens"), max_length)))
        .withColumn("ids", F.substring("ids", byte_offset + 1, num_bytes))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "copy", "start"))
    )
    order_by = ["draw", "doc_id", "start", "ids"]
    chunk = hash_chunk(docs.sparkSession, "draw")
    numbered = with_exclusive_prefix_sum(
        sequences, "number", F.lit(1), order_by, chunk, ["length"]
    )
    bucket_prefix = F.shiftleft(
        F.bit_count(F.col("length") - 1).cast("long"), _BUCKET_SHIFT
    )
    return numbered.select(
        (bucket_prefix + F.col("number")).alias("sequence_id"),
        (bucket_prefix + F.expr(f"number * length div {batch_tokens}")).alias(
            "batch_id"
        ),
        "length",
        "ids",
        "doc_id",
        "start",
        "doc_tokens",
    )
