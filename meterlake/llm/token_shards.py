"""Store a corpus's token ids as searchable shards, with one wavelet matrix per file.

The corpus is a single sequence of all documents sorted by ``doc_id``, each terminated by an end id.
A shard holds consecutive whole documents. It is written as a compressed, single-row Parquet
file, so Spark commits it safely on any file system and any Parquet reader can open it.

Null ids sort first, ties are broken by text, and duplicate rows are kept. A null or empty text
is encoded as just the end id. Documents are never split, so a shard can exceed its target size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm.shipping import ship_package
from meterlake.llm.texts import cut, offsets_of, or_empty
from meterlake.llm.tokens import TOKEN_ID_DTYPE, EncodedBatch, Tokenization
from meterlake.llm.wavelet import WaveletMatrix, build_bit_planes

_LONG = pa.int64()
# ``part`` is the id of the range partition, and ``offset`` is the shard's token offset within it.
SHARD = pa.schema(
    {
        "part": pa.int32(),
        "offset": _LONG,
        "n_tokens": _LONG,
        "doc_ids": pa.list_(_LONG),
        "doc_lengths": pa.list_(_LONG),
        "alphabet": pa.list_(_LONG),
        "planes": pa.list_(pa.binary()),
    }
)


def _group_into_shards(
    batches: Iterator[EncodedBatch], shard_tokens: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield a group of documents once it reaches ``shard_tokens`` ids. The last may be smaller."""
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(
            batch.doc_ids.to_pylist(), np.split(batch.ids, batch.offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            documents.append(ids)
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                yield doc_ids, documents
                doc_ids, documents, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, documents


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> "TokenShards":
    """Encode ``docs`` with the tokenizer file and write the shards to the new directory ``path``.

    Only ``doc_id`` and ``text`` are read. Each task holds one shard in memory at a time.
    """
    tokenization = Tokenization(docs.sparkSession, tokenizer_path, end_id)
    schema_without_part = SHARD.remove(0)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, documents in _group_into_shards(
            tokenization.encode(batches), shard_tokens
        ):
            ids = np.concatenate(documents)
            row = (
                offset,
                len(ids),
                doc_ids,
                list(map(len, documents)),
                *build_bit_planes(ids),
            )
            yield pa.record_batch(
                [[value] for value in row], schema=schema_without_part
            )
            offset += len(ids)

    (
        docs.select(F.col("doc_id").cast("long"), or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_shards, from_arrow_schema(schema_without_part))
        .select(F.spark_partition_id().alias("part"), "*")
        .write.options(maxRecordsPerFile=1, compression="zstd")
        .parquet(path)
    )
    return TokenShards(docs.sparkSession, path)


class _Shard:
    """A shard file loaded in a task. ``start`` is its token offset in the corpus."""

    def __init__(self, row: dict):
        self.start = row["start"]
        self.doc_ids = pa.array(row["doc_ids"], _LONG)
        self.offsets = offsets_of(row["doc_lengths"])
        self.matrix = WaveletMatrix(row["alphabet"], row["planes"], row["n_tokens"])


class TokenShards:
    """Reader for a directory of shards. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        shards = spark.read.schema(from_arrow_schema(SHARD)).parquet(path)
        # One row per write task, regardless of the number of documents and shards.
        part_totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        part_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
        joined_df = shards.join(
            F.broadcast(part_totals.select("part", part_offset.alias("before"))), "part"
        )
        self.shards = joined_df.withColumn(
            "start", F.col("before") + F.col("offset")
        ).drop("before")

    @staticmethod
    def _ask(
        shards: DataFrame, query_fn: Callable[[_Shard], list], **column_types
    ) -> DataFrame:
        schema = pa.schema(column_types)

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    shard = _Shard(batch.slice(row_index, 1).to_pylist()[0])
                    yield pa.record_batch(query_fn(shard), schema=schema)

        return shards.mapInArrow(query_shards, from_arrow_schema(schema))

    def documents(self) -> DataFrame:
        """Decode all documents to ``doc_id``, ``start``, ``n_tokens`` and packed 32-bit ``ids``."""

        def decode_documents(shard: _Shard) -> list:
            ids = cut(
                shard.matrix.decode().astype(TOKEN_ID_DTYPE, copy=False), shard.offsets
            )
            return [
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                np.diff(shard.offsets),
                ids,
            ]

        column_types = {
            "doc_id": _LONG,
            "start": _LONG,
            "n_tokens": _LONG,
            "ids": pa.binary(),
        }
        return self._ask(self.shards, decode_documents, **column_types)

    def _within(self, start: int, end: int) -> DataFrame:
        return self.shards.where(
            F.expr(f"start < {end} and start + n_tokens > {start}")
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token`` for each position in ``[start, end)``."""

        def read_tokens(shard: _Shard) -> list:
            positions = np.arange(
                *np.clip(np.array([start, end]) - shard.start, 0, shard.offsets[-1])
            )
            return [shard.start + positions, shard.matrix.access(positions)]

        return self._ask(
            self._within(start, end), read_tokens, position=_LONG, token=_LONG
        )

    def counts(
        self, tokens: Sequence[int], start: int = 0, end: int = 1 << 62
    ) -> DataFrame:
        """Return each given ``token`` and its ``count`` in ``[start, end)``, omitting zero counts."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> list:
            local_bounds = (start - shard.start, end - shard.start)
            return [
                tokens,
                [shard.matrix.count(token, *local_bounds) for token in tokens],
            ]

        shard_counts = self._ask(
            self._within(start, end), count_tokens, token=_LONG, count=_LONG
        )
        return (
            shard_counts.where(F.col("count") > 0)
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> list:
            positions = shard.matrix.occurrences(token)
            rows = np.searchsorted(shard.offsets, positions, "right") - 1
            return [
                shard.start + positions,
                shard.doc_ids.take(rows),
                positions - shard.offsets[rows],
            ]

        matching_shards = self.shards.where(F.array_contains("alphabet", token))
        return self._ask(
            matching_shards,
            find_occurrences,
            position=_LONG,
            doc_id=_LONG,
            offset=_LONG,
        )
