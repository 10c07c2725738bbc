"""Full-table queries for each operator, exposed as functions of ``(spark, folder)``.

``folder`` contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``NAME.parquet``.
Where an operator returns texts or token ids, its query reports their checksums instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import fingerprints, mixing, quality, toxicity
from meterlake.llm.classifier import Classifier
from meterlake.llm.main_text import extract_main_text
from meterlake.llm.neighbours import build_index, nearest_neighbours
from meterlake.llm.packing import pack
from meterlake.llm.secret_scan import BASE_RULES, RULES, find_secrets
from meterlake.llm.simhash import near_duplicates
from meterlake.llm.token_shards import write_token_shards
from meterlake.llm.tokens import tokenizer_file
from meterlake.session import new_workspace_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_END_ID = 2
SEQUENCE_END_ID = 1


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``FOLDER/NAME.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return load(spark, folder, "labels").filter(~is_held_out())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document and compare it with an edited copy and with the next document."""
    return fingerprints.fingerprint_edits(load(spark, folder, "documents")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.as_hex("original").alias("fingerprint"),
        fingerprints.as_hex("edited").alias("edited_fingerprint"),
        fingerprints.similarity("original", "edited").alias("near_edited"),
        fingerprints.similarity("original", "next").alias("near_next"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds.

    Base kinds report the span of the whole match, so an assignment's span starts at the name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    secrets = find_secrets(
        rules=[rule._replace(whole_match=rule in BASE_RULES) for rule in RULES]
    )
    scanned_df = load(spark, folder, "documents").select(
        "doc_id", secrets.alias("found")
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def _predictions(docs: DataFrame, model: Classifier, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = load(spark, folder, "documents")
    return _predictions(
        docs, toxicity.fit(docs, training_labels(spark, folder)), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = load(spark, folder, "documents")
    return _predictions(
        docs, quality.fit(docs, training_labels(spark, folder)), quality.THRESHOLD
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as wavelet matrix files, and list the documents read back from them."""
    docs = load(spark, folder, "documents")
    path = new_workspace_path(spark, "token-shards")
    decoded_df = write_token_shards(
        docs, path, tokenizer_file(), SHARD_END_ID
    ).documents()
    return decoded_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    docs = load(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).taken()


def describe_sequences(sequences: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` and ``offset``, which is always 0 because each chunk fills its sequence."""
    return sequences.withColumns(
        {"ids_crc32": F.crc32("ids"), "offset": F.lit(0).cast("long")}
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into unpadded sequences with power-of-two lengths of up to 2048 tokens."""
    sequences = pack(
        load(spark, folder, "documents"), tokenizer_file(), SEQUENCE_END_ID
    )
    return describe_sequences(sequences).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch_id",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = load(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 3)."""
    components = near_duplicates(
        load(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = load(spark, folder, "pages").select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
