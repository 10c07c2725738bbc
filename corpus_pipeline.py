"""Pipeline that converts raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import quality, queries
from meterlake.llm.mixing import mix_sources, round_robin_weights
from meterlake.llm.packing import pack
from meterlake.llm.secret_scan import redact_secrets
from meterlake.llm.simhash import drop_near_duplicates
from meterlake.llm.tokens import tokenizer_file
from meterlake.session import build_session, new_workspace_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    training_docs = queries.load(spark, sf_dir, "documents")
    return quality.filter_by_quality(
        docs, quality.fit(training_docs, queries.training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from ``text`` and update ``n_chars``. No documents are dropped."""
    return docs.withColumn("text", redact_secrets()).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights."""
    return mix_sources(
        docs, round_robin_weights(queries.SOURCE_WEIGHTS)
    ).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the tokens into sequences without padding."""
    return queries.describe_sequences(
        pack(docs, tokenizer_file(), queries.SEQUENCE_END_ID)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = queries.load(spark, sf_dir, "documents")
    workspace = new_workspace_path(spark, "corpus")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
