"""A binary text classifier: mean-pooled subword embeddings followed by a linear softmax layer.

The embeddings and output layer are trained jointly in NumPy on a bounded sample of full documents
(following Joulin et al., 2017). With few labels, unconstrained embeddings would overfit, so only
the buckets most correlated with the label are trained, each with a learning rate proportional to
its feature score; all others stay at zero. Feature scoring and extraction run on the executors,
so no text is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.learning import bounded_sample, optimize_adam, softmax
from meterlake.llm.shipping import ship_package
from meterlake.llm.subwords import Subwords
from meterlake.llm.texts import or_empty
from meterlake.session import materialize

# Fixed-point unit for feature statistics. Integer sums do not depend on summation order.
_UNIT = 1e-5
_BUCKET_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    The sample has at most ``max_rows`` full documents, half from each class. At most
    ``vocabulary`` buckets get an embedding of size ``dimensions``. Training holds a matrix of
    ``max_rows`` by ``vocabulary`` floats in memory.
    """

    max_rows: int = 8000
    vocabulary: int = 2048
    dimensions: int = 8
    steps: int = 1500
    batch_size: int = 64
    rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A fitted model that averages over a text's words plus ``padding`` zero vectors.

    The padding keeps a single word from dominating the score of a very short text.
    """

    subwords: Subwords
    padding: int
    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each non-null text."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        bucket_logits = np.zeros(1 << self.subwords.bucket_bits, np.float32)
        bucket_logits[self.buckets] = self.vectors @ (
            self.output[:, 1] - self.output[:, 0]
        )
        means = [
            bags.totals(bucket_logits) / (bags.n_words + self.padding)
            for bags in self.subwords.bags(texts)
        ]
        return softmax(np.outer(np.concatenate([[], *means]), [0, 1]) + self.bias)[:, 1]

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability of class 1, based only on the full text.

        Null and empty texts are scored from the bias alone. Identical texts get identical scores.
        """
        ship_package(SparkSession.active())

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return predict_probability(or_empty(text))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, config: TrainingConfig
) -> DataFrame:
    """Sample at most ``config.max_rows`` distinct (``text``, ``label``) pairs, stratified by class.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document with
    both labels counts toward both classes.
    """
    labelled = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    labelled = materialize(
        labelled.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    class_filters = [F.col("label") == value for value in (0, 1)]
    class_counts = labelled.agg(*map(F.count_if, class_filters)).first()
    seed = F.lit(config.seed)
    negatives, positives = (
        bounded_sample(
            labelled.filter(condition),
            F.xxhash64(seed, "doc_id"),
            config.max_rows // 2,
            count,
        )
        for condition, count in zip(class_filters, class_counts)
    )
    return materialize(
        docs.select("doc_id", or_empty().alias("text"))
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )


def _bucket_weights(
    texts: pa.Array, subwords: Subwords, padding: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's distinct buckets and their mean-pooling weights."""
    for bags in subwords.bags(texts):
        for bag, n_words in zip(bags, bags.n_words):
            buckets, counts = np.unique(bag, return_counts=True)
            yield buckets, counts / (n_words + padding)


def _score_features(
    sample: DataFrame, subwords: Subwords, padding: int, class_counts: list[int]
) -> DataFrame:
    """Score each ``bucket`` by the squared correlation between sqrt(weight) and the label."""
    stat_cols = ["seen", "total", "squares", "in_ones"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(stat_cols), 1 << subwords.bucket_bits), np.int64)
        for batch in batches:
            features = _bucket_weights(batch["text"], subwords, padding)
            for (buckets, weights), label in zip(features, batch["label"].to_numpy()):
                sqrt_weights = np.rint(np.sqrt(weights) / _UNIT).astype(np.int64)
                for row, terms in zip(
                    sums,
                    (
                        1,
                        sqrt_weights,
                        sqrt_weights * sqrt_weights,
                        sqrt_weights * label,
                    ),
                ):
                    row[buckets] += terms
        for start in range(0, sums.shape[1], _BUCKET_BATCH_SIZE):
            seen_buckets = start + np.flatnonzero(
                sums[0, start : start + _BUCKET_BATCH_SIZE]
            )
            yield pa.record_batch(
                [seen_buckets, *sums[:, seen_buckets]], ["bucket", *stat_cols]
            )

    partial_sums = sample.mapInArrow(
        aggregate_partition,
        ", ".join(f"{name} long" for name in ["bucket", *stat_cols]),
    )
    doc_freq, total, sum_sq, positive_sum = (
        F.sum(name).cast("double") for name in stat_cols
    )
    s_xy = positive_sum - total * class_counts[1] / sum(class_counts)
    s_xx = sum_sq - total**2 / sum(class_counts)
    # Downweight buckets with a low document frequency, whose correlation may be spurious.
    score = F.when(
        (doc_freq > 1) & (s_xx > 1), s_xy**2 / s_xx * doc_freq / (doc_freq + 3)
    )
    return (
        partial_sums.groupBy("bucket")
        .agg(score.alias("evidence"))
        .filter("evidence > 1e-9")
    )


def _build_training_matrix(
    sample: DataFrame, subwords: Subwords, padding: int, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and labels in deterministic order. ``buckets`` must be ascending."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = [], []
            for text_buckets, weights in _bucket_weights(
                batch["text"], subwords, padding
            ):
                _, column_indices, weight_indices = np.intersect1d(
                    buckets, text_buckets, True, return_indices=True
                )
                columns.append(column_indices.astype(np.int32))
                values.append(weights[weight_indices].astype(np.float32))
            sparse_batch = batch.select(["place", "label"]).append_column(
                "columns", pa.array(columns)
            )
            yield sparse_batch.append_column("weights", pa.array(values))

    hashed = sample.withColumn("place", F.xxhash64("text", "label"))
    schema = "place long, label int, columns array<int>, weights array<float>"
    rows = hashed.mapInArrow(extract_features, schema).toArrow()
    order = np.argsort(rows["place"])
    features = np.zeros((len(rows), len(buckets)), np.float32)
    for feature_row, i in zip(features, order):
        feature_row[rows["columns"][i].values] = rows["weights"][i].values
    return features, rows["label"].to_numpy()[order]


def fit(
    sample: DataFrame, subwords: Subwords, padding: int, config: TrainingConfig
) -> Classifier:
    """Train a classifier on the output of ``labelled_sample``.

    If a class is missing or no feature is informative, every text is scored with the smoothed
    prior of class 1, which is 0.5 for an empty sample.
    """
    ship_package(sample.sparkSession)
    class_counts = list(
        sample.agg(*(F.count_if(F.col("label") == value) for value in (0, 1))).first()
    )
    ranked = _score_features(sample, subwords, padding, class_counts).orderBy(
        F.desc("evidence"), "bucket"
    )
    selected = ranked.limit(config.vocabulary).toArrow().sort_by("bucket")
    buckets = selected["bucket"].to_numpy()
    scores = selected["evidence"].to_numpy()
    features, labels = _build_training_matrix(sample, subwords, padding, buckets)

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(buckets), config.dimensions), np.float32)
    output_weights = rng.standard_normal((config.dimensions, 2), np.float32)
    bias = np.log1p(class_counts, dtype=np.float32)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        batch_indices = rng.integers(len(labels), size=config.batch_size)
        batch_features = features[batch_indices]
        hidden = batch_features @ embeddings
        error = softmax(hidden @ output_weights + bias)
        error[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
        error /= len(batch_indices)
        return (
            batch_features.T @ (error @ output_weights.T),
            hidden.T @ error,
            error.sum(0),
        )

    if len(buckets):
        lr_scale = (scores / scores.max()).astype(np.float32)[:, None]
        learning_rates = [config.rate * lr_scale, config.rate, config.rate]
        optimize_adam(
            [embeddings, output_weights, bias],
            learning_rates,
            compute_gradients,
            config.steps,
        )
    return Classifier(subwords, padding, buckets, embeddings, output_weights, bias)
