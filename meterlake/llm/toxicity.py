"""Toxicity classification using bag-of-subwords features.

Abusive terms are a small part of a text and are often misspelled to evade blocklists. Features
are therefore long, case-folded character n-grams: an unseen spelling shares most of its n-gram
embeddings with a known one. Few n-grams signal abuse, so the vocabulary is smaller than the
quality classifier's; a larger one would only overfit to the topics of the training sample.
"""

from pyspark.sql import DataFrame

from meterlake.llm import classifier
from meterlake.llm.classifier import Classifier, TrainingConfig
from meterlake.llm.subwords import Subwords

THRESHOLD = 0.7
SUBWORDS = Subwords(ngram_lengths=(3, 4, 5, 6), fold_case=True)
TRAINING = TrainingConfig(vocabulary=512, rate=0.3)
_PADDING = 200


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TRAINING
) -> Classifier:
    """Train a classifier on ``labels.toxic``, using a sample whose size is limited by ``config``.

    Call ``score`` on the result to score texts. Rows with null labels or ids are skipped, and
    duplicate rows count once. Null texts are treated as empty. With no labels, every text
    scores 0.5. Other columns are ignored.
    """
    sample = classifier.labelled_sample(docs, labels, "toxic", config)
    return classifier.fit(sample, SUBWORDS, _PADDING, config)
