"""Score document quality with supervised subword embeddings.

Low-quality text differs more in form than in vocabulary: all caps, symbols, lists and repetition.
The features are therefore case-sensitive and include short character n-grams, word bigrams and
a marker for repeated words.
"""

from pyspark.sql import DataFrame

from meterlake.llm import classifier
from meterlake.llm.classifier import Classifier, TrainingConfig
from meterlake.llm.subwords import Subwords

THRESHOLD = 0.5
SUBWORDS = Subwords(ngram_lengths=(1, 2, 3, 4), word_pairs=True, mark_repeats=True)
_PADDING = 5


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier for ``labels.quality`` on a sample bounded by ``config``.

    Use the model's ``score`` method to rate texts. Rows with a null label or id are skipped,
    duplicate rows count once, and null text is treated as empty. With no labels, every text
    scores 0.5 and passes the default threshold. Other columns are ignored.
    """
    sample = classifier.labelled_sample(docs, labels, "quality", config)
    return classifier.fit(sample, SUBWORDS, _PADDING, config)


def filter_by_quality(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose full text scores at least ``threshold``, preserving columns and duplicates."""
    return docs.filter(model.score() >= threshold)
