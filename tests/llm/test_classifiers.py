import random

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import quality, toxicity
from meterlake.llm.classifier import TrainingConfig, labelled_sample
from meterlake.llm.learning import softmax
from meterlake.llm.subwords import Subwords
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# The toxic and low-quality texts are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "dunderhead"]
FAST_TRAINING = TrainingConfig(steps=400)


def insulting(seed, insults=INSULTS):
    return " ".join([random_text(seed, 80), *random.Random(seed).choices(insults, k=3)])


def junk(seed):
    words = random_text(seed, 60).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:5] * 12)),
    ][seed % 3]


def labels(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, toxic int")
    return with_conflicting_columns(df.withColumn("quality", 1 - df.toxic))


def train_classifier(spark, module, make_bad_text):
    rows = [
        (1000 + n, make_bad_text(n) if n % 4 == 0 else random_text(n, 20 + n % 99))
        for n in range(300)
    ]
    label_rows = [(1000 + n, int(n % 4 == 0)) for n in range(300)] + [
        (None, 1),
        (3, None),
        (0, 0),
        (0, 0),
    ]
    return module.fit(
        documents(spark, rows + edge_case_rows(10)),
        labels(spark, label_rows),
        FAST_TRAINING,
    )


@pytest.fixture(scope="module")
def toxic_model(spark):
    return train_classifier(spark, toxicity, insulting)


def test_bag_contains_words_ngrams_and_word_pairs():
    subwords = Subwords((3, 4), word_pairs=True, fold_case=True)
    (bags,) = subwords.bags(pa.array(["", "été", " ÉTÉ\nété ", "été a", "a été", "a"]))
    empty, single, repeated, pair, swapped, short = (sorted(bag) for bag in bags)
    assert (len(empty), len(single), len(short), len(pair)) == (
        0,
        1 + 3 + 2,
        1 + 1,
        6 + 2 + 1,
    )
    assert single == repeated and len(set(pair) ^ set(swapped)) == 2


def test_toxicity_model_generalizes_to_unseen_texts_and_misspellings(toxic_model):
    def score_texts(make_text):
        return toxic_model.probabilities(
            pa.array([make_text(seed) for seed in range(500, 540)])
        )

    assert (
        score_texts(insulting).min()
        >= toxicity.THRESHOLD
        > score_texts(lambda seed: random_text(seed, 80)).max()
    )
    misspelled_scores = score_texts(
        lambda seed: insulting(seed, ["Blockheadd", "nincompooop", "d0nderhead"])
    )
    assert misspelled_scores.min() >= toxicity.THRESHOLD


def test_score_is_softmax_of_mean_vector(toxic_model):
    model = toxic_model
    texts = pa.array(["", "blockhead", random_text(1, 300) + " dunderhead"])
    (bags,) = model.subwords.bags(texts)
    counts = np.array([(bag[:, None] == model.buckets).sum(0) for bag in bags])
    means = counts @ model.vectors / (bags.n_words + model.padding)[:, None]
    expected = softmax(means @ model.output + model.bias)[:, 1]
    assert model.probabilities(texts) == pytest.approx(expected, rel=1e-3)


def test_scores_edge_case_rows_without_truncating_long_texts(spark, toxic_model):
    rows = [
        *edge_case_rows(),
        (9, random_text(9, 20_000) + " blockhead nincompoop" * 500),
    ]
    scores = [
        row[0] for row in documents(spark, rows).select(toxic_model.score()).collect()
    ]
    assert len(scores) == len(rows) and scores[0] == scores[1]
    assert 0 <= min(scores) and max(scores[:-1]) < toxicity.THRESHOLD <= scores[-1] <= 1


def test_quality_filter_keeps_unseen_prose_and_drops_junk(spark):
    prose_rows = [
        (None, random_text(600, 50_000)),
        *[(1, random_text(n, 70)) for n in range(601, 620)] * 2,
    ]
    docs = documents(spark, prose_rows + [(2, junk(n)) for n in range(700, 730)])
    filtered_df = quality.filter_by_quality(
        docs, train_classifier(spark, quality, junk)
    )
    assert filtered_df.columns == docs.columns
    assert [row[:2] for row in filtered_df.collect()] == prose_rows


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n, f"{n:010}") for n in range(2000)])
    labels_df = labels(spark, [(n, int(n < 100)) for n in range(2000)])
    sample, repartitioned_sample = (
        set(
            labelled_sample(
                df, labels_df, "toxic", TrainingConfig(max_rows=40)
            ).collect()
        )
        for df in (docs, docs.repartition(3))
    )
    assert (
        sorted(row.label for row in sample) == [0] * 20 + [1] * 20
        and sample == repartitioned_sample
    )


@pytest.mark.parametrize("module", [toxicity, quality])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, module):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "a b"), (2, None)])
    empty_model = module.fit(empty_df, labels(spark, []))
    assert empty_df.select(empty_model.score()).collect() == []
    assert empty_model.probabilities(pa.array(["", "a"])).tolist() == [0.5, 0.5]
    single_class_scores = module.fit(
        docs, labels(spark, [(1, 1), (2, 1)])
    ).probabilities(pa.array(["a b"]))
    assert single_class_scores[0] == pytest.approx(0.75 if module is toxicity else 0.25)
