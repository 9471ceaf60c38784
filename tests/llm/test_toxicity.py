"""Tests for toxicity scoring, evaluated on labels not seen in training. The toxic words are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.toxicity import (
    TrainingData,
    drop_toxic,
    minimise_risk,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import generate_text
from tests.support import rows


def generate_toxic_text(seed):
    rng = random.Random(seed)
    stems = ["Grobnik", "zorgl", "flârp"]
    suffixes = ["", "s!", "ish", "er,"]
    return " ".join(rng.choice(stems) + rng.choice(suffixes) for _ in range(3))


@pytest.fixture(scope="module")
def corpus(table):
    """Build a corpus in which every fifth document is toxic."""
    return table(
        (
            n,
            f"{generate_text(n, 30)} {generate_toxic_text(n) if n % 5 == 0 else ''} {generate_text(-n, 20)}",
        )
        for n in range(1500)
    )


@pytest.fixture(scope="module")
def model(corpus):
    """Train on a sample of the corpus, with a quarter of the toxic documents labelled as positives."""
    return train_toxicity(
        corpus,
        corpus.filter("doc_id % 20 = 0"),
        prior=0.2,
        max_confirmed=70,
        max_unlabelled=900,
    )


def test_detects_toxic_documents_when_most_are_unlabelled(corpus, model):
    flagged_ids = {
        doc_id for doc_id, score in rows(score_toxicity(corpus, model)) if score >= 0.5
    }
    assert len(flagged_ids ^ set(range(0, 1500, 5))) <= 6


def test_overfitting_does_not_push_negative_class_risk_below_zero():
    is_positive = np.arange(200) < 10
    indices = np.arange(10)
    weights, bias = minimise_risk(
        TrainingData(indices, indices, np.ones(10), is_positive, ~is_positive),
        10,
        prior=0.3,
    )
    negative_class_risk = (
        np.logaddexp(0, bias) - 0.3 * np.logaddexp(0, weights + bias).mean()
    )
    assert negative_class_risk > -0.01


def test_handles_edge_cases_and_toxicity_at_end_of_long_text(table, model):
    texts = [
        (1, None),
        (2, ""),
        (3, "?! 😀"),
        (None, "fine"),
        (4, generate_toxic_text(1)),
        (4, generate_toxic_text(1)),
    ]
    documents = table([*texts, (5, f"{'harmless ' * 400_000}{generate_toxic_text(2)}")])
    scores = [score for _, score in rows(score_toxicity(documents, model))]
    assert [score >= 0.3 for score in scores] == [False] * 4 + [True] * 3
    assert 0 <= min(scores) and max(scores) <= 1
    filtered_df = drop_toxic(documents, model, 0.3)
    assert (filtered_df.columns, rows(filtered_df.select("doc_id"))) == (
        documents.columns,
        [(None,), (1,), (2,), (3,)],
    )


def test_scores_fall_back_to_prior_without_usable_training_data(table):
    documents = table([(1, None), (1, None), (None, "text"), (2, ""), (3, "text")])
    for positives in (documents, table([(99, "not in the corpus")])):
        scores = score_toxicity(
            documents, train_toxicity(documents, positives, prior=0.1)
        )
        assert [score for _, score in rows(scores)] == pytest.approx([0.1] * 5)


def test_empty_input_returns_no_rows(table):
    assert (
        rows(score_toxicity(table([]), train_toxicity(table([]), table([]), prior=0.0)))
        == []
    )


def test_model_is_independent_of_held_out_labels_and_row_order(corpus):
    labels = corpus.filter("doc_id < 600").selectExpr(
        "doc_id", "int(doc_id % 5 = 0) AS toxic"
    )
    flipped = labels.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    baseline = queries.build_toxicity_model(corpus, labels)
    retrained = queries.build_toxicity_model(corpus.repartition(5), flipped)
    assert (baseline.terms, baseline.weights.tolist(), baseline.bias) == (
        retrained.terms,
        retrained.weights.tolist(),
        retrained.bias,
    )


def test_toxicity_scores_query_meets_f1_threshold_on_sample(
    spark, sample_tables, sample_documents
):
    labels = dict(
        queries.read_corpus_table(spark, sample_tables, "labels")[
            "doc_id", "toxic"
        ].collect()
    )
    scored = rows(queries.toxicity_scores(spark, sample_tables))
    assert [row[:2] for row in scored] == sorted(
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n, _ in sample_documents
    )
    outcomes = [
        (predicted, labels[n])
        for n, is_held_out, _, predicted in scored
        if is_held_out and n in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((1, 0)) + outcomes.count((0, 1)))
        >= 0.7
    )
