"""Tests for Kneser-Ney toxicity models and scoring. The "insults" are harmless placeholders."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries
from larder.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

VOCABULARY = 60
WORD_SUFFIXES = [first + last for first in "aeiou" for last in "klmnprst"]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


def text(rng, insult=None):
    """Generate text with "go" and "away" equally frequent in both classes, adjacent only if toxic."""
    inserts = [insult] * 3 if insult else []
    inserts += [] if insult == "go away" else ["go", "away"] * 3
    return " ".join(
        f"{generate_text(rng, 12, VOCABULARY)} {insert}" for insert in inserts
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(9)
    insults = [
        *["grawlix"] * 30,
        *["go away"] * 30,
        *(f"blar{suffix}" for suffix in WORD_SUFFIXES[1:]),
    ]
    return [
        (text(rng, insult), int(bool(insult))) for insult in [*insults, *[None] * 300]
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    docs_df = documents(
        spark, [(n, doc_text) for n, (doc_text, _) in enumerate(training)] * 2
    )
    labels = [
        *((n, toxic) for n, (_, toxic) in enumerate(training)),
        (0, 0),
        (None, 1),
        (150, None),
    ]
    return fit_toxicity(docs_df, make_labels_df(spark, labels))


def test_detects_toxic_words_phrases_and_unseen_inflections(spark, model):
    rng = random.Random(10)
    insults = [None, "GRAWLIX!", "go away", f"blar{WORD_SUFFIXES[0]}"] * 10
    docs_df = documents(
        spark, [(n, text(rng, insult)) for n, insult in enumerate(insults)]
    )
    assert set(collect_multiset(drop_toxic(docs_df, model), "doc_id")) == {
        (n,) for n in range(0, 40, 4)
    }


def test_model_probabilities_sum_to_one(model):
    tables = model.models
    word_probs = np.vstack(
        [tables.known_words.values, tables.other_words_by_stem.values]
    )
    assert word_probs.sum(axis=0) == pytest.approx([1, 1])
    assert tables.own.values.sum(axis=0) == pytest.approx(
        (1 - tables.backoff.values).sum(axis=0)
    )
    assert tables.own.values.any() and (tables.backoff.values > 0).all()


def test_log_likelihood_ratio_is_normalized_by_word_count(model):
    doc_text = text(random.Random(11), "grawlix") + " w1 "
    single_ratio, repeated_ratio = np.diff(
        model.models.mean_log_likelihoods(pa.array([doc_text, doc_text * 100]))
    ).ravel()
    assert single_ratio > 0 and repeated_ratio == pytest.approx(single_ratio, rel=0.15)


def test_scores_all_edge_case_rows_using_text_only(spark, model):
    actual = collect_multiset(
        score_toxicity(documents(spark, make_edge_case_rows()), model),
        "text",
        "score",
        "predicted",
    )
    assert Counter(doc_text for doc_text, *_ in actual.elements()) == Counter(
        row[1] for row in make_edge_case_rows()
    )
    assert (
        len({(doc_text or "", score) for doc_text, score, _ in actual})
        == len(actual) - 1
    )
    assert all(0 <= score < 0.7 and predicted == 0 for _, score, predicted in actual)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "given", [[], [(9001, 1), (9006, 1), (9007, 1), (2**63 - 1, 1)]]
)
def test_scores_are_zero_when_a_training_class_is_missing(spark, given):
    docs_df = documents(spark, make_edge_case_rows())
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, given))
    )
    assert collect_multiset(scored_df, "score") == {(0.0,): len(make_edge_case_rows())}


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = documents(
        spark, [(n, f"w{n:03} " * (3 + 3 * (n % 2))) for n in range(200)]
    )
    labels_df = make_labels_df(spark, ((n, n % 2) for n in range(200)))
    fitted_model = fit_toxicity(
        docs_df, labels_df, max_class_rows=15, max_class_bytes=300
    )
    # One stem per sampled text (fifteen of 15 bytes, ten of 30 bytes), plus the boundary token.
    assert len(fitted_model.models.other_words_by_stem.keys) == 26


def test_classifies_held_out_sample_documents(spark, larger_sample_dir):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, larger_sample_dir).filter("held_out")
    confusion_matrix = collect_multiset(
        scored_df.join(labels_df, "doc_id").drop("score"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )
