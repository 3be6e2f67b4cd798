"""Tests for the segmentation lattice against brute force, and for language ID on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from larder.errors import SettingError
from larder.llm import queries
from larder.llm.language_id import fit_language_model, identify_language
from larder.llm.piece_lattice import SegmentationLattice, PieceTrie
from tests.llm.corpus import collect_multiset, documents, make_edge_case_rows

PIECES = [b" a", b"ab", b"aba", b"ba", b" abab", "é".encode(), b"bbbb"]
WORDS = ["a", "abab", "bbbbb", "ababaé", "x"]

SENTENCES = [
    ("the children eat their lunch at school", "en"),
    ("die Kinder essen in der Schule zu Mittag", "de"),
    ("아이들은 학교에서 점심을 먹는다", "ko"),
    (None, "en"),
    ("nobody labelled this", None),
]


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(
        [*(bytes([byte]) for byte in range(256)), *PIECES]
    ):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def test_forward_backward_sums_over_all_segmentations():
    trie = PieceTrie.of(PIECES)
    probs = np.random.default_rng(0).dirichlet(np.ones(trie.size), size=2).T
    word_counts = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    piece_counts = np.zeros(trie.size)
    for word, count in zip(WORDS, word_counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                piece_counts, path, count * probs[path, 0].prod() / likelihoods[-1][0]
            )

    lattice = SegmentationLattice(trie, pa.array(["skipped", *WORDS])[1:])
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), word_counts) == pytest.approx(
        piece_counts
    )


def test_likelihood_includes_every_byte_of_long_word():
    trie = PieceTrie.of([])
    lattice = SegmentationLattice(trie, pa.array(["x" * 100_000, "y"]))
    assert lattice.log_likelihoods(np.full((trie.size, 1), -1.0)).ravel().tolist() == [
        -100_001,
        -2,
    ]


def test_classifies_unseen_sentences_and_edge_case_rows(spark):
    model = fit_language_model(make_labelled_df(spark, SENTENCES))
    texts = [
        "THE school",
        "der Kinder",
        "점심은 학교",
        "12 + 34 = ?",
        "the " * 5 + "die " * 300_000,
    ]
    docs_df = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    actual = collect_multiset(
        identify_language(docs_df, model), "doc_id", "lang_pred", "score"
    )
    languages = {doc_id: language for doc_id, language, _ in actual}
    assert [languages[n] for n in range(5)] == ["en", "de", "ko", "und", "de"]
    assert {languages[n] for n in (9001, 9002, 9003)} == {"und"} and languages[
        9006
    ] != "und"
    assert actual.total() == docs_df.count()
    assert all(
        score == 0 if lang == "und" else 1 / 3 <= score <= 1
        for _, lang, score in actual
    )
    assert identify_language(documents(spark, []), model).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    predictions_df = identify_language(
        documents(spark, make_edge_case_rows()),
        fit_language_model(make_labelled_df(spark, [])),
    )
    assert set(collect_multiset(predictions_df, "lang_pred", "score")) == {("und", 0.0)}


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(SettingError, match="max_languages"):
        fit_language_model(make_labelled_df(spark, SENTENCES), max_languages=2)


def test_accuracy_on_held_out_sample_documents(spark, larger_sample_dir):
    docs_df = queries.read_table(spark, larger_sample_dir, "documents")
    held_out_df = queries.language_predictions(spark, larger_sample_dir).filter(
        "held_out"
    )
    assert (
        held_out_df.join(docs_df, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.96
    )
