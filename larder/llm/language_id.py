"""Language identification with unigram models over a fixed, public subword vocabulary.

Each language has its own distribution over subword pieces. A text's likelihood is the sum over all
of its segmentations, computed with the forward algorithm. Pieces never cross word boundaries, so
the sum factorises over words and each distinct word in a batch is scored once. The probabilities
are learnt by expectation maximisation (EM) over the word counts of all labelled texts; the
vocabulary itself is never changed.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from larder.errors import SettingError, require_columns
from larder.llm.documents import text_or_empty, with_struct_fields
from larder.llm.piece_lattice import SegmentationLattice, PieceTrie, read_pieces
from larder.llm.words import EncodedWords, slice_by_bytes, split_words
from larder.sources.scratch import materialize

UNDETERMINED = "und"

_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Approximate number of values per lattice: input bytes times the number of languages.
_LATTICE_CELLS = 1 << 20

# Interpolation weights for smoothing each language with the mean and uniform distributions.
_POOLED_WEIGHT = 0.05
_UNIFORM_WEIGHT = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """The sorted languages, their log priors, and the per-language piece log-probabilities."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return P(language | text) as an array of shape (texts, languages)."""
        words = _split_lowercase_words(texts)
        word_log_likelihoods = np.empty(
            (len(self.languages), len(words.distinct)), np.float32
        )
        for chunk in slice_by_bytes(
            words.distinct, _LATTICE_CELLS // len(self.languages)
        ):
            lattice = SegmentationLattice(self.trie, words.distinct[chunk])
            word_log_likelihoods[:, chunk] = lattice.log_likelihoods(
                self.log_probabilities
            ).T
        text_log_likelihoods = [
            words.sum_per_text(row[words.codes].astype(float))
            for row in word_log_likelihoods
        ]
        log_joint = np.column_stack(text_log_likelihoods) + self.log_priors
        relative_probs = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return relative_probs / relative_probs.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the ``text`` of every row in ``labelled_docs`` with a non-null ``lang``.

    ``vocabulary_path`` is a byte-level rank file and defaults to the multilingual one in
    ``TOKENIZER_DIR``. The model holds one value per piece and language and is sent to every task,
    so exceeding ``max_languages`` raises ``SettingError``. Rows are not deduplicated.
    """
    require_columns(labelled_docs, ["text", "lang"], "the table of labelled texts")
    trie = PieceTrie.of(read_pieces(vocabulary_path or _default_vocabulary_path()))
    examples = labelled_docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    doc_counts = dict(
        sorted(examples.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise SettingError(
            f"the labels name more than max_languages={max_languages} languages"
        )
    languages = tuple(doc_counts)

    partial_counts = examples.mapInArrow(
        _count_words, "lang string, word string, repeats long"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("repeats").alias("repeats"))
    )
    log_probabilities = np.full(
        (trie.size, len(languages)), -np.log(trie.size), np.float32
    )
    for _ in range(iterations if languages else 0):
        log_probabilities = _smooth_counts(
            _compute_expected_counts(word_counts, trie, languages, log_probabilities)
        )
    return LanguageModel(
        trie, languages, np.log(list(doc_counts.values())), log_probabilities
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of ``text`` to ``docs`` as ``lang_pred``, with its ``score``.

    The score is the posterior probability. The result is ``und`` with score 0 if the text is null or
    has no letters, or if the model has no languages. Ties go to the language that sorts first.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if model.languages and has_letters.any():
            valid_texts = texts.filter(has_letters)
            posteriors = np.vstack(
                [
                    model.posteriors(valid_texts[chunk])
                    for chunk in slice_by_bytes(valid_texts)
                ]
            )
            predictions[has_letters] = np.array(model.languages, object)[
                posteriors.argmax(axis=1)
            ]
            scores[has_letters] = posteriors.max(axis=1)
        columns = [pa.array(predictions, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return with_struct_fields(docs, predict_language(make_valid_utf8(text_or_empty())))


def _default_vocabulary_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingError(
            "give a vocabulary file, or name its folder in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)


def _split_lowercase_words(texts: pa.Array) -> EncodedWords:
    return split_words(pc.utf8_lower(texts))


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        for chunk in slice_by_bytes(batch["text"]):
            words = _split_lowercase_words(batch["text"][chunk])
            word_counts = np.bincount(words.codes, minlength=len(words.distinct))
            columns = [
                pa.repeat(language, len(word_counts)),
                words.distinct,
                word_counts,
            ]
            yield pa.record_batch(columns, ["lang", "word", "repeats"])


def _compute_expected_counts(
    word_counts: DataFrame,
    trie: PieceTrie,
    languages: tuple[str, ...],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """E-step: compute the expected count of each piece per language, aggregated in Spark."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(log_probabilities.shape)
        for language, batch in _group_by_language(batches):
            language_index = languages.index(language)
            for chunk in slice_by_bytes(batch["word"], _LATTICE_CELLS):
                partition_counts[:, language_index] += SegmentationLattice(
                    trie, batch["word"][chunk]
                ).expected_counts(
                    log_probabilities[:, language_index],
                    batch["repeats"][chunk].to_numpy(),
                )
        nonzero_indices = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            [nonzero_indices, partition_counts.flat[nonzero_indices]], ["cell", "uses"]
        )

    partial_sums = word_counts.mapInArrow(
        compute_partition_counts, "cell long, uses double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(log_probabilities.shape)
    counts.flat[sums["cell"].to_numpy()] = sums["uses"].to_numpy()
    return counts


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """M-step: convert expected counts to smoothed log-probabilities.

    Interpolating with the pooled distribution bounds the penalty for a piece from another language.
    """
    counts = counts + np.finfo(float).eps
    piece_probs = counts / counts.sum(axis=0)
    smoothed_probs = (
        1 - _POOLED_WEIGHT - _UNIFORM_WEIGHT
    ) * piece_probs + _UNIFORM_WEIGHT / len(piece_probs)
    return np.log(
        smoothed_probs + _POOLED_WEIGHT * piece_probs.mean(axis=1, keepdims=True)
    ).astype(np.float32)
