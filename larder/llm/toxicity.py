"""Toxicity scoring by the per-word log-likelihood ratio of toxic and non-toxic language models.

The models are in ``larder.llm.kneser_ney``. Spark counts their bigrams over a bounded sample of the
labelled documents, which also bounds the tables that are sent to the tasks. A logistic curve,
fitted on cross-validated ratios, turns the ratio into a score. Scoring is one pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, make_valid_utf8

from larder.errors import require_columns
from larder.functions.sql import exprs
from larder.llm.documents import select_keyed_texts, text_or_empty, with_struct_fields
from larder.llm.kneser_ney import (
    MIN_DISCRIMINATIVE_COUNT,
    RARE_TOKEN,
    ClassModels,
    extract_distinct_bigrams,
)
from larder.llm.words import slice_by_bytes
from larder.operators.keyed import join_skewed_lookup
from larder.operators.tally import union_by_name
from larder.sources.scratch import materialize

THRESHOLD = 0.7

_NUM_FOLDS = 3
_CLASSES = (0, 1)
_SLICE_BYTES = 2 << 20

# Ratios beyond this many nats per word are compressed so that short texts cannot dominate the fit.
_RATIO_SCALE = 0.02
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and the calibration curve from their log-likelihood ratio to a score."""

    models: ClassModels
    slope: float = 0.0
    intercept: float = -np.inf

    def assess(self, text: Column) -> Column:
        """Return a struct of the ``score`` (0 to 1) and both per-word log-likelihoods."""

        @arrow_udf(
            "score double, ordinary_log_likelihood double, toxic_log_likelihood double"
        )
        def score_texts(texts: pa.Array) -> pa.Array:
            slices = slice_by_bytes(texts, _SLICE_BYTES)
            log_likelihoods = [
                self.models.mean_log_likelihoods(texts[row_slice])
                for row_slice in slices
            ]
            non_toxic, toxic = np.vstack(log_likelihoods).T
            score = _logistic(
                self.slope * _arcsinh_transform(toxic - non_toxic) + self.intercept
            )
            names = ["score", "ordinary_log_likelihood", "toxic_log_likelihood"]
            return pa.StructArray.from_arrays([score, non_toxic, toxic], names)

        return score_texts(make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_class_rows: int = 20_000,
    max_class_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train on the ``docs`` that have a label in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses a deterministic sample of whole, distinct texts per class, within the row and byte limits.
    A text with conflicting labels is treated as toxic. Null ids and null labels are ignored. If
    either class has no examples, the model scores every text 0.
    """
    sample = materialize(
        _sample_labelled_docs(docs, labels, max_class_rows, max_class_bytes)
    )
    counts = materialize(_count_bigrams(sample))
    held_out = [
        _compute_held_out_ratios(sample, counts, fold) for fold in range(_NUM_FOLDS)
    ]
    models = _estimate_class_models(counts, range(_NUM_FOLDS))
    ratios = pa.concat_tables(held_out).sort_by(
        [("ratio", "ascending"), ("toxic", "ascending")]
    )
    targets = ratios["toxic"].to_numpy()
    if len(set(targets)) < len(_CLASSES):
        return ToxicityModel(models)
    return ToxicityModel(
        models,
        *_fit_calibration_curve(
            _arcsinh_transform(ratios["ratio"].to_numpy()), targets
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the ``model.assess`` fields and ``predicted`` (1 if score >= ``threshold``) to ``docs``.

    The score depends only on the text. Null or empty text is scored as an immediate end of text.
    """
    scored = with_struct_fields(docs, model.assess(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.assess(text_or_empty())["score"] < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``text``, ``toxic`` and ``fold`` by key, so that only sampled texts are shuffled."""
    require_columns(labels, ["doc_id", "toxic"], "the table of labels")
    texts = select_keyed_texts(docs)
    typed_labels = labels.selectExpr(
        "CAST(doc_id AS long) AS id", "CAST(toxic AS int) AS toxic"
    )
    labels_by_id = (
        typed_labels.filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_sizes = texts.selectExpr("doc.*", "octet_length(text) AS bytes").filter(
        col("bytes") <= max_bytes
    )
    by_variant = join_skewed_lookup(doc_sizes, labels_by_id, ["id"]).groupBy("variant")
    labelled = materialize(
        by_variant.agg(
            *exprs("min(id) AS id", "max(toxic) AS toxic", "max(bytes) AS bytes")
        )
    )
    candidates = union_by_name(
        labelled.filter(f"toxic = {c}").orderBy("variant").limit(max_rows)
        for c in _CLASSES
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("variant")
    )
    within_budget = candidates.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )
    sampled_keys = within_budget.selectExpr("struct(id, variant) AS doc", "toxic")
    sample = texts.join(broadcast(sampled_keys), "doc")
    return sample.selectExpr(
        "text", "toxic", f"pmod(doc.variant, {_NUM_FOLDS}) AS fold"
    ).distinct()


def _count_bigrams(sample: DataFrame) -> DataFrame:
    """Count each bigram per class c and fold f, in columns named ``count_c_f``."""
    bigrams = sample.mapInArrow(
        _extract_bigram_batches, "context long, word long, toxic int, fold long"
    )
    count_exprs = (
        f"count_if(toxic = {c} AND fold = {fold}) AS count_{c}_{fold}"
        for c in _CLASSES
        for fold in range(_NUM_FOLDS)
    )
    return bigrams.groupBy("context", "word").agg(*exprs(*count_exprs))


def _extract_bigram_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            context, word, row_indices = extract_distinct_bigrams(
                batch["text"][row_slice]
            )
            metadata = batch[row_slice].select(["toxic", "fold"]).take(row_indices)
            names = ["context", "word", *metadata.schema.names]
            yield pa.record_batch([context, word, *metadata.columns], names)


def _estimate_class_models(counts: DataFrame, folds: Sequence[int]) -> ClassModels:
    sum_exprs = (
        " + ".join(f"count_{c}_{fold}" for fold in folds) + f" AS count_{c}"
        for c in _CLASSES
    )
    bigrams = counts.selectExpr("context", "word", *sum_exprs).filter(
        "count_0 + count_1 > 0"
    )
    count_columns = ("count_0", "count_1", "contexts_0", "contexts_1")
    totals = [F.sum(name).alias(name) for name in count_columns]
    word_counts = bigrams.selectExpr(f"""stack(2, context, count_0, count_1, 0L, 0L,
                     word, 0L, 0L, least(count_0, 1), least(count_1, 1))
            AS (word, {", ".join(count_columns)})""")
    is_rare = f"greatest(count_0 + count_1, contexts_0 + contexts_1) < {MIN_DISCRIMINATIVE_COUNT}"
    vocab_key = expr(f"if({is_rare}, word | {RARE_TOKEN}, word) AS word")
    vocabulary = (
        word_counts.groupBy("word").agg(*totals).groupBy(vocab_key).agg(*totals)
    )
    frequent_bigrams = bigrams.filter(f"count_1 >= {MIN_DISCRIMINATIVE_COUNT}")
    tables = (df.toArrow().sort_by("word") for df in (vocabulary, frequent_bigrams))
    return ClassModels.estimate(*tables)


def _compute_held_out_ratios(
    sample: DataFrame, counts: DataFrame, fold: int
) -> pa.Table:
    """Return the label and log-likelihood ratio per text in ``fold``, training on other folds."""
    model = ToxicityModel(
        _estimate_class_models(
            counts, [other for other in range(_NUM_FOLDS) if other != fold]
        )
    )
    scored = with_struct_fields(
        sample.filter(f"fold = {fold}"), model.assess(col("text"))
    )
    ratio = "toxic_log_likelihood - ordinary_log_likelihood AS ratio"
    return scored.selectExpr("toxic", ratio).toArrow()


def _fit_calibration_curve(
    ratios: np.ndarray, targets: np.ndarray
) -> tuple[float, float]:
    """Fit a ridge logistic regression and return its slope and intercept.

    The returned slope is always positive, so a higher ratio never lowers the score.
    """
    features = np.column_stack([ratios, np.ones(len(ratios))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = _logistic(features @ weights)
        gradient = features.T @ (probs - targets) + _RIDGE_PENALTY * weights
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    if weights[0] <= 0:
        return 1.0, float(np.log(targets.mean() / (1 - targets.mean())))
    return float(weights[0]), float(weights[1])


def _arcsinh_transform(ratios: np.ndarray) -> np.ndarray:
    return np.arcsinh(ratios / _RATIO_SCALE)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
