"""Source mixing to target weights by entropy balancing, using only DataFrame operations.

Among all sampling rates that give each source its target word count, entropy balancing picks those
closest in relative entropy to sampling every document once. The solution is an exponential tilt,

    rate = min(max_copies, exp(source multiplier * document size)),

and the multipliers minimise a convex dual with one variable per source. Each Newton step is one
aggregation over the distinct (source, size) pairs. The rates are then rounded to copy counts.
Sources are never collected to the driver, so there can be any number of them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
)

from larder.errors import LarderError, SettingError, require_columns
from larder.functions.sql import exprs
from larder.llm.documents import document_key, join_results, word_count
from larder.operators.keyed import join_skewed_lookup
from larder.session import enable_skew_join_optimization
from larder.sources.scratch import materialize

_MAX_NEWTON_STEPS = 100
_BANDS_PER_LOGIT = 256


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus word count, up to ``max_copies`` per document.

    ``length_tilt`` is the exponent on document size in the tilt. At 1, entropy is measured per
    document, so the rates of long documents change most; at 0, it is measured per word, and each
    source has a single rate. Newton's method stops once every source is within the relative
    ``tolerance`` of its target.
    """

    budget: float = 1.5
    max_copies: int = 2
    length_tilt: float = 1.0
    tolerance: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or not 0 <= self.length_tilt <= 1:
            raise SettingError(
                "a mix needs budget >= 0, max_copies >= 1 and length_tilt in [0, 1]"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target``, ``rate`` and ``copies`` to ``docs``.

    ``weights`` has ``source`` and ``weight``. The budget is allocated by weight; each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed. Null is treated
    as its own source. Duplicate weights are summed, and a source without a positive weight is not
    sampled. Each source ends within half a document of its target, and the result is deterministic.
    Texts with no words get zero copies. Rows with the same id, text and source are rounded together
    and get the same number of copies.
    """
    require_columns(docs, ["doc_id", "text", "source"], "the table of documents")
    require_columns(weights, ["source", "weight"], "the table of weights")
    enable_skew_join_optimization(docs.sparkSession)
    join_key = struct(document_key().alias("key"), _origin())
    doc_sizes = docs.select(
        join_key.alias("doc"), _origin(), word_count().alias("size")
    )
    sampling_units = materialize(
        doc_sizes.groupBy("doc", "origin", "size").agg(F.sum("size").alias("words"))
    )
    size_histogram = materialize(
        sampling_units.groupBy("origin", "size").agg(F.sum("words").alias("words"))
    )
    sources = _solve_multipliers(
        size_histogram,
        _compute_source_targets(size_histogram, weights, settings),
        settings,
    )
    doc_rates = join_skewed_lookup(sampling_units, sources, ["origin"]).withColumn(
        "rate", _sampling_rate(settings)
    )
    plan = _round_rates_to_copies(materialize(doc_rates), settings.seed)
    columns = ["doc", "size", "source_size", "target", "rate", "copies"]
    return join_results(docs, plan.select(columns), join_key)


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Explode the ``plan_mix`` result into one row per copy, numbered from 1 in ``copy``."""
    sampled = plan_mix(docs, weights, settings).filter("copies > 0")
    return sampled.withColumn("copy", expr("explode(sequence(1, copies))"))


def _origin() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    size_histogram: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    weight = nanvl(F.sum(col("weight").cast("double")), lit(0.0))
    source_weights = weights.groupBy(_origin()).agg(weight.alias("weight"))
    source_sizes = size_histogram.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").selectExpr(
            "origin",
            "source_size",
            "greatest(weight, 0D) AS weight",
            f"CAST(source_size AS double) * {settings.max_copies} AS room",
        )
    )
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("room")
        remaining_budget = F.sum("source_size") * settings.budget
        remaining_budget -= F.sum(when(is_capped, col("room")).otherwise(0))
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_level,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least("room", col("weight") * level))
        level = next_level


def _length_feature(settings: MixSettings) -> Column:
    return F.pow("size", settings.length_tilt)


def _sampling_rate(settings: MixSettings) -> Column:
    """Return the tilted sampling rate. Zero and capped targets are the infinite-multiplier limits."""
    max_rate = lit(float(settings.max_copies))
    return (
        when(expr("size = 0 OR target = 0"), 0.0)
        .when(expr("target >= room"), max_rate)
        .otherwise(least(max_rate, exp(col("multiplier") * _length_feature(settings))))
    )


def _solve_multipliers(
    size_histogram: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Solve for the ``multiplier`` at which each source's expected word count meets its target.

    The dual's gradient is expected words minus target, and its Hessian is diagonal. The rate cap
    makes the gradient non-smooth, so each multiplier is bracketed and falls back to bisection when a
    Newton step would leave the bracket. Sums use decimals so that they do not depend on task order.
    """
    source_columns = ["origin", "source_size", "room", "target"]
    sources = targets.selectExpr(
        *source_columns,
        "0D AS multiplier",
        "least(ln(try_divide(target, source_size)), 0D) - 1 AS low",
        f"{math.log(settings.max_copies)!r}D AS high",
    )
    expected_words = col("words") * _sampling_rate(settings)
    derivative = when(
        _sampling_rate(settings) < settings.max_copies,
        expected_words * _length_feature(settings),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        moments = (
            join_skewed_lookup(size_histogram, sources, ["origin"])
            .groupBy(sources.columns)
            .agg(
                (_exact_sum(expected_words) - col("target")).alias("gradient"),
                _exact_sum(derivative).alias("hessian"),
            )
        )
        has_converged = F.abs("gradient") <= greatest(
            col("target") * settings.tolerance, lit(1e-3)
        )
        moments = materialize(moments.withColumn("is_met", has_converged))
        if moments.filter("NOT is_met").isEmpty():
            return moments.select(*source_columns, "multiplier")
        bracketed = moments.withColumns(
            {
                "newton": expr("multiplier - try_divide(gradient, hessian)"),
                "low": expr("if(gradient < 0, multiplier, low)"),
                "high": expr("if(gradient > 0, multiplier, high)"),
            }
        )
        update_sql = """CASE WHEN is_met THEN multiplier WHEN newton > low AND newton < high THEN newton
                       ELSE (low + high) / 2 END AS multiplier"""
        sources = bracketed.selectExpr(*source_columns, update_sql, "low", "high")
    raise LarderError(
        f"entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _exact_sum(values: Column) -> Column:
    return F.sum(values.cast("decimal(38,9)")).cast("double")


def _round_rates_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: the integer part of the rate, plus one for a random sample of documents.

    Documents are ranked so that each one's inclusion probability is approximately the fractional
    part of its rate (Pareto sampling; Rosén, 1997), then selected until the source's target is met.
    Cumulative word counts are computed within narrow bands of the sort key and then across bands,
    so that no task sorts more than a thousandth of a source.
    """
    uniform_sql = f"(shiftrightunsigned(xxhash64(doc, {seed}), 12) + 0.5D) / {1 << 52}"
    rate_parts = doc_rates.selectExpr(
        "*", "floor(rate) AS whole", "rate % 1 AS fraction", f"{uniform_sql} AS draw"
    )
    probability_sql = "greatest(fraction, 1e-12)"
    banded = rate_parts.selectExpr(
        "*",
        f"ln(draw / (1 - draw)) - ln({probability_sql} / (1 - {probability_sql})) AS turn",
        "if(fraction > 0, words, 0) AS optional",
    ).withColumn("band", floor(col("turn") * _BANDS_PER_LOGIT))
    band_totals = banded.groupBy("origin", "band").agg(
        *exprs("sum(whole * words) AS certain", "sum(optional) AS optional")
    )
    band_offset_sql = """sum(certain) OVER (PARTITION BY origin)
        + sum(optional) OVER (PARTITION BY origin ORDER BY band) - optional AS taken_before"""
    with_offsets = join_skewed_lookup(
        banded,
        band_totals.selectExpr("origin", "band", band_offset_sql),
        ["origin", "band"],
    )
    running_total_sql = "taken_before + sum(optional) OVER (PARTITION BY origin, band ORDER BY turn, doc)"
    has_extra_copy_sql = (
        f"optional > 0 AND {running_total_sql} - optional / 2 <= target"
    )
    return with_offsets.withColumn(
        "copies", expr(f"CAST(whole + if({has_extra_copy_sql}, 1, 0) AS int)")
    )
