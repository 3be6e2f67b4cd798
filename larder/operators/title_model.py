"""Food category classifier trained on the titles of stored contracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.errors import require_non_empty
from larder.functions.labels import keyword_bitmask
from larder.functions.sql import exprs
from larder.operators.keyed import join_skewed_lookup
from larder.sources.scratch import materialize

# Smoothing weight for interpolating each category's word frequencies with those of all titles, so
# that a small category is not heavily penalized for lacking a boilerplate phrase.
_POOLED_SHARE = 0.1

# A word is a run of letters. Skip words that follow a digit (units, such as year or month) or that
# end in 학교 (the buyer's name), since neither describes the goods.
_WORD_PATTERN = r"(?<![\p{L}0-9])\p{L}++(?<!학교)"
_TOKENIZE_EXPR = f"""sort_array(array_distinct(
    regexp_extract_all(lower(coalesce(raw_contract_name, '')), r'{_WORD_PATTERN}', 0)))"""


def suggest_categories(
    cleaned: DataFrame, stored: DataFrame, categories: DataFrame
) -> DataFrame:
    """Suggest a category for each cleaned contract whose title matches no keyword.

    Trains a naive Bayes classifier on the ``stored`` titles. Word counts are held in a table, so
    the vocabulary is not capped, and each distinct word set is scored once. Out-of-vocabulary words
    are ignored; if a title has no known words, its suggestion and confidence are null.
    """
    training_data = materialize(
        with_words(stored.join(categories, "category_id", "left_semi"))
        .filter("size(words) > 0")
        .groupBy("words", "category_id")
        .agg(expr("count(*) AS titles"))
    )
    require_non_empty(training_data, "no stored contract has a title to learn from")
    unmatched = materialize(
        with_words(cleaned.filter(keyword_bitmask("raw_contract_name") == 0)).select(
            "line_no", "raw_contract_name", "category", "words"
        )
    )
    predictions = _classify(unmatched.select("words").distinct(), training_data)
    suggestions = join_skewed_lookup(unmatched, predictions, ["words"], "left")
    return suggestions.join(categories, "category_id", "left").selectExpr(
        "line_no",
        "raw_contract_name",
        "category AS default_category",
        "category_id AS suggested_category_id",
        "category_name AS suggested_category",
        "confidence",
        "category_name != category AS differs_from_default",
    )


def with_words(contracts: DataFrame) -> DataFrame:
    """Tokenize each contract title into a sorted array of distinct ``words``."""
    return contracts.selectExpr("*", f"{_TOKENIZE_EXPR} AS words")


def _classify(word_sets: DataFrame, training_data: DataFrame) -> DataFrame:
    """Return the most likely category for each word set, with its posterior probability.

    The posterior is normalized over the categories that contain at least one of the words.
    """
    occurrences = training_data.selectExpr(
        "explode(words) AS word", "category_id", "titles"
    )
    word_counts = materialize(
        occurrences.groupBy("word", "category_id").agg(expr("sum(titles) AS uses"))
    )
    pooled_counts = word_counts.groupBy("word").agg(expr("sum(uses) AS pooled_uses"))
    category_totals = training_data.groupBy("category_id").agg(
        *exprs("sum(titles) AS titles", "sum(titles * size(words)) AS category_uses")
    )
    (total_word_count,) = word_counts.selectExpr("sum(uses)").first()
    lift = f"uses / category_uses * {total_word_count} / pooled_uses"
    word_gains = (
        word_counts.join(pooled_counts, "word")
        .join(category_totals, "category_id")
        .selectExpr(
            "word",
            "category_id",
            "titles",
            f"log1p({1 / _POOLED_SHARE - 1}D * {lift}) AS gain",
        )
    )
    matches = join_skewed_lookup(
        word_sets.selectExpr("words", "explode(words) AS word"), word_gains, ["word"]
    )
    scored = matches.groupBy("words", "category_id", "titles").agg(
        expr("sum(gain) AS gain")
    )
    score = "ln(titles) + gain"
    odds = scored.selectExpr(
        "*", f"exp({score} - max({score}) OVER (PARTITION BY words)) AS odds"
    )
    return odds.groupBy("words").agg(
        *exprs(
            "min(if(odds = 1, category_id, NULL)) AS category_id",
            "1 / sum(odds) AS confidence",
        )
    )
