"""An interpretable quality classifier: a small set of weighted rules over text statistics.

The rules are fitted on a bounded sample and compiled into column expressions, so scoring needs no Python UDF or
shuffle, and computes only the statistics that the rules use.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.llm.rule_fit import Rule, fit_rules
from learngain.llm.words import WORD_PATTERN, text_or_empty


@dataclass(frozen=True)
class QualitySettings:
    """Rules are extracted from ``n_trees`` trees of ``depth`` levels; a larger ``penalty`` keeps fewer rules.

    Training uses at most ``sample_size`` labelled documents. Only this sample is broadcast or collected.
    """

    sample_size: int = 20_000
    n_trees: int = 60
    depth: int = 3
    penalty: float = 0.04

    def __post_init__(self) -> None:
        if min(self.sample_size, self.n_trees, self.depth, self.penalty) <= 0:
            raise ValueError("All settings of the quality classifier must be positive.")


def text_statistics() -> dict[str, Column]:
    """Return expressions for language-independent statistics of the full ``text``. Values are never null."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.array_remove(F.split(text, "\n"), "")
    n_characters = F.length(text)
    n_words = F.size(words)
    n_lines = F.size(lines)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    return {
        "n_words": n_words.cast("double"),
        "characters_per_word": safe_divide(n_characters, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        # Use Herdan's C (log type-token ratio), because the plain ratio decreases with text length.
        "word_variety": F.log1p(F.size(F.array_distinct(words)))
        / F.log1p(F.greatest(n_words, F.lit(1))),
        "distinct_line_share": safe_divide(F.size(F.array_distinct(lines)), n_lines),
        "short_word_share": safe_divide(count_matches(r"\s\p{L}{1,3}(?=\s)"), n_words),
        "capital_share": safe_divide(count_matches(r"\p{Lu}"), n_characters),
        "digit_share": safe_divide(count_matches(r"\p{N}"), n_characters),
        "symbols_per_word": safe_divide(
            count_matches(r"[\p{S}#%&*@\\_{}\[\]]"), n_words
        ),
        "exclamations_per_word": safe_divide(count_matches("[!?]"), n_words),
        "pauses_per_word": safe_divide(count_matches("[.,;:]"), n_words),
    }


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble in which each matching rule adds to the log-odds of good quality. Printing it lists the rules."""

    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return "\n".join(
            f"{weight:+.3f} if {' and '.join(map(str, rule)) or 'true'}"
            for rule, weight in sorted_rules
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, replacing any existing column of that name.

        The score depends only on the full text, so ids may be null or duplicated. Null text is scored as an empty
        string and also gets a value between 0 and 1. Empty input returns an empty result.
        """
        return self._scored(documents.drop("score")).select("row.*", "score")

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, with exactly the input columns."""
        return (
            self._scored(documents).filter(F.col("score") >= threshold).select("row.*")
        )

    def _scored(self, documents: DataFrame) -> DataFrame:
        feature_names = sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )
        terms = [
            F.when(_compile_rule(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(0.0))))
        return _add_text_statistics(documents, feature_names).select(
            "row", probability.alias("score")
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1 for a subset of documents.

    Sampling is hash-based, so the model does not depend on row order or partitioning. Labels with a null id, any
    other quality value or no matching document are ignored. Duplicate rows count once, and conflicting labels both
    count. With a single class or no labels, every text scores the smoothed fraction of positive labels.
    """
    valid_labels = labels.selectExpr("doc_id", "double(quality) AS quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = valid_labels.distinct().join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(
        settings.sample_size
    )
    feature_names = list(text_statistics())
    examples = _add_text_statistics(
        documents.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        feature_names,
    )
    examples = examples.select("row.doc_id", "row.quality", *feature_names).distinct()
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns))
        .limit(settings.sample_size)
        .toArrow()
    )
    weights = fit_rules(
        {name: sample[name].to_numpy() for name in feature_names},
        sample["quality"].to_numpy(),
        settings.n_trees,
        settings.depth,
        settings.penalty * sqrt(len(sample)),
    )
    return QualityModel(weights)


def _add_text_statistics(
    documents: DataFrame, feature_names: Iterable[str]
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside the requested statistics.

    A generator emits the statistics, since Spark would otherwise inline their expressions into every rule of a filter.
    It must be an outer generator, or Spark infers a filter that recomputes them all at the scan.
    """
    statistics = text_statistics()
    features = F.struct(
        F.lit(True), *[statistics[name].alias(name) for name in feature_names]
    )
    packed = documents.select(
        F.struct("*").alias("row"), F.array(features).alias("measures")
    )
    return packed.select("row", F.inline_outer("measures"))


def _compile_rule(rule: Rule) -> Column:
    predicates = [
        F.col(name) > threshold if above else F.col(name) <= threshold
        for name, above, threshold in rule
    ]
    return reduce(operator.and_, predicates, F.lit(True))
