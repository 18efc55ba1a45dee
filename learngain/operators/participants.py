"""Participant profiles: scores, mean ratings and free-text answers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.functions.numbers import correlation
from learngain.functions.text import contains_any
from learngain.operators.grouping import (
    Measures,
    first_non_null,
    per_attempt,
    per_enrolment,
)
from learngain.operators.scores import score_measures
from learngain.schemas import ATTEMPT_KEY, ENROLMENT_KEY, POST, PRE
from learngain.settings import DEFAULTS, Settings

PROFILE_TEXT_COLUMNS = ("intended_application", "open_text")


def _add_construct_ratings(responses: DataFrame, settings: Settings) -> DataFrame:
    """Add ``<construct>_rating``: the response's rating if its question belongs to the construct."""
    statement = F.col("rated_statement")
    rating = F.col("likert_score")
    return responses.withColumn(
        "rated_statement", F.when(rating.isNotNull(), F.lower("question"))
    ).withColumns(
        {
            f"{name}_rating": F.when(contains_any(statement, keywords), rating)
            for name, keywords in settings.constructs
        }
    )


def _mean_rating(construct: str, condition: Column) -> Column:
    return F.avg(F.when(condition, F.col(f"{construct}_rating")))


def _build_profiles(
    responses: DataFrame,
    aggregate: Callable[[DataFrame, Measures], DataFrame],
    join_keys: Sequence[str],
    settings: Settings,
) -> DataFrame:
    def build_numeric_measures(condition: Column) -> dict[str, Column]:
        return {
            **score_measures(condition),
            **{name: _mean_rating(name, condition) for name, _ in settings.constructs},
        }

    def build_text_measures(condition: Column) -> dict[str, Column]:
        return {
            name: first_non_null(F.when(condition, F.col(name)))
            for name in PROFILE_TEXT_COLUMNS
        }

    # String aggregates force a sort-based aggregation, so aggregate the few rows with free text separately.
    # Both results are already partitioned by the join keys, so the join adds no shuffle.
    text_responses = responses.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in PROFILE_TEXT_COLUMNS)
    )
    responses_with_ratings = _add_construct_ratings(responses, settings)
    return aggregate(responses_with_ratings, build_numeric_measures).join(
        aggregate(text_responses, build_text_measures).hint("merge"),
        list(join_keys),
        "left",
    )


def participant_profile(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each attempt's final score, mean rating per construct and first answer in each free-text column."""
    return _build_profiles(responses, per_attempt, ATTEMPT_KEY, settings).select(
        *ATTEMPT_KEY, *_get_profile_measures(settings)
    )


def enrolment_profiles(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all score measures, mean ratings and free-text answers per enrolment in one pass.

    All four player-level reports can be derived from this table.
    """
    return _build_profiles(responses, per_enrolment, ENROLMENT_KEY, settings)


def participant_wide(profiles: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select the :func:`participant_profile` measures from :func:`enrolment_profiles`, pivoted by timepoint."""
    pivoted_columns = [
        f"{measure}_{timepoint}"
        for measure in _get_profile_measures(settings)
        for timepoint in (POST, PRE)
    ]
    return profiles.select(*ENROLMENT_KEY, *pivoted_columns)


def _get_profile_measures(settings: Settings) -> list[str]:
    return [
        "final_score",
        *[construct.name for construct in settings.constructs],
        *PROFILE_TEXT_COLUMNS,
    ]


def confidence_versus_knowledge(
    responses: DataFrame,
    settings: Settings = DEFAULTS,
    construct: str = "confidence",
    confidence_threshold: float = 3,
) -> DataFrame:
    """Correlate confidence with percent correct per test, and count overconfident and underconfident attempts."""

    def build_measures(condition: Column) -> dict[str, Column]:
        return {
            "confidence": _mean_rating(construct, condition),
            "pct_correct": score_measures(condition)["pct_correct"],
        }

    is_confident = F.col("confidence") >= confidence_threshold
    is_proficient = F.col("pct_correct") >= settings.proficiency_pct
    return (
        per_attempt(_add_construct_ratings(responses, settings), build_measures)
        .dropna(subset=["confidence", "pct_correct"])
        .groupBy("session", "timepoint")
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.count_if(is_confident & ~is_proficient).alias("n_overconfident"),
            F.count_if(~is_confident & is_proficient).alias("n_underconfident"),
            correlation("confidence", "pct_correct").alias("correlation"),
        )
    )
