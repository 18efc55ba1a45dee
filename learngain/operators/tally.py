"""The question tally: pre-aggregated additive counts used by all question, topic and poll metrics.

Millions of responses share each question text. Aggregating first means that keyword matching runs once
per question and test rather than once per response, and that one scan serves many metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.operators.responses import classify_topic, is_agreement
from learngain.schemas import POST, PRE
from learngain.settings import DEFAULTS, Settings

COUNT_COLUMNS = (
    "n_responses",
    "n_answers",
    "n_correct",
    "n_ratings",
    "rating_sum",
    "n_agree",
)


def count_responses(
    responses: DataFrame, *keys: Column | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count responses, knowledge answers, correct answers, ratings and agreements, and sum the ratings, per key."""
    return responses.groupBy(*keys).agg(
        F.expr("count(*) AS n_responses"),
        F.expr("count(is_correct) AS n_answers"),
        F.expr("count_if(is_correct) AS n_correct"),
        F.expr("count(likert_score) AS n_ratings"),
        F.expr("sum(likert_score) AS rating_sum"),
        F.count_if(is_agreement(settings)).alias("n_agree"),
    )


def question_tally(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the ``tally`` table used by other operators: counts and topic per session, timepoint and question.

    Responses without a question are counted under a null question.
    """
    counts = count_responses(
        responses, "session", "timepoint", "question", settings=settings
    )
    return classify_topic(counts, settings)


def sum_counts(tally: DataFrame, *keys: str) -> DataFrame:
    """Sum the count columns per key, or into a single row if no keys are given."""
    return tally.groupBy(*keys).agg(
        *[F.expr(f"sum({column}) AS {column}") for column in COUNT_COLUMNS]
    )


def pivot_counts_by_timepoint(tally: DataFrame, *keys: str) -> DataFrame:
    """Sum the counts per key into ``<count>_pre`` and ``<count>_post``, with nulls for a missing timepoint."""
    sums = [
        F.expr(
            f"sum({column}) FILTER (WHERE timepoint = '{timepoint}') AS {column}_{timepoint}"
        )
        for column in COUNT_COLUMNS
        for timepoint in (PRE, POST)
    ]
    return tally.groupBy(*keys).agg(*sums)


def poll_questions(tally: DataFrame) -> DataFrame:
    """Return the poll questions, defined as those where more than half of the responses are ratings."""
    return (
        sum_counts(tally, "question")
        .filter("question IS NOT NULL AND 2 * n_ratings > n_responses")
        .select("question")
    )
