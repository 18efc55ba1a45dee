"""Topic and question accuracy metrics, computed from the question tally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.ranking import number_few, get_top_n_rows
from learngain.functions.numbers import percent, round2, rounded_percent
from learngain.operators.tally import (
    pivot_counts_by_timepoint,
    poll_questions,
    sum_counts,
)
from learngain.settings import DEFAULTS, Settings


def topic_accuracy(tally: DataFrame) -> DataFrame:
    """Return the percent correct per timepoint and topic. Topics with only ratings are kept, with a null percentage."""
    return sum_counts(tally, "timepoint", "topic").select(
        "timepoint",
        "topic",
        "n_answers",
        "n_correct",
        rounded_percent("n_correct", "n_answers").alias("pct_correct"),
    )


def compute_topic_improvement(tally: DataFrame) -> DataFrame:
    """Return the pre-to-post change in rounded percent correct for each topic present at both timepoints."""
    return (
        pivot_counts_by_timepoint(tally, "topic")
        .filter("n_responses_pre > 0 AND n_responses_post > 0")
        .select("topic", *pre_post_accuracy_columns())
        .withColumn(
            "improvement", round2(F.expr("pct_correct_after - pct_correct_before"))
        )
    )


def pre_post_accuracy_columns() -> list[Column]:
    """Build ``pct_correct_before`` and ``pct_correct_after`` from counts pivoted by timepoint."""
    return [
        rounded_percent("n_correct_pre", "n_answers_pre").alias("pct_correct_before"),
        rounded_percent("n_correct_post", "n_answers_post").alias("pct_correct_after"),
    ]


def _compute_accuracy(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.filter("question IS NOT NULL AND n_answers > 0").select(
        *keys,
        "n_answers",
        "n_correct",
        percent("n_correct", "n_answers").alias("pct_correct"),
    )


def compute_question_accuracy(tally: DataFrame) -> DataFrame:
    """Return the unrounded percent correct for each question with knowledge answers, across all tests."""
    return _compute_accuracy(sum_counts(tally, "question"), "question")


def compute_question_accuracy_by_test(tally: DataFrame) -> DataFrame:
    """Return the unrounded percent correct per session, timepoint and question."""
    return _compute_accuracy(tally, "session", "timepoint", "question")


def find_lowest_scoring_questions(
    tally: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the programme's lowest-scoring questions, ranked before rounding, with ties broken by question text."""
    lowest = get_top_n_rows(
        compute_question_accuracy(tally),
        settings.n_lowest_questions,
        ["pct_correct", "question"],
    )
    return lowest.select(
        "position", "question", round2(F.col("pct_correct")).alias("pct_correct")
    )


def _rank_topics(tally: DataFrame) -> DataFrame:
    return (
        sum_counts(tally, "topic")
        .filter("n_answers > 0")
        .select(
            "topic",
            "n_answers",
            rounded_percent("n_correct", "n_answers").alias("pct_correct"),
        )
        .transform(number_few, ["pct_correct", "topic"])
    )


def rank_domains_by_difficulty(tally: DataFrame) -> DataFrame:
    """Rank topics from hardest to easiest by rounded percent correct, pooling both timepoints."""
    return _rank_topics(tally).select("position", "topic", "n_answers", "pct_correct")


def find_hardest_and_easiest_domains(
    tally: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top and bottom topics from :func:`rank_domains_by_difficulty`.

    Each list is ranked by ascending percent correct, and a topic can appear in both.
    """
    n = settings.n_extreme_domains
    return (
        _rank_topics(tally)
        .withColumn("n_skipped", F.greatest(F.col("n_listed") - n, F.lit(0)))
        .selectExpr(
            "stack(2, 'hardest', position, 'easiest', position - n_skipped) AS (kind, position)",
            "topic",
            "pct_correct",
        )
        .filter(F.col("position").between(1, n))
    )


def find_hardest_and_easiest_questions(tally: DataFrame) -> DataFrame:
    """Return the hardest and easiest question of each test, with ties broken by ascending question text."""
    return (
        compute_question_accuracy_by_test(tally)
        .selectExpr(
            "*",
            "stack(2, 'hardest', pct_correct, 'easiest', -pct_correct) AS (kind, rank_by)",
        )
        .groupBy("session", "timepoint", "kind")
        .agg(F.min(F.struct("rank_by", "question", "pct_correct")).alias("pick"))
        .select(
            "session",
            "timepoint",
            "kind",
            "pick.question",
            round2(F.col("pick.pct_correct")).alias("pct_correct"),
        )
    )


def find_session_knowledge_gaps(
    tally: DataFrame, n: int = 5, min_answers: int = 10
) -> DataFrame:
    """Return each session's ``n`` quiz questions with the lowest post-test accuracy.

    Poll statements and questions with fewer than ``min_answers`` post-test answers are excluded because
    they would crowd out the real gaps.
    """
    tally = materialise(tally.filter("question IS NOT NULL"))
    candidates = (
        pivot_counts_by_timepoint(tally, "session", "question")
        .filter(F.col("n_answers_post") >= min_answers)
        .join(poll_questions(tally), "question", "left_anti")
    )
    gaps = get_top_n_rows(
        candidates,
        n,
        [percent("n_correct_post", "n_answers_post"), "question"],
        per=["session"],
    )
    return gaps.select(
        "session",
        "position",
        "question",
        F.col("n_answers_post").alias("n_answers"),
        *pre_post_accuracy_columns(),
    )
