"""Changes in each player's answer to the same question between the pre-test and post-test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from learngain.distributed.dealing import PARTITION_KEY, repartition_by_row_count
from learngain.functions.numbers import rounded_percent
from learngain.operators.grouping import pivot_by_timepoint
from learngain.operators.ratings import assign_groups, in_any_group
from learngain.schemas import ROW_KEY
from learngain.settings import DEFAULTS, Settings

_RECENCY_ORDER_COLUMNS = ("exported_at", *ROW_KEY)


def latest_answers(responses: DataFrame) -> DataFrame:
    """Deduplicate to the latest answer per attempt and question, with the original response count.

    The latest answer has the greatest export time, then file path, then row number. Requires ``exported_at``.
    """
    keys = ["player", "session", "timepoint", "question"]
    latest = F.max(
        F.struct(*_RECENCY_ORDER_COLUMNS, "answer", "is_correct", "likert_score")
    )
    return (
        _group_answers(responses, *keys)
        .agg(latest.alias("latest"), F.expr("count(*) AS n_responses"))
        .select(*keys, "latest.*", "n_responses")
        .drop("exported_at")
    )


def _group_answers(responses: DataFrame, *keys: str) -> GroupedData:
    """Group responses with a non-null player and question. ``keys`` must include player, question and session."""
    answers = responses.filter("player IS NOT NULL AND question IS NOT NULL")
    return repartition_by_row_count(
        answers, ["session", "question"], split_by="player"
    ).groupBy(*keys, PARTITION_KEY)


def _get_latest_answer_pairs(responses: DataFrame, column: str) -> DataFrame:
    """Pair the latest ``column`` values per enrolment and question as ``before`` and ``after``, if both are non-null."""

    def build_latest_measure(row_filter: Column) -> dict[str, Column]:
        return {
            "latest": F.max(
                F.when(row_filter, F.struct(*_RECENCY_ORDER_COLUMNS, column))
            )
        }

    return (
        _group_answers(responses, "player", "session", "question")
        .agg(*pivot_by_timepoint(build_latest_measure))
        .selectExpr(
            "session",
            "question",
            f"latest_pre.{column} AS before",
            f"latest_post.{column} AS after",
        )
        .dropna(subset=["before", "after"])
    )


def question_transitions(responses: DataFrame) -> DataFrame:
    """Count players for each combination of pre-test and post-test correctness, per session and question."""
    return (
        _get_latest_answer_pairs(responses, "is_correct")
        .groupBy("session", "question")
        .agg(
            F.expr("count_if(NOT before AND after) AS n_learned"),
            F.expr("count_if(before AND after) AS n_kept"),
            F.expr("count_if(before AND NOT after) AS n_lost"),
            F.expr("count_if(NOT before AND NOT after) AS n_missed"),
        )
        .withColumn(
            "pct_learned", rounded_percent("n_learned", F.expr("n_learned + n_missed"))
        )
    )


def rating_shift_matrix(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the transition matrix from pre-test to post-test ratings for each keyword group."""
    # Spark pushes this filter down to the scan, so answers to questions in no group are never shuffled or sorted.
    pairs = _get_latest_answer_pairs(responses, "likert_score").filter(
        in_any_group(settings.keyword_groups)
    )
    transition_counts = pairs.groupBy("question", "before", "after").count()
    rating_before_window = Window.partitionBy("group_id", "rating_before")
    return (
        assign_groups(transition_counts, settings.keyword_groups)
        .withColumnsRenamed({"before": "rating_before", "after": "rating_after"})
        .groupBy("group_id", "rating_before", "rating_after")
        .agg(F.sum("count").alias("n_pairs"))
        .withColumn(
            "pct_of_before",
            rounded_percent("n_pairs", F.sum("n_pairs").over(rating_before_window)),
        )
    )
