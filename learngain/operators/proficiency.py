"""Player proficiency by topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learngain.functions.numbers import percent_of_rows
from learngain.operators.difficulty import pre_post_accuracy_columns
from learngain.operators.grouping import alias_columns, pivot_by_timepoint
from learngain.operators.responses import filter_responses
from learngain.settings import DEFAULTS, Settings


def _answer_counts(condition: Column) -> dict[str, Column]:
    return {
        "n_answers": F.count_if(condition),
        "n_correct": F.count_if(condition & F.col("is_correct")),
    }


def _aggregate_by_player_and_topic(
    responses: DataFrame, aggregates: list[Column]
) -> DataFrame:
    answers = filter_responses(responses, kind="knowledge").filter("player IS NOT NULL")
    return answers.groupBy("player", "topic").agg(*aggregates)


def _is_proficient(n_correct: str, n_answers: str, settings: Settings) -> Column:
    # Cross-multiply so that floating-point error cannot fail a player who is exactly on the threshold.
    return F.col(n_correct) * 100 >= F.col(n_answers) * settings.proficiency_pct


def domain_proficiency(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean player accuracy and the percentage of proficient players per topic, pooled across all tests."""
    return (
        _aggregate_by_player_and_topic(
            responses, alias_columns(_answer_counts(F.lit(True)))
        )
        .groupBy("topic")
        .agg(
            F.expr("count(*) AS n_players"),
            F.expr("avg(n_correct / n_answers) AS avg_fraction_correct"),
            percent_of_rows(_is_proficient("n_correct", "n_answers", settings)).alias(
                "pct_meeting_target"
            ),
        )
    )


def remediation_list(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """List each player's topics below the proficiency threshold after training, with ``priority`` 1 for the weakest."""
    priority_window = Window.partitionBy("player").orderBy("pct_correct_after", "topic")
    return (
        _aggregate_by_player_and_topic(responses, pivot_by_timepoint(_answer_counts))
        .filter(~_is_proficient("n_correct_post", "n_answers_post", settings))
        .select(
            "player",
            "topic",
            F.col("n_answers_post").alias("n_answers"),
            *pre_post_accuracy_columns(),
        )
        .withColumn("priority", F.row_number().over(priority_window))
        .select(
            "player",
            "topic",
            "priority",
            "n_answers",
            "pct_correct_before",
            "pct_correct_after",
        )
    )
