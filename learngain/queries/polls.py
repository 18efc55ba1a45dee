"""Queries on poll responses: ratings, confidence and planned changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.operators import attitudes, participants, ratings, transitions
from learngain.operators.tally import question_tally
from learngain.queries.inputs import load_dated_responses, load_responses, load_tally


def match_keyword_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the questions that match each keyword group."""
    return ratings.match_keyword_groups(load_tally(spark, data_folder))


def unmatched_survey_questions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find rated questions that match no keyword group."""
    return ratings.unmatched_survey_questions(load_tally(spark, data_folder))


def likert_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the mean rating, rating increase and agreement rate per keyword group."""
    return ratings.likert_metrics(load_tally(spark, data_folder)).select(
        "group_id", "label", *ratings.RATING_METRICS
    )


def confidence_target(spark: SparkSession, data_folder: str) -> DataFrame:
    """Derive the confidence benchmark from post-training ratings."""
    return ratings.confidence_target(load_tally(spark, data_folder))


def confidence_attainment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the share of players whose post-training confidence reaches the benchmark."""
    responses = load_responses(spark, data_folder)
    benchmark = ratings.confidence_target(question_tally(responses))
    return attitudes.compute_confidence_attainment(
        attitudes.aggregate_player_ratings(responses), benchmark
    )


def confidence_change(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the mean change in player confidence."""
    return attitudes.compute_confidence_change(
        attitudes.aggregate_player_ratings(load_responses(spark, data_folder))
    )


def role_rating_improved(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the share of pre/post role-clarity rating pairs that improved."""
    return attitudes.role_rating_improved(
        attitudes.aggregate_player_ratings(load_responses(spark, data_folder))
    )


def role_rating_improved_by_player(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the share of players whose mean role-clarity rating improved."""
    return attitudes.compute_role_improvement_rate(
        attitudes.aggregate_player_ratings(load_responses(spark, data_folder))
    )


def planned_change_rate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the share of practical-application answers that mention a planned change."""
    return ratings.planned_change_rate(load_responses(spark, data_folder))


def participant_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each attempt's final score, six mean ratings and first free-text answers."""
    return participants.participant_profile(load_responses(spark, data_folder))


def confidence_versus_knowledge(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare confidence with results per test, including how many players are over- or underconfident."""
    return participants.confidence_versus_knowledge(load_responses(spark, data_folder))


def rating_shift_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the pre-to-post transition matrix of individual ratings per keyword group."""
    return transitions.rating_shift_matrix(load_dated_responses(spark, data_folder))
