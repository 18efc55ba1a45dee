"""Item analysis queries for assessing question quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learngain.models import rasch, topics
from learngain.operators import items, transitions
from learngain.queries.inputs import load_dated_responses, load_responses


def question_transitions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarise pre-to-post transitions between correct and incorrect answers per session and question."""
    return transitions.question_transitions(load_dated_responses(spark, data_folder))


def item_discrimination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure how well each question discriminates between high- and low-scoring players."""
    return items.item_discrimination(load_responses(spark, data_folder))


def distractor_analysis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarise the incorrect answers chosen for each question."""
    return items.distractor_analysis(load_responses(spark, data_folder))


def quiz_reliability(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the internal consistency of each quiz sitting."""
    return items.quiz_reliability(load_responses(spark, data_folder))


def answer_time_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile answer times and the guess rate for each question."""
    return items.answer_time_profile(load_responses(spark, data_folder))


def ability_difficulty_fit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a Rasch model to estimate player ability and question difficulty on a common scale."""
    return rasch.ability_difficulty_fit(load_responses(spark, data_folder))


def suggest_question_topics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Suggest topics for questions that match no keyword rule."""
    return topics.suggest_question_topics(load_responses(spark, data_folder))


def question_fairness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check whether each question's difficulty differs by experience level among players of equal ability."""
    return items.question_fairness(load_responses(spark, data_folder))
